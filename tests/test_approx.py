"""Approximate reports against exact brute-force answers and their stated error bounds."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from civicspark.plans.requests import (
    cleaned_requests_from,
    request_types_distinct_approx,
    resolution_monthly_approx,
    resolution_quantiles_approx,
    top_request_types_approx,
)


@pytest.fixture(scope="module", params=["small", "odd"])
def cleaned(request, spark, small_dir, odd_dir):
    folder = small_dir if request.param == "small" else odd_dir
    return cleaned_requests_from(spark, folder).cache()


def exact_counts(rows, column):
    counts: dict = {}
    for r in rows:
        counts[r[column]] = counts.get(r[column], 0) + 1
    return counts


def test_top_types_within_bounds(cleaned):
    rows = cleaned.select("complaint_type").collect()
    n = len(rows)
    exact = exact_counts(rows, "complaint_type")
    got = top_request_types_approx(cleaned).collect()
    ranked = sorted(exact.values(), reverse=True)
    c15 = ranked[14] if len(ranked) >= 15 else 0
    slack = 0.001 * n
    assert len(got) == min(15, len(exact))
    assert len({r.complaint_type for r in got}) == len(got)
    returned = {r.complaint_type: r.approx_count for r in got}
    for value, approx in returned.items():
        assert exact[value] >= c15 - slack
        assert abs(approx - exact[value]) <= slack
    for value, count in exact.items():
        if count > c15 + slack:
            assert value in returned


@pytest.mark.parametrize("hot", ["hot", None])
def test_top_types_bound_on_skewed_values(spark, hot):
    # One value (or NULL) holds a third of all rows; the rest are spread thinly.
    rng = random.Random(7)
    values = [hot] * 3000 + [f"v{rng.randint(0, 4000)}" for _ in range(6000)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "complaint_type string").repartition(16)
    [top] = top_request_types_approx(df, 1, 0.01).collect()
    assert top.complaint_type == hot and abs(top.approx_count - 3000) <= 0.01 * len(values)


def test_equally_frequent_types_still_fill_the_list(spark):
    df = spark.range(20_000).selectExpr("concat('t', id % 2000) AS complaint_type")
    got = top_request_types_approx(df).collect()
    assert len({r.complaint_type for r in got}) == 15 and all(abs(r.approx_count - 10) <= 20 for r in got)


def test_distinct_types_within_five_percent(cleaned):
    rows = cleaned.select("borough", "complaint_type").collect()
    exact: dict = {}
    sizes: dict = {}
    for r in rows:
        sizes[r.borough] = sizes.get(r.borough, 0) + 1
        if r.complaint_type is not None:
            exact.setdefault(r.borough, set()).add(r.complaint_type)
    got = request_types_distinct_approx(cleaned).collect()
    assert {r.borough for r in got} == set(sizes)
    for r in got:
        true = len(exact.get(r.borough, ()))
        assert r.requests == sizes[r.borough]
        assert abs(r.types - true) <= round(0.05 * true + 0.5)


def assert_quantiles(got, groups, key):
    assert {key(r) for r in got} == set(groups)
    for r in got:
        values = sorted(groups[key(r)])
        cases = len(values)
        assert r.cases == cases
        for q, estimate in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * cases)
            assert estimate in values
            lo = values.index(estimate) + 1
            hi = len(values) - values[::-1].index(estimate)
            # Some rank of the returned value lies within 1% of the cases of the target rank.
            assert lo - 0.01 * cases <= target <= hi + 0.01 * cases


def test_quantiles_within_rank_bound(cleaned):
    within = cleaned.where(F.col("resolution_hours").between(0, 720))
    groups: dict = {}
    for r in within.select("agency", "resolution_hours").collect():
        groups.setdefault(r.agency, []).append(r.resolution_hours)
    assert_quantiles(resolution_quantiles_approx(cleaned).collect(), groups, lambda r: r.agency)


def test_monthly_quantiles_within_rank_bound(cleaned):
    within = cleaned.where(F.col("resolution_hours").between(0, 720))
    groups: dict = {}
    for r in within.select("borough", "year", "month", "resolution_hours").collect():
        groups.setdefault((r.borough, r.year, r.month), []).append(r.resolution_hours)
    got = resolution_monthly_approx(cleaned).collect()
    assert_quantiles(got, groups, lambda r: (r.borough, r.year, r.month))

"""Laws that hold between reports, and independence from input order and partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from civicspark.operators.dedup import best_per_key, keep_one_per_key
from civicspark.plans import charts, collisions, requests, traffic
from civicspark.plans.cleaning import clean_requests, clean_traffic
from civicspark.tables import read_table


@pytest.fixture(scope="module")
def cleaned(spark, odd_dir):
    return clean_requests(read_table(spark, odd_dir, "service_requests")).cache()


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_request_reports_sum_to_cleaned_count(cleaned):
    n = cleaned.count()
    assert total(requests.requests_by_borough(cleaned), "total_complaints") == n
    assert total(requests.requests_monthly(cleaned), "count") == n
    assert total(requests.requests_weekday_hour(cleaned), "count") == n
    matrix = charts.weekday_hour_matrix(requests.requests_weekday_hour(cleaned))
    assert matrix.count() == 7
    assert sum(sum(r[2:]) for r in matrix.collect()) == n


def test_cleaned_keys_are_unique(spark, odd_dir, small_dir):
    from civicspark.plans.cleaning import clean_collisions

    for folder in (odd_dir, small_dir):
        requests_clean = clean_requests(read_table(spark, folder, "service_requests"))
        collisions_clean = clean_collisions(read_table(spark, folder, "collisions"))
        for df, key in ((requests_clean, "unique_key"), (collisions_clean, "collision_id")):
            assert df.count() == df.select(key).distinct().count()


def test_rank_ties_share_a_rank(spark):
    # Made-up counts for the test.
    df = spark.createDataFrame([("a",)] * 5 + [("b",)] * 5 + [("c",)] * 2, "borough string")
    got = {r.borough: r["rank"] for r in requests.requests_by_borough(df).collect()}
    assert got == {"a": 1, "b": 1, "c": 3}


def test_traffic_totals_agree(spark, odd_dir):
    clean = clean_traffic(read_table(spark, odd_dir, "traffic_counts")).cache()
    a = total(traffic.traffic_borough_hour(clean), "total_volume")
    b = total(traffic.traffic_yearly(clean), "total_volume")
    c = total(traffic.traffic_peak_hours(clean), "total_volume")
    assert a == b == c == total(clean, "volume")


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    raw = read_table(spark, odd_dir, "service_requests")
    shuffled = raw.repartition(13, F.rand(5))
    for build in (requests.top_request_types, requests.resolution_by_agency):
        assert build(clean_requests(raw)).collect() == build(clean_requests(shuffled)).collect()
    a = clean_requests(raw).select(F.hash(*clean_requests(raw).columns).alias("h"))
    b = clean_requests(shuffled).select(F.hash(*clean_requests(shuffled).columns).alias("h"))
    assert sorted(r.h for r in a.collect()) == sorted(r.h for r in b.collect())


def test_corridors_keep_their_columns_when_empty(spark):
    df = spark.createDataFrame([], "borough string, on_street_name string")
    got = collisions.collision_corridors(df)
    assert got.columns == ["borough", "on_street_name", "collisions"]
    assert got.count() == 0


def test_corridors_without_a_street_column(spark):
    df = spark.createDataFrame([("Bronx",)] * 60, "borough string")
    got = collisions.collision_corridors(df)
    assert got.columns == ["borough", "on_street_name", "collisions"]
    assert got.count() == 0


def test_cleaning_is_time_zone_independent(spark, odd_dir):
    raw = read_table(spark, odd_dir, "service_requests")

    def fingerprint():
        df = clean_requests(raw)
        return sorted(r[0] for r in df.select(F.hash(*df.columns)).collect())

    expected = fingerprint()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert fingerprint() == expected
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_best_per_key_matches_window_order(spark):
    rng = random.Random(11)
    texts = [None, "", "a", "ab", "a\u0000", "a\u0000b", "b", "Ä", "a ", "zz"]
    doubles = [None, 0.0, 1.5, -2.25, float("inf"), -1e300, 40.6]
    rows = [
        (rng.randint(0, 400), rng.choice([None, rng.randint(-10**12, 10**12)]),
         rng.choice(texts), rng.choice(doubles), rng.choice([None, -1, 0, 7, 2**31 - 1]),
         rng.choice([None, True, False]))
        for _ in range(6000)
    ]
    df = spark.createDataFrame(rows, "k int, t bigint, s string, d double, i int, b boolean")
    first = [("t", "desc"), ("i", "asc")]
    expected = keep_one_per_key(df, "k", first).collect()
    assert sorted(map(str, best_per_key(df, "k", first).collect())) == sorted(map(str, expected))

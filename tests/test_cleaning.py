"""Cleaners and their building blocks on small hand-made tables.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicspark.catalog import COLLISIONS_SPEC, REQUESTS_SPEC
from civicspark.operators.conform import conform, normalize_headers
from civicspark.operators.dedup import distinct_rows, keep_one_per_key
from civicspark.operators.filters import allow_list, ensure_column, range_filter, require_values
from civicspark.plans.cleaning import clean, clean_collisions, clean_requests, clean_traffic

REQUEST_DDL = (
    "unique_key string, created_date string, closed_date string, agency string, "
    "complaint_type string, descriptor string, status string, borough string, "
    "latitude string, longitude string, city string, zip_code string, `Extra Column` string"
)


def request(key, created, closed, borough="BROOKLYN", status="Closed", agency="NYPD"):
    return (key, created, closed, agency, "Noise", "Loud", status, borough, "40.7", "-73.9",
            "NEW YORK", "11201", "x")


def test_request_survivor_is_latest_closing_then_earliest_opening(spark):
    rows = [
        request("1", "2021-01-01T08:00:00.000", None, status="Open"),
        request("1", "2021-01-01T08:00:00.000", "2021-01-02T08:00:00.000"),
        request("1", "2021-01-01T07:00:00.000", "2021-01-02T08:00:00.000"),
        request("2", "2021-03-01 10:00:00", None, status="Open"),
        request("2", "n/a", "2021-03-05T00:00:00.000"),          # invalid: never displaces a valid row
        request("3", "2021-05-01T00:00:00.000", "1900-01-01T00:00:00.000", borough="staten is"),
        request("4", "2021-05-01T00:00:00.000", None, borough=None),  # dropped: NULL borough
        request(None, "2021-06-01T00:00:00.000", None),
        request(None, "2021-06-02T00:00:00.000", None),
    ]
    df = spark.createDataFrame(rows, REQUEST_DDL)
    got = {r.unique_key: r for r in clean_requests(df).collect()}
    assert set(got) == {"1", "2", "3", None}
    assert got["1"].created_date == dt.datetime(2021, 1, 1, 7) and got["1"].resolution_hours == 25.0
    assert got["2"].status == "Open" and got["2"].closed_date is None
    assert got["3"].borough == "Staten Island" and got["3"].resolution_hours < 0
    assert got[None].created_date == dt.datetime(2021, 6, 1)
    assert clean_requests(df).columns == [
        "unique_key", "created_date", "closed_date", "agency", "complaint_type", "descriptor",
        "status", "borough", "latitude", "longitude", "city", "zip_code", "year", "month",
        "day_of_week", "hour", "resolution_hours",
    ]


def test_request_survivor_does_not_depend_on_input_order(spark):
    rows = [request("9", "2022-02-02T02:00:00.000", "2022-02-03T02:00:00.000", agency=a) for a in "DCBA"]
    forward = spark.createDataFrame(rows, REQUEST_DDL)
    backward = spark.createDataFrame(rows[::-1], REQUEST_DDL).repartition(3)
    assert clean_requests(forward).collect() == clean_requests(backward).collect()
    assert clean_requests(forward).first().agency == "A"


def test_missing_required_columns_are_named_before_work(spark):
    df = spark.createDataFrame([("1", "2021-01-01")], "unique_key string, created_date string")
    with pytest.raises(ValueError, match="closed_date, borough, latitude, longitude"):
        clean_requests(df)


def test_headers_are_normalised(spark):
    df = spark.createDataFrame([("a", "b")], "`Vol` string, `Some Header` string")
    assert normalize_headers(df).columns == ["vol", "some_header"]
    assert conform(df, ["some_header", "missing", "vol"]).columns == ["some_header", "vol"]


TRAFFIC_DDL = (
    "ID string, Boro string, Yr string, M string, D string, HH string, MM string, Vol string, "
    "SegmentID string, WktGeom string, street string, fromSt string, toSt string, Direction string"
)


def test_traffic_keeps_case_variants_and_drops_exact_copies(spark):
    base = ["7", "Queens", "2021", "3", "4", "7", "15", "12.7", "s", "POINT (1 2)", "MAIN ST", "A", "B", "NB"]
    lower = base.copy(); lower[1] = "queens"
    bad = base.copy(); bad[7] = "-1"
    no_year = base.copy(); no_year[2] = ""
    odd_hour = base.copy(); odd_hour[5] = "x"; odd_hour[1] = None
    df = spark.createDataFrame([tuple(r) for r in (base, base, lower, bad, no_year, odd_hour)], TRAFFIC_DDL)
    got = clean_traffic(df).collect()
    assert len(got) == 3
    assert {(r.boro, r.borough, r.volume, r.hour) for r in got} == {
        ("Queens", "Queens", 12, 7), ("queens", "Queens", 12, 7), (None, None, 12, None)
    }


COLLISION_DDL = (
    "collision_id string, crash_date string, borough string, latitude string, longitude string, "
    "number_of_persons_injured string, number_of_persons_killed string, on_street_name string"
)


def test_collisions_keep_five_boroughs_and_one_row_per_id(spark):
    rows = [
        ("1", "2021-02-03T00:00:00.000", " BRONX ", "40.8", "-73.9", "2", "0", "MAIN ST"),
        ("1", "2021-02-03T00:00:00.000", " BRONX ", "40.8", "-73.9", "2", "0", "MAIN ST"),
        ("2", "2021-02-03", "STATEN IS", "0", "x", "", None, None),
        ("3", "2021-02-03", "BRONX ", "40.8", "-73.9", "1", "0", None),
        ("4", "2021-02-03", None, "40.8", "-73.9", "1", "0", None),
        ("5", "n/a", "QUEENS", "40.8", "-73.9", "1", "0", None),
    ]
    got = {r.collision_id: r for r in clean_collisions(spark.createDataFrame(rows, COLLISION_DDL)).collect()}
    assert set(got) == {"1", "2"}
    assert got["1"].borough == "Bronx" and got["1"].crash_date == dt.date(2021, 2, 3)
    assert got["2"].borough == "Staten Island" and got["2"].persons_injured is None
    assert got["2"].latitude == 0.0 and got["2"].longitude is None
    assert (got["1"].year, got["1"].month) == (2021, 2)


def test_collisions_without_id_fall_back_to_distinct_rows(spark):
    rows = [("2021-02-03", "BRONX", "1", "1", "0", "0")] * 3 + [("2021-02-04", "BRONX", "1", "1", "0", "0")]
    df = spark.createDataFrame(
        rows, "crash_date string, borough string, latitude string, longitude string, "
        "number_of_persons_injured string, number_of_persons_killed string",
    )
    assert clean(df, COLLISIONS_SPEC).count() == 2


def test_filters(spark):
    df = spark.createDataFrame(
        [("a", 0.0), ("b", 720.0), ("c", 720.5), ("d", -0.1), ("", None), (None, 3.0)], "k string, h double"
    )
    assert [r.k for r in range_filter(df, "h", 0, 720).collect()] == ["a", "b", None]
    assert [r.k for r in require_values(df, ["k", "h"]).collect()] == ["a", "b", "c", "d"]
    boroughs = spark.createDataFrame([(" Bronx ",), ("STATEN IS",), ("BRONX ",), (None,), ("NJ",)], "b string")
    assert [r.b for r in allow_list(boroughs, "b").collect()] == [" Bronx ", "STATEN IS"]
    assert ensure_column(df, "street").schema["street"].dataType.simpleString() == "string"


def test_dedup_helpers_collapse_null_keys(spark):
    df = spark.createDataFrame([(None, 2), (None, 1), ("a", 5), ("a", 5)], "k string, v int")
    assert {r.k: r.v for r in keep_one_per_key(df, "k").collect()} == {None: 1, "a": 5}
    assert distinct_rows(df).count() == 3


def test_requests_spec_checks_cover_the_rejected_reasons():
    assert [c.reason for c in REQUESTS_SPEC.checks] == ["bad_created_date", "null_borough"]
    assert [c.reason for c in COLLISIONS_SPEC.checks] == ["bad_crash_date", "borough_not_allowed"]


def test_cleaning_is_ansi_independent(spark, odd_dir):
    from civicspark.tables import read_table

    raw = read_table(spark, odd_dir, "service_requests")
    expected = sorted(clean_requests(raw).select(F.hash(*clean_requests(raw).columns)).collect())
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        other = sorted(clean_requests(raw).select(F.hash(*clean_requests(raw).columns)).collect())
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert expected == other


def test_hot_key_keeps_one_survivor(spark):
    # A third of the made-up rows share one key (NULL); closing times differ.
    hot = [request(None, "2021-01-01T00:00:00.000", f"2021-01-{1 + i % 28:02d}T00:00:00.000") for i in range(3000)]
    rest = [request(str(i), "2021-02-01T00:00:00.000", None) for i in range(6000)]
    df = spark.createDataFrame(hot + rest, REQUEST_DDL).repartition(12)
    got = clean_requests(df)
    assert got.count() == 6001
    survivor = got.where(F.col("unique_key").isNull()).collect()
    assert len(survivor) == 1 and survivor[0].closed_date == dt.datetime(2021, 1, 28)


def test_rejects_count_a_hot_group_of_copies_once(spark):
    from civicspark.catalog import TRAFFIC_SPEC
    from civicspark.plans.audit import reject_counts, rejected_rows

    # Made-up counts: one interval repeated 3,000 times, plus 20 distinct intervals.
    copy = ("7", "Queens", "2021", "3", "4", "7", "15", "12", "s", "POINT (1 2)", "MAIN ST", "A", "B", "NB")
    rows = [copy] * 3000 + [copy[:7] + (str(v),) + copy[8:] for v in range(100, 120)]
    rejects = rejected_rows(spark.createDataFrame(rows, TRAFFIC_DDL).repartition(8), TRAFFIC_SPEC)
    dup = rejects.where(F.col("reason") == "duplicate").collect()
    assert len(dup) == 1 and dup[0].rows == 2999
    assert [tuple(r) for r in reject_counts(rejects).collect()] == [("traffic_volume", "duplicate", 2999)]

"""Column functions on hand-made edge rows: parsing, names, calendar, labels, rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicspark.functions.calendar import calendar_columns, elapsed_hours
from civicspark.functions.labels import hour_label, month_label, thousands_label
from civicspark.functions.names import canonical_borough, is_known_borough
from civicspark.functions.numeric import round_half_up_ratio
from civicspark.functions.parsing import parse_date, parse_double, parse_int, parse_timestamp


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_timestamp_accepts_iso_forms_only(spark):
    cases = {
        "2023-04-05T06:07:08.000": dt.datetime(2023, 4, 5, 6, 7, 8),
        "2023-04-05 06:07:08": dt.datetime(2023, 4, 5, 6, 7, 8),
        "2023-04-05T06:07": dt.datetime(2023, 4, 5, 6, 7),
        "2023-04-05": dt.datetime(2023, 4, 5),
        "  2023-04-05T06:07:08.5 ": dt.datetime(2023, 4, 5, 6, 7, 8, 500000),
        "04/05/2023 06:07:08": None,
        "n/a": None,
        "": None,
        "2023-02-30T00:00:00": None,
        "2023-04-05T06:07:08Z": None,
        None: None,
    }
    rows = one_column(spark, list(cases)).select("v", parse_timestamp("v").alias("t")).collect()
    assert {r.v: r.t for r in rows} == cases


def test_parse_timestamp_never_raises_under_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        got = one_column(spark, ["2023-13-45", "x"]).select(parse_timestamp("v").alias("t")).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert [r.t for r in got] == [None, None]


def test_parse_date_drops_time(spark):
    got = one_column(spark, ["2021-09-30T23:59:59.000", "2021-09-30", "n/a"]).select(
        parse_date("v").alias("d")
    ).collect()
    assert [r.d for r in got] == [dt.date(2021, 9, 30), dt.date(2021, 9, 30), None]


def test_parse_int_truncates_and_rejects(spark):
    cases = {
        "12.7": 12, " 35 ": 35, "-1": -1, "0": 0, "-3.9": -3, "+4": 4,
        "2147483647": 2147483647, "2147483648": None, "n/a": None, "": None,
        "1e3": None, "12.": None, ".5": None, "x": None, None: None,
    }
    rows = one_column(spark, list(cases)).select("v", parse_int("v").alias("n")).collect()
    assert {r.v: r.n for r in rows} == cases


def test_parse_double_keeps_decimal_text(spark):
    cases = {"40.7128": 40.7128, "-73.9": -73.9, "0": 0.0, "x": None, "": None, None: None, "NaN": None}
    rows = one_column(spark, list(cases)).select("v", parse_double("v").alias("x")).collect()
    assert {r.v: r.x for r in rows} == cases


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n", "\u0085", "\u2028"])
def test_a_line_break_after_a_value_is_bad_text(spark, end):
    df = one_column(spark, [f"12{end}", f"2020-01-01{end}"])
    parsed = df.select(parse_int("v"), parse_double("v"), parse_date("v"), parse_timestamp("v")).collect()
    assert [tuple(r) for r in parsed] == [(None,) * 4] * 2


def test_canonical_borough_rule(spark):
    cases = {
        "BROOKLYN": "Brooklyn", " queens ": "Queens", "Staten Island": "Staten Island",
        "STATEN IS": "Staten Island", "staten is": "Staten Island", "NEW JERSEY": "New Jersey",
        "Unspecified": "Unspecified", "": "", "BROOKLYN ": "Brooklyn ", None: None,
        "  MANHATTAN  ": "Manhattan", "bronx": "Bronx",
    }
    rows = one_column(spark, list(cases)).select("v", canonical_borough("v").alias("b")).collect()
    assert {r.v: r.b for r in rows} == cases


def test_known_borough_is_strict_about_other_white_space(spark):
    cases = {"BRONX": True, " staten is ": True, "BRONX ": False, "NEW JERSEY": False, "": False, None: False}
    rows = one_column(spark, list(cases)).select("v", is_known_borough("v").alias("k")).collect()
    assert {r.v: r.k for r in rows} == cases


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_calendar_and_elapsed_ignore_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [
                (dt.datetime(2023, 3, 12, 1, 30), dt.datetime(2023, 3, 12, 3, 30)),  # spring clock change
                (dt.datetime(2024, 6, 2, 23, 0, 0, 900000), dt.datetime(2024, 6, 3, 0, 0, 1, 100000)),
                (dt.datetime(2022, 1, 1), dt.datetime(1900, 1, 1)),
                (dt.datetime(2022, 1, 1), None),
            ],
            "s timestamp_ntz, e timestamp_ntz",
        )
        parts = calendar_columns("s")
        got = df.select(*[c.alias(n) for n, c in parts.items()], elapsed_hours("s", "e").alias("h")).collect()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert [(r.year, r.month, r.day_of_week, r.hour) for r in got] == [
        (2023, 3, 1, 1), (2024, 6, 1, 23), (2022, 1, 7, 0), (2022, 1, 7, 0)
    ]
    hours = [r.h for r in got]
    assert hours[0] == 2.0
    assert hours[1] == pytest.approx(3601 / 3600)
    assert hours[2] < 0
    assert hours[3] is None


def test_labels(spark):
    df = spark.createDataFrame(
        [(1234567, 7, 2023, 4), (999, 24, 2021, 11), (0, None, 2020, 1)],
        "v bigint, h int, y int, m int",
    )
    got = df.select(
        thousands_label("v").alias("a"), hour_label("h").alias("b"), month_label("y", "m").alias("c")
    ).collect()
    assert [tuple(r) for r in got] == [
        ("1,234,567", "07:00", "2023-04"), ("999", "24:00", "2021-11"), ("0", None, "2020-01")
    ]


def test_round_half_up_ratio_is_exact(spark):
    df = spark.createDataFrame(
        [(1005, 1000), (1004, 1000), (2, 3), (-1005, 1000), (5, 0), (None, 4)], "n bigint, d bigint"
    )
    got = [r.x for r in df.select(round_half_up_ratio("n", "d", 2).alias("x")).collect()]
    assert got[:3] == [1.01, 1.0, 0.67]
    assert got[3] in (-1.01, -1.0)
    assert got[4] is None and got[5] is None

"""Rounding and ties of the averaged reports on made-up rows with hand-worked answers."""

from __future__ import annotations

from civicspark.plans.collisions import collision_rate, collision_severity
from civicspark.plans.requests import resolution_by_agency
from civicspark.plans.traffic import traffic_borough_hour


def test_resolution_mean_rounds_half_up(spark):
    # 3618 s = 1.005 h and 3654 s = 1.015 h. Agency A: (3618 + 3654) / 2 = 3636 s,
    # exactly 1.01 h. Agency B: 1.005 h, a tie, rounds up to 1.01. Agency C has no
    # row within 0..720 hours.
    df = spark.createDataFrame(
        [("A", "Bronx", 3618 / 3600), ("A", "Bronx", 3654 / 3600), ("B", "Bronx", 3618 / 3600),
         ("C", "Bronx", -1.0), ("C", "Bronx", 721.0), ("C", "Bronx", None), ("D", None, 720.0)],
        "agency string, borough string, resolution_hours double",
    )
    got = {(r.agency, r.borough): (r.avg_hours, r.total_cases) for r in resolution_by_agency(df).collect()}
    assert got == {("A", "Bronx"): (1.01, 2), ("B", "Bronx"): (1.01, 1), ("D", None): (720.0, 1)}


def test_severity_mean_skips_unstated_counts(spark):
    df = spark.createDataFrame(
        [("Queens", 1, 0), ("Queens", 2, 0), ("Queens", None, 1), ("Bronx", None, None)],
        "borough string, persons_injured int, persons_killed int",
    )
    got = {r.borough: tuple(r)[1:] for r in collision_severity(df).collect()}
    assert got == {"Queens": (3, 3, 1, 1.5), "Bronx": (1, None, None, None)}


def test_traffic_mean_one_place_half_up(spark):
    df = spark.createDataFrame(
        [("Bronx", 7, 1), ("Bronx", 7, 2), ("Bronx", 7, 2), ("Bronx", 7, 2), (None, None, 5)],
        "borough string, hour int, volume int",
    )
    got = {(r.borough, r.hour): (r.avg_volume, r.total_volume) for r in traffic_borough_hour(df).collect()}
    # 7 / 4 = 1.75 -> 1.8
    assert got == {("Bronx", 7): (1.8, 7), (None, None): (5.0, 5)}


def test_collision_rate_per_100k(spark):
    df = spark.createDataFrame([("Bronx",)] * 3 + [("Gotham",)], "borough string")
    got = {r.borough: (r.total_collisions, r.population, r.collisions_per_100k) for r in collision_rate(df).collect()}
    # 3 * 100000 / 1472654 = 0.2037... -> 0.2
    assert got == {"Bronx": (3, 1472654, 0.2)}
    zero = collision_rate(df, {"Bronx": 0}).collect()
    assert [(r.borough, r.collisions_per_100k) for r in zero] == [("Bronx", None)]

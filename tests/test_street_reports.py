"""Street safety and traffic forecasts on made-up rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from civicspark.plans.forecast import forecast_last_days, intervals
from civicspark.plans.street_safety import street_safety
from civicspark.tables import read_table
from pyspark.sql import functions as F

COUNTS = "id string, direction string, started timestamp_ntz, volume int"


def test_street_safety_by_hand(spark, tiny_dir):
    blank = read_table(spark, tiny_dir, "collisions").limit(0)
    crashes = [("1", "BRONX", "main  st", "2"), ("2", "Bronx", " MAIN ST", None), ("2", "Bronx", " MAIN ST", None), ("3", "Queens", "MAIN ST", None)]
    crashes = [(*c, "2024-01-01") for c in crashes] + [("4", "Queens", " ", "1", "2024-01-01"), ("5", "Nowhere", "MAIN ST", "1", "2024-01-01")]
    collisions = blank.unionByName(
        spark.createDataFrame(crashes, "collision_id string, borough string, on_street_name string, number_of_persons_injured string, crash_date string"),
        allowMissingColumns=True,
    )
    counts = [("7", "NB", "Bronx", "Main St", "2024", "1", "1", hour, "0", volume) for hour, volume in [("1", "10"), ("1", "10"), ("2", "30"), ("24", "99")]]
    traffic = spark.createDataFrame(counts, ", ".join(f"{c} string" for c in ("ID", "Direction", "Boro", "street", "Yr", "M", "D", "HH", "MM", "Vol")))
    faults = [("a", "BRONX", "Pothole", "12 Main St"), ("a", "BRONX", "pothole ", "12-14 MAIN  ST"), ("b", "BRONX", "Noise", "12 Main St"), (None, "BRONX", "Pothole", "1 MAIN ST")]
    requests = spark.createDataFrame(faults, "unique_key string, borough string, complaint_type string, incident_address string")
    assert {tuple(r) for r in street_safety(collisions, traffic, requests).collect()} == {
        ("Bronx", "MAIN ST", 2, 2, 20.0, 0.1, 1), ("Queens", "MAIN ST", 1, None, None, None, 0),
    }
    with pytest.raises(ValueError, match="collisions.*on_street_name"):
        street_safety(collisions.drop("on_street_name"), traffic, requests)


def made_up_counts() -> list[tuple]:
    """Two weeks of hourly counts of a busy and a quiet counter that follow the hour of day; the quiet one counts at night."""
    rows = []
    for key, level, hours in ((("1", "NB"), 100, range(24)), ((None, None), 10, range(6))):
        for day in range(14):
            for hour in hours:
                rows.append((*key, dt.datetime(2024, 1, 1 + day, hour), round(level * (1.2 - math.cos(hour / 24 * 2 * math.pi)))))
    return rows


def test_forecasts_follow_level_and_hour(spark):
    rows = [*made_up_counts(), ("new", "NB", dt.datetime(2024, 1, 1), 5)]
    found = forecast_last_days(spark, spark.createDataFrame(rows, COUNTS)).collect()
    assert {(r.id, r.started.day) for r in found} == {("1", 13), ("1", 14), (None, 13), (None, 14)} and len(found) == 60
    assert sum(abs(r.volume - r.forecast) for r in found) < 0.1 * sum(r.volume for r in found)


def test_held_back_volumes_change_no_forecast(spark):
    counts = spark.createDataFrame(made_up_counts(), COUNTS)
    changed = counts.withColumn("volume", F.when(F.dayofmonth("started") >= 13, 7 * F.hour("started")).otherwise(F.col("volume")))
    one, other = ({(r.id, r.started): r.forecast for r in forecast_last_days(spark, c).collect()} for c in (counts, changed))
    assert one == pytest.approx(other)


def test_counters_without_traffic_or_rows(spark):
    still = [("1", "NB", dt.datetime(2024, 1, day), 0) for day in range(1, 5)]
    assert {r.forecast for r in forecast_last_days(spark, spark.createDataFrame(still, COUNTS)).collect()} == {0.0}
    assert forecast_last_days(spark, spark.createDataFrame([], COUNTS)).collect() == []


def test_forecasts_halve_the_error_of_the_mean(spark, small_dir):
    counts = intervals(read_table(spark, small_dir, "traffic_counts"))
    found = forecast_last_days(spark, counts)
    last = counts.groupBy("id", "direction").agg(F.date_sub(F.max(F.to_date("started")), 1).alias("held"))
    means = counts.join(last, ["id", "direction"]).where("to_date(started) < held").groupBy("id", "direction").agg(F.avg("volume").alias("mean"))
    error, plain = found.join(means, ["id", "direction"]).agg(F.sum(F.abs(F.col("volume") - F.col("forecast"))), F.sum(F.abs(F.col("volume") - F.col("mean")))).first()
    assert error <= plain / 2

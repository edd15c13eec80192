"""Forecasts of each traffic counter's last two days, to learn how far such forecasts can be trusted.

A counter's volume is taken as its own level times a profile of the day that all
counters share. Both are ratios of sums: the profile compares each hour with the
mean volume of the counters that counted in it, and a level compares a counter's
volumes with the profile of the hours in which it counted. So a counter that
counted only at night is not taken for a quiet street.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.functions.parsing import parse_int
from civicspark.operators.conform import normalize_headers
from civicspark.plans.street_traffic import interval_start
from civicspark.sources.sinks import written
from civicspark.tables import read_table

COUNTER = ("id", "direction")


def intervals(raw: DataFrame) -> DataFrame:
    """``(id, direction, started, volume)``: the different counts with a valid start and a volume of 0 or more."""
    counts = normalize_headers(raw).select(*COUNTER, interval_start().alias("started"), parse_int("vol").alias("volume"))
    return counts.where("volume >= 0 AND started IS NOT NULL").distinct()


def _with_counter(rows: DataFrame, counters: DataFrame) -> DataFrame:
    """Add what is known of each row's counter; a NULL id or direction is a value like any other."""
    theirs = counters.withColumnsRenamed({key: f"_{key}" for key in COUNTER})
    same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in COUNTER]
    return rows.join(theirs, same).drop(*(f"_{key}" for key in COUNTER))


def forecast_last_days(spark: SparkSession, counts: DataFrame, held_days: int = 2) -> DataFrame:
    """``(id, direction, started, volume, forecast)`` of the intervals in each counter's last ``held_days`` calendar days.

    ``counts`` has the columns of ``intervals``. Forecasts are learned from the earlier days of all
    counters; counters without earlier days are left out. An hour that no earlier interval covers
    gets the counter's level. Only sums per counter, day and hour are
    shuffled for learning, and what is learned of a counter is one row in a written table, so that Spark
    can split a counter with very many intervals when it joins.
    """
    counts = counts.withColumns({"day": F.to_date("started"), "hour": F.hour("started")})
    sums = written(spark, counts.groupBy(*COUNTER, "day", "hour").agg(
        F.sum("volume").cast("double").alias("total"), F.count("*").alias("n")
    ), "hourly-counts")
    first_held = sums.groupBy(*COUNTER).agg(F.date_sub(F.max("day"), held_days - 1).alias("first_held"))
    earlier = _with_counter(sums, first_held).where("day < first_held").groupBy(*COUNTER, "first_held", "hour").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")
    )
    earlier = written(spark, earlier, "earlier-counts")
    means = earlier.groupBy(*COUNTER).agg((F.sum("total") / F.sum("n")).alias("mean"))
    profile = _with_counter(earlier, means).groupBy("hour").agg(
        F.coalesce(F.try_divide(F.sum("total"), F.sum(F.col("n") * F.col("mean"))), F.lit(1.0)).alias("share")
    )
    # At most 24 rows.
    profile = F.broadcast(written(spark, profile, "day-profile"))
    level = F.coalesce(F.try_divide(F.sum("total"), F.sum(F.col("n") * F.col("share"))), F.lit(0.0))
    levels = written(spark, earlier.join(profile, "hour").groupBy(*COUNTER, "first_held").agg(level.alias("level")), "counter-levels")
    held = _with_counter(counts, levels).where("day >= first_held").join(profile, "hour", "left")
    return held.select(*COUNTER, "started", "volume", (F.col("level") * F.coalesce("share", F.lit(1.0))).alias("forecast"))


def run_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_last_days(spark, intervals(read_table(spark, data_dir, "traffic_counts")))

"""Running traffic and collision totals over streams of raw records.

Rows are validated exactly as the batch cleaners do. Repeats are removed by
streaming deduplication before aggregation, so a repeated record counts once
even when its copy arrives much later; there is no watermark, so late records
still count in their own hour or month. The aggregates are small (one row per
hour or month) and are emitted whole each micro-batch (complete mode).

* Traffic: exact repeated rows go; rows are equal when all eleven raw fields
  are, since every parsed field is a function of them.
* Collisions: one report per ``collision_id``. Reports that share an id are
  exact copies, so keeping the first one seen equals the batch survivor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.catalog import COLLISIONS_SPEC, TRAFFIC_SPEC
from civicspark.plans.cleaning import valid_rows
from civicspark.streaming.sinks import read_last_batch

PEAK_HOURS_SCHEMA = "hour int, total_volume bigint"
MONTHLY_COLLISIONS_SCHEMA = "year int, month int, collisions bigint, injured bigint, killed bigint"


def traffic_peak_hours_stream(raw: DataFrame) -> DataFrame:
    """Streaming total volume per hour of day over distinct valid count rows."""
    valid = valid_rows(raw, TRAFFIC_SPEC)
    raw_fields = [c for c in TRAFFIC_SPEC.keep if c in valid.columns]
    return valid.dropDuplicates(raw_fields).groupBy("hour").agg(
        F.sum("volume").cast("bigint").alias("total_volume")
    )


def collisions_monthly_stream(raw: DataFrame) -> DataFrame:
    """Streaming collisions, injuries and deaths per crash month, one per id."""
    valid = valid_rows(raw, COLLISIONS_SPEC)
    key = [COLLISIONS_SPEC.key] if COLLISIONS_SPEC.key in valid.columns else None
    distinct = valid.dropDuplicates(key) if key else valid.dropDuplicates()
    return distinct.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("collisions"),
        F.sum("persons_injured").cast("bigint").alias("injured"),
        F.sum("persons_killed").cast("bigint").alias("killed"),
    )


def peak_hours(spark: SparkSession, results_root: str) -> DataFrame:
    return read_last_batch(spark, results_root, PEAK_HOURS_SCHEMA)


def monthly_collisions(spark: SparkSession, results_root: str) -> DataFrame:
    return read_last_batch(spark, results_root, MONTHLY_COLLISIONS_SCHEMA)

"""How busy a street was when last counted before a collision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.functions.names import canonical_borough, is_known_borough, plain_name, plain_name_sql
from civicspark.functions.parsing import parse_int
from civicspark.operators.asof import latest_before
from civicspark.operators.conform import normalize_headers
from civicspark.plans.cleaning import CLEAN_COLLISIONS_CTES, canonical_borough_sql, clean_collisions, integer_sql, known_borough_sql
from civicspark.tables import read_table

STREET = ("borough", "street")


def interval_start() -> Column:
    """When a raw count interval began; NULL unless its parts make a date and a time of day."""
    parts = F.format_string("%04d-%02d-%02d %02d:%02d:00", *(parse_int(c) for c in ("yr", "m", "d", "hh", "mm")))
    return parts.try_cast("timestamp_ntz")


def street_counts(raw: DataFrame) -> DataFrame:
    """``(id, direction, borough, street, started, volume)``: the different valid counts of raw ``traffic_counts``.

    Counts without a street, a valid start or a volume of 0 or more, or
    outside the five boroughs, are left out. Streets are in the form of ``plain_name``.
    """
    counts = normalize_headers(raw).where(is_known_borough("boro")).select(
        "id", "direction", canonical_borough("boro").alias("borough"), plain_name("street").alias("street"),
        interval_start().alias("started"), parse_int("vol").alias("volume"),
    )
    return counts.where("volume >= 0 AND started IS NOT NULL AND street != ''").distinct()


def crash_times(collisions: DataFrame) -> DataFrame:
    """``(collision_id, borough, street, crashed_at)`` of cleaned collisions that name a street and a time of day."""
    time = F.when(F.col("crash_time").rlike(r"^[0-9]{1,2}:[0-9]{2}\z"), F.lpad("crash_time", 5, "0"))
    crashed_at = F.concat(F.col("crash_date").cast("string"), F.lit(" "), time, F.lit(":00")).try_cast("timestamp_ntz")
    named = collisions.select("collision_id", "borough", plain_name("on_street_name").alias("street"), crashed_at.alias("crashed_at"))
    return named.where("street != '' AND crashed_at IS NOT NULL")


def traffic_before_collision(collisions: DataFrame, traffic: DataFrame) -> DataFrame:
    """``(collision_id, crashed_at, counted_at, volume)``: the latest count of the collision's street up to the crash.

    ``volume`` is the largest of the counts that started then. Both are NULL if the street wasn't counted before.
    """
    counts = street_counts(traffic).select(*STREET, F.col("started").alias("counted_at"), "volume")
    found = latest_before(crash_times(collisions), counts, STREET, "crashed_at", "counted_at", "volume")
    return found.select("collision_id", "crashed_at", "counted_at", "volume")


def run_traffic_before_collision(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_before_collision(
        clean_collisions(read_table(spark, data_dir, "collisions")), read_table(spark, data_dir, "traffic_counts")
    )


# Reference SQL (DuckDB).
_PARTS = ", ".join(integer_sql(c) for c in ("Yr", "M", "D", "HH", "MM"))
TRAFFIC_BEFORE_COLLISION_SQL = f"""
WITH {CLEAN_COLLISIONS_CTES},
counts AS (
  SELECT {canonical_borough_sql('Boro')} AS borough, {plain_name_sql('street')} AS street, max({integer_sql('Vol')}) AS volume,
         TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00', {_PARTS}) AS TIMESTAMP) AS counted_at
  FROM traffic_counts WHERE {known_borough_sql('Boro')} AND {integer_sql('Vol')} >= 0 GROUP BY ALL
),
crashes AS (
  SELECT collision_id, borough, {plain_name_sql('on_street_name')} AS street,
         CASE WHEN regexp_full_match(crash_time, '[0-9]{{1,2}}:[0-9]{{2}}')
              THEN TRY_CAST(strftime(crash_date, '%Y-%m-%d') || ' ' || lpad(crash_time, 5, '0') || ':00' AS TIMESTAMP) END AS crashed_at
  FROM clean_collisions
)
SELECT collision_id, crashed_at, counted_at, volume
FROM (SELECT * FROM crashes WHERE street != '' AND crashed_at IS NOT NULL) c
ASOF LEFT JOIN (SELECT * FROM counts WHERE street != '' AND counted_at IS NOT NULL) t
  ON c.borough = t.borough AND c.street = t.street AND c.crashed_at >= t.counted_at"""

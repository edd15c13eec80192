"""Weekly traffic rhythm and a monthly borough profile across datasets.

* ``traffic_weekday_hour``: traffic counts per weekday and hour of day, the
  traffic counterpart of the weekday-by-hour request counts. Intervals whose
  year, month and day do not form a calendar date, or whose hour is not
  0-23, are left out.
* ``borough_monthly``: per canonical borough and month, requests opened and
  collisions with their injuries. Each dataset is aggregated to one row per
  (borough, year, month) first; the two aggregates are then joined, so no
  fact table meets another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.catalog import BOROUGHS
from civicspark.functions.numeric import round_half_up_ratio, round_half_up_sql
from civicspark.plans.cleaning import CLEAN_COLLISIONS_CTES, CLEAN_REQUESTS_CTES, CLEAN_TRAFFIC_CTES
from civicspark.plans.collisions import cleaned_collisions_from
from civicspark.plans.requests import cleaned_requests_from
from civicspark.plans.traffic import cleaned_traffic_from


def traffic_weekday_hour(clean: DataFrame) -> DataFrame:
    """``(day_of_week, hour, intervals, total_volume, avg_volume)``; weekday
    1 = Sunday .. 7 = Saturday; the mean is per interval, 1 place half up."""
    day = F.try_make_timestamp_ntz(
        F.col("year"), F.col("month"), F.col("day"), F.lit(0), F.lit(0), F.lit(0)
    )
    timed = clean.select(
        F.dayofweek(day).alias("day_of_week"), F.col("hour"), F.col("volume")
    ).where(F.col("day_of_week").isNotNull() & F.col("hour").between(0, 23))
    agg = timed.groupBy("day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("intervals"), F.sum("volume").alias("total_volume")
    )
    return agg.select(
        "day_of_week",
        "hour",
        "intervals",
        "total_volume",
        round_half_up_ratio("total_volume", "intervals", 1).alias("avg_volume"),
    ).orderBy("day_of_week", "hour")


def borough_monthly(requests: DataFrame, collisions: DataFrame) -> DataFrame:
    """``(borough, year, month, requests, collisions, injured)`` for the five
    boroughs, one row per month in which either dataset has rows; a missing
    side counts 0 (injured stays NULL when no count was stated)."""
    five = list(BOROUGHS)
    req = requests.where(F.col("borough").isin(five)).groupBy("borough", "year", "month").agg(
        F.count(F.lit(1)).alias("requests")
    )
    col = collisions.where(F.col("borough").isin(five)).groupBy("borough", "year", "month").agg(
        F.count(F.lit(1)).alias("collisions"), F.sum("persons_injured").alias("injured")
    )
    joined = req.join(col, ["borough", "year", "month"], "full")
    return joined.select(
        "borough",
        "year",
        "month",
        F.coalesce("requests", F.lit(0).cast("bigint")).alias("requests"),
        F.coalesce("collisions", F.lit(0).cast("bigint")).alias("collisions"),
        F.when(F.col("collisions").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("injured")).alias("injured"),
    ).orderBy("borough", "year", "month")


def run_traffic_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_weekday_hour(cleaned_traffic_from(spark, data_dir))


def run_borough_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_monthly(cleaned_requests_from(spark, data_dir), cleaned_collisions_from(spark, data_dir))


# Reference SQL (DuckDB) over the raw tables.

TRAFFIC_WEEKDAY_HOUR_SQL = f"""WITH {CLEAN_TRAFFIC_CTES},
timed AS (
  SELECT CAST(dayofweek(TRY(make_date(year, month, day))) + 1 AS INTEGER) AS day_of_week, hour, volume
  FROM clean_traffic
)
SELECT day_of_week, hour, count(*) AS intervals, CAST(sum(volume) AS BIGINT) AS total_volume,
       {round_half_up_sql('sum(volume)', 'count(*)', 1)} AS avg_volume
FROM timed WHERE day_of_week IS NOT NULL AND hour BETWEEN 0 AND 23 GROUP BY day_of_week, hour"""

_FIVE = ", ".join(f"'{b}'" for b in BOROUGHS)

BOROUGH_MONTHLY_SQL = f"""WITH {CLEAN_REQUESTS_CTES}, {CLEAN_COLLISIONS_CTES},
r AS (SELECT borough, year, month, count(*) AS requests FROM clean_requests
      WHERE borough IN ({_FIVE}) GROUP BY ALL),
c AS (SELECT borough, year, month, count(*) AS collisions, CAST(sum(persons_injured) AS BIGINT) AS injured
      FROM clean_collisions WHERE borough IN ({_FIVE}) GROUP BY ALL)
SELECT coalesce(r.borough, c.borough) AS borough, coalesce(r.year, c.year) AS year,
       coalesce(r.month, c.month) AS month, coalesce(r.requests, 0) AS requests,
       coalesce(c.collisions, 0) AS collisions,
       CASE WHEN c.collisions IS NULL THEN CAST(0 AS BIGINT) ELSE c.injured END AS injured
FROM r FULL JOIN c ON r.borough = c.borough AND r.year = c.year AND r.month = c.month"""

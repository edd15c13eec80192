"""Traffic volume reports: per borough and hour, per year, and peak hours.

NULL boroughs and NULL or out-of-range hours survive cleaning and appear as
groups of their own. Totals are 64-bit sums of the integer volumes; the mean
is computed exactly from the integer total and row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.functions.numeric import round_half_up_ratio, round_half_up_sql
from civicspark.plans.cleaning import CLEAN_TRAFFIC_CTES, clean_traffic
from civicspark.tables import read_table


def traffic_borough_hour(clean: DataFrame) -> DataFrame:
    """Mean volume per count row (1 place) and total volume per borough and hour."""
    agg = clean.groupBy("borough", "hour").agg(
        F.sum("volume").alias("total_volume"), F.count(F.lit(1)).alias("_rows")
    )
    return agg.select(
        "borough",
        "hour",
        round_half_up_ratio("total_volume", "_rows", 1).alias("avg_volume"),
        "total_volume",
    ).orderBy(F.col("borough").asc_nulls_last(), F.col("hour").asc_nulls_last())


def traffic_yearly(clean: DataFrame) -> DataFrame:
    """Total volume per year and borough."""
    return clean.groupBy("year", "borough").agg(F.sum("volume").alias("total_volume")).orderBy(
        "year", F.col("borough").asc_nulls_last()
    )


def traffic_peak_hours(clean: DataFrame) -> DataFrame:
    """Total volume per hour of day, busiest first; every hour value is listed."""
    return clean.groupBy("hour").agg(F.sum("volume").alias("total_volume")).orderBy(
        F.col("total_volume").desc(), F.col("hour").asc_nulls_last()
    )


def cleaned_traffic_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_traffic(read_table(spark, data_dir, "traffic_counts"))


def run_traffic_borough_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_borough_hour(cleaned_traffic_from(spark, data_dir))


def run_traffic_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_yearly(cleaned_traffic_from(spark, data_dir))


def run_traffic_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_peak_hours(cleaned_traffic_from(spark, data_dir))


# Reference SQL (DuckDB) over the raw table ``traffic_counts``.

TRAFFIC_BOROUGH_HOUR_SQL = f"""WITH {CLEAN_TRAFFIC_CTES}
SELECT borough, hour, {round_half_up_sql('sum(volume)', 'count(*)', 1)} AS avg_volume,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM clean_traffic GROUP BY borough, hour"""

TRAFFIC_YEARLY_SQL = f"""WITH {CLEAN_TRAFFIC_CTES}
SELECT year, borough, CAST(sum(volume) AS BIGINT) AS total_volume
FROM clean_traffic GROUP BY year, borough"""

TRAFFIC_PEAK_HOURS_SQL = f"""WITH {CLEAN_TRAFFIC_CTES}
SELECT hour, CAST(sum(volume) AS BIGINT) AS total_volume FROM clean_traffic GROUP BY hour"""

"""Service request reports: volumes, types, resolution times and trends.

Each report takes the cleaned requests table and returns a small aggregate.
All of them are hash aggregations with map-side partial aggregation, so the
shuffle carries one row per group per map task whatever the skew of the
group keys; ranking windows and sorts run only on the aggregates.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.functions.numeric import round_half_up_ratio, round_half_up_sql
from civicspark.operators.filters import range_filter
from civicspark.operators.summaries import counts, top_k, with_rank
from civicspark.plans.cleaning import CLEAN_REQUESTS_CTES, clean_requests
from civicspark.tables import read_table

# Requests closed within this many hours count in resolution statistics.
RESOLUTION_WINDOW_HOURS = (0, 720)


def requests_by_borough(clean: DataFrame) -> DataFrame:
    """Requests per canonical borough, ranked: 1 is the largest; ties share a rank."""
    totals = counts(clean, ["borough"], "total_complaints")
    return with_rank(totals, "total_complaints").orderBy("rank", F.col("borough").asc_nulls_last())


def top_request_types(clean: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` most frequent exact complaint types; NULL competes as a group."""
    return top_k(counts(clean, ["complaint_type"]), "count", ["complaint_type"], n)


def resolution_by_agency(
    clean: DataFrame, lo: float = RESOLUTION_WINDOW_HOURS[0], hi: float = RESOLUTION_WINDOW_HOURS[1]
) -> DataFrame:
    """Mean resolution hours (2 places) and case count per agency and borough,
    over requests closed within ``[lo, hi]`` hours.

    Sums whole seconds as integers and divides once, so the mean does not
    depend on the order in which partial sums are combined.
    """
    within = range_filter(clean, "resolution_hours", lo, hi)
    agg = within.groupBy("agency", "borough").agg(
        F.count(F.lit(1)).alias("total_cases"),
        F.sum(F.round(F.col("resolution_hours") * 3600).cast("long")).alias("_seconds"),
    )
    return agg.withColumn("_den", F.col("total_cases") * F.lit(3600)).select(
        "agency",
        "borough",
        round_half_up_ratio("_seconds", "_den", 2).alias("avg_hours"),
        "total_cases",
    ).orderBy(F.col("total_cases").desc(), F.col("agency").asc_nulls_last(), F.col("borough").asc_nulls_last())


def requests_monthly(clean: DataFrame) -> DataFrame:
    """Requests per (year, month) of opening; empty months are absent."""
    return counts(clean, ["year", "month"]).orderBy("year", "month")


def requests_weekday_hour(clean: DataFrame) -> DataFrame:
    """Requests per (weekday, hour) of opening; empty cells are absent."""
    return counts(clean, ["day_of_week", "hour"]).orderBy("day_of_week", "hour")


def open_backlog(clean: DataFrame) -> DataFrame:
    """Requests still open (no closing time) per agency and status, with the
    oldest and newest opening times: ``(agency, status, open_requests,
    oldest_opened, newest_opened)``, largest backlog first."""
    still_open = clean.where(F.col("closed_date").isNull())
    return still_open.groupBy("agency", "status").agg(
        F.count(F.lit(1)).alias("open_requests"),
        F.min("created_date").alias("oldest_opened"),
        F.max("created_date").alias("newest_opened"),
    ).orderBy(
        F.col("open_requests").desc(), F.col("agency").asc_nulls_last(), F.col("status").asc_nulls_last()
    )


def request_types_distinct_approx(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct complaint types per borough (HyperLogLog++), with the
    exact request count. Sketches merge map-side, so no borough's rows meet in
    one task."""
    return clean.groupBy("borough").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("complaint_type", rsd).alias("types"),
    ).orderBy(F.col("borough").asc_nulls_last())


def resolution_quantiles_approx(
    clean: DataFrame,
    accuracy: int = 10_000,
    lo: float = RESOLUTION_WINDOW_HOURS[0],
    hi: float = RESOLUTION_WINDOW_HOURS[1],
) -> DataFrame:
    """Approximate median and 90th percentile of resolution hours per agency.

    Uses mergeable quantile sketches (``percentile_approx``): rank error at
    most ``cases / accuracy``, and every returned value occurs in the group.
    """
    within = range_filter(clean, "resolution_hours", lo, hi)
    return within.groupBy("agency").agg(
        F.count(F.lit(1)).alias("cases"),
        F.percentile_approx("resolution_hours", 0.5, accuracy).alias("p50"),
        F.percentile_approx("resolution_hours", 0.9, accuracy).alias("p90"),
    ).orderBy(F.col("agency").asc_nulls_last())


def resolution_monthly_approx(
    clean: DataFrame,
    accuracy: int = 10_000,
    lo: float = RESOLUTION_WINDOW_HOURS[0],
    hi: float = RESOLUTION_WINDOW_HOURS[1],
) -> DataFrame:
    """Monthly trend of resolution time per borough: cases closed within
    ``[lo, hi]`` hours and the approximate median and 90th percentile of their
    resolution hours, per (borough, year, month) of opening.

    Quantile sketches merge map-side, so a borough or month holding most
    requests never gathers its values in one task; the rank error is at most
    ``cases / accuracy`` and every returned value occurs in its group.
    """
    within = range_filter(clean, "resolution_hours", lo, hi)
    return within.groupBy("borough", "year", "month").agg(
        F.count(F.lit(1)).alias("cases"),
        F.percentile_approx("resolution_hours", 0.5, accuracy).alias("p50"),
        F.percentile_approx("resolution_hours", 0.9, accuracy).alias("p90"),
    ).orderBy(F.col("borough").asc_nulls_last(), "year", "month")


def top_request_types_approx(clean: DataFrame, n: int = 15, eps: float = 0.001) -> DataFrame:
    """The ``n`` most frequent complaint types from mergeable Misra-Gries
    summaries, for inputs with too many distinct types to count exactly;
    ``approx_count`` is within ``eps`` times the row count of the exact count."""
    # The sketch's error is 3.5 / (size of its table), of which 3/4 can be in use.
    tracked = max(n, math.ceil(3.5 / eps))
    top = clean.select(F.expr(f"approx_top_k(complaint_type, {n}, {tracked})").alias("top"))
    return top.select(F.inline("top").alias("complaint_type", "approx_count")).orderBy(
        F.desc("approx_count"), F.asc_nulls_last("complaint_type")
    )


def cleaned_requests_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_requests(read_table(spark, data_dir, "service_requests"))


def run_requests_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests_by_borough(cleaned_requests_from(spark, data_dir))


def run_top_request_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_request_types(cleaned_requests_from(spark, data_dir))


def run_resolution_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolution_by_agency(cleaned_requests_from(spark, data_dir))


def run_requests_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests_monthly(cleaned_requests_from(spark, data_dir))


def run_requests_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests_weekday_hour(cleaned_requests_from(spark, data_dir))


def run_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_backlog(cleaned_requests_from(spark, data_dir))


def run_request_types_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_types_distinct_approx(cleaned_requests_from(spark, data_dir))


def run_top_request_types_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_request_types_approx(cleaned_requests_from(spark, data_dir))


def run_resolution_monthly_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolution_monthly_approx(cleaned_requests_from(spark, data_dir))


def run_resolution_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolution_quantiles_approx(cleaned_requests_from(spark, data_dir))


# Reference SQL (DuckDB) over the raw table ``service_requests``.

REQUESTS_BY_BOROUGH_SQL = f"""WITH {CLEAN_REQUESTS_CTES}
SELECT borough, count(*) AS total_complaints,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM clean_requests GROUP BY borough"""

TOP_REQUEST_TYPES_SQL = f"""WITH {CLEAN_REQUESTS_CTES}
SELECT complaint_type, count(*) AS count FROM clean_requests GROUP BY complaint_type
ORDER BY count DESC, complaint_type ASC NULLS LAST LIMIT 15"""

RESOLUTION_BY_AGENCY_SQL = f"""WITH {CLEAN_REQUESTS_CTES},
within AS (
  SELECT agency, borough, CAST(round(resolution_hours * 3600) AS BIGINT) AS seconds
  FROM clean_requests WHERE resolution_hours BETWEEN 0 AND 720
)
SELECT agency, borough,
       {round_half_up_sql('sum(seconds)', '3600 * count(*)', 2)} AS avg_hours,
       count(*) AS total_cases
FROM within GROUP BY agency, borough"""

REQUESTS_MONTHLY_SQL = f"""WITH {CLEAN_REQUESTS_CTES}
SELECT year, month, count(*) AS count FROM clean_requests GROUP BY year, month"""

REQUESTS_WEEKDAY_HOUR_SQL = f"""WITH {CLEAN_REQUESTS_CTES}
SELECT day_of_week, hour, count(*) AS count FROM clean_requests GROUP BY day_of_week, hour"""

OPEN_BACKLOG_SQL = f"""WITH {CLEAN_REQUESTS_CTES}
SELECT agency, status, count(*) AS open_requests, min(created_date) AS oldest_opened,
       max(created_date) AS newest_opened
FROM clean_requests WHERE closed_date IS NULL GROUP BY agency, status"""

"""Requests and resolution times by borough, agency and month, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.functions.labels import month_label
from civicspark.functions.numeric import round_half_up_ratio, round_half_up_sql
from civicspark.plans.cleaning import CLEAN_REQUESTS_CTES, clean_requests
from civicspark.plans.requests import RESOLUTION_WINDOW_HOURS
from civicspark.tables import read_table

LEVELS = {"borough": "all_boroughs", "agency": "all_agencies", "month": "all_months"}


def request_subtotals(clean: DataFrame) -> DataFrame:
    """``(borough, agency, month, all_boroughs, all_agencies, all_months, requests, resolved, avg_hours)``.

    One row per combination of the three, and one per subtotal over one, two or all of them. A column
    that is summed over is NULL and its ``all_`` flag true, which tells it from requests without an agency.
    ``resolved`` counts requests closed within 30 days, and ``avg_hours`` is their mean.

    Requests are first counted per combination, and only these counts are summed up to
    the eight kinds of rows, so the work beyond one grouping doesn't grow with the requests.
    """
    resolved = F.col("resolution_hours").between(*RESOLUTION_WINDOW_HOURS)
    seconds = F.when(resolved, F.round(F.col("resolution_hours") * 3600).cast("long"))
    counts = clean.withColumn("month", month_label("year", "month")).groupBy(*LEVELS).agg(
        F.count("*").alias("requests"), F.count_if(resolved).alias("resolved"), F.sum(seconds).alias("seconds")
    )
    summed = counts.cube(*LEVELS).agg(
        *((F.grouping(level) == 1).alias(flag) for level, flag in LEVELS.items()),
        *(F.sum(c).alias(c) for c in ("requests", "resolved", "seconds")),
    )
    return summed.withColumn("parts", F.col("resolved") * 3600).select(
        *LEVELS, *LEVELS.values(), "requests", "resolved", round_half_up_ratio("seconds", "parts", 2).alias("avg_hours")
    )


def run_request_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_subtotals(clean_requests(read_table(spark, data_dir, "service_requests")))


# Reference SQL (DuckDB): every kind of row is grouped by itself, from the requests.
def _grouped_sql(levels: tuple[str, ...]) -> str:
    kept = ", ".join(c if c in levels else f"NULL AS {c}" for c in LEVELS)
    flags = ", ".join(f"{str(c not in levels).lower()} AS {flag}" for c, flag in LEVELS.items())
    mean = round_half_up_sql("CAST(sum(seconds) AS BIGINT)", "3600 * count(seconds)", 2)
    grouping = f"GROUP BY {', '.join(levels)}" if levels else ""
    return f"SELECT {kept}, {flags}, count(*) AS requests, count(seconds) AS resolved, {mean} AS avg_hours FROM timed {grouping}"


REQUEST_SUBTOTALS_SQL = f"""
WITH {CLEAN_REQUESTS_CTES},
timed AS (
  SELECT borough, agency, strftime(created_date, '%Y-%m') AS month,
         CASE WHEN resolution_hours BETWEEN 0 AND 720 THEN CAST(round(resolution_hours * 3600) AS BIGINT) END AS seconds
  FROM clean_requests
)
""" + " UNION ALL ".join(_grouped_sql(tuple(c for i, c in enumerate(LEVELS) if kind >> i & 1)) for kind in range(8))

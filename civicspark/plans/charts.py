"""Chart-ready tables: labelled series, a zero-filled matrix and long forms.

Charting tools need the data reshaped and labelled; that work is done here on
Spark, over the small report aggregates, and returned as tables. Nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicspark.catalog import WEEKDAY_LABELS
from civicspark.functions.labels import hour_label, month_label, thousands_label
from civicspark.plans import collisions as collision_reports
from civicspark.plans import requests as request_reports
from civicspark.plans import traffic as traffic_reports
from civicspark.plans.cleaning import CLEAN_COLLISIONS_CTES, CLEAN_REQUESTS_CTES, CLEAN_TRAFFIC_CTES

HOURS = tuple(range(24))


def monthly_series(monthly: DataFrame, metric: str = "count") -> DataFrame:
    """``(position, period, value)``: months numbered from 0 in chronological
    order with no gaps, a ``YYYY-MM`` label and the chosen metric.

    The numbering window is global, so it runs over the monthly aggregate,
    whose size is the number of months covered.
    """
    w = Window.orderBy("year", "month")
    return monthly.select(
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        month_label("year", "month").alias("period"),
        F.col(metric).cast("bigint").alias("value"),
    ).orderBy("position")


def weekday_hour_matrix(weekday_hour: DataFrame) -> DataFrame:
    """Seven rows, Sunday to Saturday, with counts for hours 0-23 as ``h00 .. h23``,
    zero where no request was opened."""
    spark = weekday_hour.sparkSession
    labels = F.array(*[F.lit(d) for d in WEEKDAY_LABELS])
    days = spark.range(1, len(WEEKDAY_LABELS) + 1).select(
        F.col("id").cast("int").alias("day_of_week"),
        F.element_at(labels, F.col("id").cast("int")).alias("day"),
    )
    cells = weekday_hour.groupBy("day_of_week").pivot("hour", list(HOURS)).agg(F.sum("count"))
    cells = cells.select(
        "day_of_week", *[F.col(str(h)).cast("bigint").alias(f"h{h:02d}") for h in HOURS]
    )
    hour_cols = [f"h{h:02d}" for h in HOURS]
    # At most seven rows on each side.
    matrix = days.join(F.broadcast(cells), "day_of_week", "left")
    return matrix.select(
        "day_of_week", "day", *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in hour_cols]
    ).orderBy("day_of_week")


def severity_long(severity: DataFrame) -> DataFrame:
    """Collision severity in long form: ``total_collisions`` and
    ``total_injured`` per borough as ``(borough, metric, value)``."""
    return severity.select("borough", "total_collisions", "total_injured").unpivot(
        ["borough"], ["total_collisions", "total_injured"], "metric", "value"
    ).orderBy(F.col("borough").asc_nulls_last(), "metric")


def bar_series(df: DataFrame, label: str, value: str, hour_labels: bool = False) -> DataFrame:
    """``(label, value, value_label)`` with thousands separators in the value
    label; hours are labelled ``HH:00``."""
    lab = hour_label(label) if hour_labels else F.col(label)
    return df.select(
        lab.alias("label"),
        F.col(value).cast("bigint").alias("value"),
        thousands_label(value).alias("value_label"),
    )


def borough_bar_series(by_borough: DataFrame) -> DataFrame:
    return bar_series(by_borough, "borough", "total_complaints")


def hour_bar_series(peak_hours: DataFrame) -> DataFrame:
    return bar_series(peak_hours, "hour", "total_volume", hour_labels=True)


def run_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_series(request_reports.run_requests_monthly(spark, data_dir), "count")


def run_collision_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_series(collision_reports.run_collisions_monthly(spark, data_dir), "collisions")


def run_weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_hour_matrix(request_reports.run_requests_weekday_hour(spark, data_dir))


def run_borough_bar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_bar_series(request_reports.run_requests_by_borough(spark, data_dir))


def run_hour_bar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return hour_bar_series(traffic_reports.run_traffic_peak_hours(spark, data_dir))


def run_severity_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return severity_long(collision_reports.run_collision_severity(spark, data_dir))


# Reference SQL (DuckDB) over the raw tables.

MONTHLY_SERIES_SQL = f"""WITH {CLEAN_REQUESTS_CTES}
SELECT CAST(row_number() OVER (ORDER BY year, month) - 1 AS INTEGER) AS position,
       printf('%d-%02d', year, month) AS period, count(*) AS value
FROM clean_requests GROUP BY year, month"""

COLLISION_MONTHLY_SERIES_SQL = f"""WITH {CLEAN_COLLISIONS_CTES}
SELECT CAST(row_number() OVER (ORDER BY year, month) - 1 AS INTEGER) AS position,
       printf('%d-%02d', year, month) AS period, count(*) AS value
FROM clean_collisions GROUP BY year, month"""

_WEEKDAYS_SQL = "weekdays(day_of_week, day) AS (VALUES " + ", ".join(
    f"({i + 1}, '{d}')" for i, d in enumerate(WEEKDAY_LABELS)
) + ")"

WEEKDAY_HOUR_MATRIX_SQL = f"""WITH {CLEAN_REQUESTS_CTES}, {_WEEKDAYS_SQL}
SELECT CAST(w.day_of_week AS INTEGER) AS day_of_week, w.day,
       {', '.join(f'CAST(count(r.hour) FILTER (WHERE r.hour = {h}) AS BIGINT) AS h{h:02d}' for h in HOURS)}
FROM weekdays w LEFT JOIN clean_requests r ON r.day_of_week = w.day_of_week
GROUP BY w.day_of_week, w.day"""

BOROUGH_BAR_SERIES_SQL = f"""WITH {CLEAN_REQUESTS_CTES}
SELECT borough AS label, count(*) AS value, format('{{:,}}', count(*)) AS value_label
FROM clean_requests GROUP BY borough"""

HOUR_BAR_SERIES_SQL = f"""WITH {CLEAN_TRAFFIC_CTES}
SELECT CASE WHEN hour IS NOT NULL THEN printf('%02d:00', hour) END AS label,
       CAST(sum(volume) AS BIGINT) AS value, format('{{:,}}', CAST(sum(volume) AS BIGINT)) AS value_label
FROM clean_traffic GROUP BY hour"""

SEVERITY_LONG_SQL = f"""WITH {CLEAN_COLLISIONS_CTES},
severity AS (
  SELECT borough, count(*) AS total_collisions, CAST(sum(persons_injured) AS BIGINT) AS total_injured
  FROM clean_collisions GROUP BY borough
)
SELECT borough, 'total_collisions' AS metric, total_collisions AS value FROM severity
UNION ALL
SELECT borough, 'total_injured' AS metric, total_injured AS value FROM severity"""

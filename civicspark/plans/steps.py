"""Each cleaning step as a stand-alone query over a raw table.

These expose the building blocks of the cleaners (header conforming, value
requirements, ranges, allow-lists, parsers, calendar parts, elapsed time,
canonical names and both kinds of deduplication) so each can be inspected and
checked on real input on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.catalog import TRAFFIC_SPEC
from civicspark.functions.calendar import calendar_columns, elapsed_hours
from civicspark.functions.names import canonical_borough
from civicspark.functions.parsing import parse_int, parse_timestamp
from civicspark.operators.conform import conform, normalize_headers
from civicspark.operators.dedup import distinct_rows, keep_one_per_key
from civicspark.operators.filters import allow_list, range_filter, require_values
from civicspark.plans.cleaning import (
    CLEAN_REQUESTS_CTES,
    COLLISION_INPUT_COLUMNS,
    canonical_borough_sql,
    integer_sql,
    known_borough_sql,
    timestamp_sql,
)
from civicspark.plans.requests import RESOLUTION_WINDOW_HOURS, cleaned_requests_from
from civicspark.tables import read_table

def run_conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic counts with normalised headers and the spec's columns, in order."""
    return conform(read_table(spark, data_dir, "traffic_counts"), TRAFFIC_SPEC.keep)


def run_require_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collisions with both a crash date and a borough present (empty text counts)."""
    df = normalize_headers(read_table(spark, data_dir, "collisions"))
    return require_values(df, ["crash_date", "borough"]).select("collision_id", "crash_date", "borough")


def run_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned requests resolved within the resolution window, inclusive."""
    lo, hi = RESOLUTION_WINDOW_HOURS
    kept = range_filter(cleaned_requests_from(spark, data_dir), "resolution_hours", lo, hi)
    return kept.select("unique_key", "resolution_hours")


def run_allow_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collision rows naming one of the five boroughs; text unchanged."""
    return allow_list(read_table(spark, data_dir, "collisions"), "borough").select("collision_id", "borough")


def run_parse_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request open and close text parsed into zone-less timestamps."""
    raw = read_table(spark, data_dir, "service_requests")
    return raw.select(
        "unique_key",
        F.col("created_date").alias("created_text"),
        parse_timestamp("created_date").alias("created_date"),
        parse_timestamp("closed_date").alias("closed_date"),
    )


def run_parse_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct traffic volume text and the integer it parses to."""
    vols = read_table(spark, data_dir, "traffic_counts").select(F.col("Vol").alias("vol")).distinct()
    return vols.select("vol", parse_int("vol").alias("volume"))


def _requests_opened(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "service_requests")
    typed = raw.select(
        "unique_key",
        parse_timestamp("created_date").alias("created_date"),
        parse_timestamp("closed_date").alias("closed_date"),
    )
    return typed.where(F.col("created_date").isNotNull())


def run_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, weekday (1 = Sunday) and hour of each request's opening."""
    opened = _requests_opened(spark, data_dir)
    parts = calendar_columns("created_date")
    return opened.select("unique_key", "created_date", *[e.alias(n) for n, e in parts.items()])


def run_elapsed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall-clock hours from opening to closing of each request."""
    opened = _requests_opened(spark, data_dir)
    return opened.select(
        "unique_key", "created_date", "closed_date",
        elapsed_hours("created_date", "closed_date").alias("hours"),
    )


def run_canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw borough text across the three datasets and its canonical name."""
    texts = (
        read_table(spark, data_dir, "service_requests").select(F.col("borough").alias("raw"))
        .union(read_table(spark, data_dir, "traffic_counts").select(F.col("Boro").alias("raw")))
        .union(read_table(spark, data_dir, "collisions").select(F.col("borough").alias("raw")))
        .distinct()
    )
    return texts.select("raw", canonical_borough("raw").alias("borough"))


def run_dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw collision report per collision id, all columns unchanged."""
    return keep_one_per_key(read_table(spark, data_dir, "collisions"), "collision_id")


def run_dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw traffic counts with exact repeated rows removed."""
    return distinct_rows(read_table(spark, data_dir, "traffic_counts"))


# Reference SQL (DuckDB) over the raw tables.

CONFORM_COLUMNS_SQL = """SELECT ID AS id, Yr AS yr, M AS m, D AS d, HH AS hh, MM AS mm, Vol AS vol,
       Boro AS boro, Direction AS direction, fromSt AS fromst, toSt AS tost FROM traffic_counts"""

REQUIRE_VALUES_SQL = """SELECT collision_id, crash_date, borough FROM collisions
WHERE crash_date IS NOT NULL AND borough IS NOT NULL"""

RANGE_FILTER_SQL = f"""WITH {CLEAN_REQUESTS_CTES}
SELECT unique_key, resolution_hours FROM clean_requests WHERE resolution_hours BETWEEN 0 AND 720"""

ALLOW_LIST_SQL = f"SELECT collision_id, borough FROM collisions WHERE {known_borough_sql('borough')}"

PARSE_TEMPORAL_SQL = f"""SELECT unique_key, created_date AS created_text,
       {timestamp_sql('created_date')} AS created_date, {timestamp_sql('closed_date')} AS closed_date
FROM service_requests"""

PARSE_NUMERIC_SQL = f"SELECT vol, {integer_sql('vol')} AS volume FROM (SELECT DISTINCT Vol AS vol FROM traffic_counts)"

_OPENED_SQL = f"""opened AS (
  SELECT * FROM (SELECT unique_key, {timestamp_sql('created_date')} AS created_date,
                        {timestamp_sql('closed_date')} AS closed_date FROM service_requests)
  WHERE created_date IS NOT NULL)"""

CALENDAR_PARTS_SQL = f"""WITH {_OPENED_SQL}
SELECT unique_key, created_date, CAST(year(created_date) AS INTEGER) AS year,
       CAST(month(created_date) AS INTEGER) AS month,
       CAST(dayofweek(created_date) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(created_date) AS INTEGER) AS hour
FROM opened"""

ELAPSED_HOURS_SQL = f"""WITH {_OPENED_SQL}
SELECT unique_key, created_date, closed_date,
       date_diff('second', created_date, closed_date) / 3600.0 AS hours
FROM opened"""

CANONICAL_NAMES_SQL = f"""SELECT raw, {canonical_borough_sql('raw')} AS borough FROM (
  SELECT borough AS raw FROM service_requests UNION SELECT Boro FROM traffic_counts
  UNION SELECT borough FROM collisions)"""

DEDUP_BY_KEY_SQL = f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY collision_id ORDER BY
    {', '.join(f'{c} ASC NULLS LAST' for c in COLLISION_INPUT_COLUMNS if c != 'collision_id')}) AS rn
  FROM collisions) WHERE rn = 1"""

DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM traffic_counts"

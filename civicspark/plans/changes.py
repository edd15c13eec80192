"""What a later pull changes in the cleaned requests, field by field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.catalog import REQUESTS_SPEC
from civicspark.plans.cleaning import clean_requests_ctes, write_cleaned
from civicspark.plans.upsert import merge_requests
from civicspark.storage import fresh_dir
from civicspark.tables import read_table

TIMES, COORDINATES = ("created_date", "closed_date"), ("latitude", "longitude")
FIELDS = (*TIMES, "agency", "complaint_type", "descriptor", "status", "borough", *COORDINATES, "city", "zip_code")


def field_text(field: str) -> Column:
    """A field as text: times to the second, coordinates with 8 decimals."""
    if field in TIMES:
        return F.date_format(field, "yyyy-MM-dd HH:mm:ss")
    if field in COORDINATES:
        return F.when(F.col(field).isNotNull(), F.format_string("%.8f", field))
    return F.col(field)


def field_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(unique_key, field, change, old_value, new_value)``: one row per request and field whose text differs.

    Both tables have one row per ``unique_key``, and NULL is one key. ``change`` is ``added`` for requests
    that only ``after`` has, ``removed`` for those that only ``before`` has, else ``changed``. Putting each new value in its place in
    ``before`` gives the texts of ``after``.
    """
    def texts(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.col("unique_key").alias(f"{name}_key"), F.struct(*(field_text(f).alias(f) for f in FIELDS)).alias(name))

    old, new = F.col("old"), F.col("new")
    both = texts(before, "old").join(texts(after, "new"), F.col("old_key").eqNullSafe(F.col("new_key")), "full")
    change = F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    pairs = F.inline(F.array(*(
        F.struct(F.lit(f).alias("field"), change.alias("change"), old[f].alias("old_value"), new[f].alias("new_value")) for f in FIELDS
    )))
    return both.select(F.coalesce("old_key", "new_key").alias("unique_key"), pairs).where("NOT old_value <=> new_value")


def apply_changes(before: DataFrame, changes: DataFrame) -> DataFrame:
    """The texts of all fields after the changes: ``unique_key`` and ``FIELDS``, one row per request."""
    kept = before.select("unique_key", F.inline(F.array(*(
        F.struct(F.lit(f).alias("field"), F.lit(0).alias("order"), field_text(f).alias("value")) for f in FIELDS
    ))))
    new = changes.select("unique_key", "field", F.lit(1).alias("order"), F.col("new_value").alias("value"))
    latest = F.max_by(F.struct("value"), "order")["value"]
    return kept.union(new).groupBy("unique_key").pivot("field", list(FIELDS)).agg(latest)


def run_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ``service_requests`` into a table, merge ``request_refresh`` and return what differs."""
    written = write_cleaned(read_table(spark, data_dir, "service_requests"), REQUESTS_SPEC, fresh_dir(spark, "requests-before"))
    before = spark.read.parquet(written.path)
    return field_changes(before, merge_requests(before, read_table(spark, data_dir, "request_refresh")))


def _table_sql(source: str) -> str:
    texts = {f: f"strftime({f}, '%Y-%m-%d %H:%M:%S')" for f in TIMES} | {f: f"printf('%.8f', {f})" for f in COORDINATES}
    columns = ", ".join(f"{texts.get(f, f)} AS {f}" for f in FIELDS)
    return f"(WITH {clean_requests_ctes(source)} SELECT unique_key, {columns} FROM clean_requests)"


# Reference SQL (DuckDB).
REFRESH_CHANGES_SQL = f"""
WITH before AS {_table_sql('service_requests')},
after AS {_table_sql('(SELECT * FROM service_requests UNION ALL BY NAME SELECT * FROM request_refresh)')}
""" + " UNION ALL ".join(f"""
SELECT a.unique_key, '{f}' AS field, CASE WHEN b.borough IS NULL THEN 'added' ELSE 'changed' END AS change,
       b.{f} AS old_value, a.{f} AS new_value
FROM after a LEFT JOIN before b ON a.unique_key IS NOT DISTINCT FROM b.unique_key WHERE a.{f} IS DISTINCT FROM b.{f}""" for f in FIELDS)

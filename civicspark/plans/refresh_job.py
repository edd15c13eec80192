"""Taking in a later pull of requests, with work in proportion to what it changes.

The job keeps two tables by month of opening (see ``civicspark.sources.monthly``): ``requests``,
the cleaned requests with one row per ``unique_key``, and ``report``, the number of requests and of
open ones per borough and month. A pull is compared with the requests whose keys it
names. Only months that gain, lose or change a request are written again, and of the report only
those with another number. Both are committed together, so an interrupted job changes nothing
and can be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.catalog import REQUESTS_SPEC
from civicspark.plans.audit import rejected_rows
from civicspark.plans.cleaning import clean_requests, clean_requests_ctes, deduplicate, valid_rows
from civicspark.sources.monthly import commit, next_version, read_months, write_months
from civicspark.sources.sinks import write_table, written
from civicspark.storage import fresh_dir
from civicspark.tables import read_table

REQUESTS_SCHEMA = (
    "unique_key string, created_date timestamp_ntz, closed_date timestamp_ntz, agency string, complaint_type string, "
    "descriptor string, status string, borough string, latitude double, longitude double, city string, zip_code string, "
    "year int, month int, day_of_week int, hour int, resolution_hours double"
)
REPORT_SCHEMA = "borough string, year int, month int, requests bigint, open bigint"
LINE = ["borough", "year", "month"]
LINES_SCHEMA = "borough string, year int, month int, requests_before bigint, requests_after bigint, open_before bigint, open_after bigint"


def start_store(spark: SparkSession, raw: DataFrame, store: str) -> None:
    """Clean a first pull into the store and write its report."""
    version = next_version(spark, store)
    requests = write_months(clean_requests(raw).to(spark.createDataFrame([], REQUESTS_SCHEMA).schema), store, "requests", version)
    is_open = F.col("closed_date").isNull().cast("long")
    report = requests.groupBy(*LINE).agg(F.count("*").alias("requests"), F.sum(is_open).alias("open"))
    report = write_months(report, store, "report", version)
    commit(spark, store, version, {"requests": requests, "report": report})


def changed_requests(spark: SparkSession, current: DataFrame, raw: DataFrame) -> DataFrame:
    """``(key, old, new)``: the requests that a raw pull adds (``old`` is NULL) or changes, as whole rows."""
    fresh = written(spark, valid_rows(raw, REQUESTS_SPEC).select(*current.columns), "fresh-requests")
    keys = fresh.select(F.col("unique_key").alias("key")).distinct()
    known = written(spark, current.join(keys, F.col("unique_key").eqNullSafe(F.col("key")), "left_semi"), "known-requests")
    merged = deduplicate(known.union(fresh), REQUESTS_SPEC).select(F.col("unique_key").alias("key"), F.struct(*current.columns).alias("new"))
    old = known.select(F.col("unique_key").alias("old_key"), F.struct(*current.columns).alias("old"))
    pairs = merged.join(old, F.col("key").eqNullSafe(F.col("old_key")), "left")
    return written(spark, pairs.where("NOT old <=> new").select("key", "old", "new"), "changed-requests")


def changed_lines(changes: DataFrame, report: DataFrame) -> DataFrame:
    """The report lines whose numbers the changed requests alter, before and after (0: no requests)."""
    moves = changes.where("old IS NOT NULL").select("old.*", F.lit(-1).alias("n")).union(changes.select("new.*", F.lit(1).alias("n")))
    more = moves.groupBy(*LINE).agg(
        F.sum("n").alias("more"), F.sum(F.when(F.col("closed_date").isNull(), F.col("n")).otherwise(0)).alias("more_open")
    ).where("more != 0 OR more_open != 0")
    before, open_before = (F.coalesce(c, F.lit(0).cast("long")) for c in ("requests", "open"))
    return more.join(report, LINE, "left").select(
        *LINE, before.alias("requests_before"), (before + F.col("more")).alias("requests_after"),
        open_before.alias("open_before"), (open_before + F.col("more_open")).alias("open_after"),
    )


def apply_pull(spark: SparkSession, store: str, raw: DataFrame) -> DataFrame:
    """Merge a raw pull into the store; returns the report lines that changed, with their numbers before and after.

    The rows that cleaning drops go to the table ``<store>-rejects`` with the reason; it holds those
    of the latest pull. A pull that changes nothing, such as one merged before, writes no month.
    """
    write_table(rejected_rows(raw, REQUESTS_SPEC), f"{store}-rejects", overwrite=True)
    changes = changed_requests(spark, read_months(spark, store, "requests", REQUESTS_SCHEMA), raw)
    if changes.isEmpty():
        return spark.createDataFrame([], LINES_SCHEMA)
    touched = changes.select("new.year", "new.month").union(changes.where("old IS NOT NULL").select("old.year", "old.month")).distinct()
    touched = written(spark, touched, "changed-months")
    lines = written(spark, changed_lines(changes, read_months(spark, store, "report", REPORT_SCHEMA, touched)), "changed-lines")

    version = next_version(spark, store)
    kept = read_months(spark, store, "requests", REQUESTS_SCHEMA, touched).join(
        changes.select("key"), F.col("unique_key").eqNullSafe(F.col("key")), "left_anti"
    )
    write_months(kept.union(changes.select("new.*")), store, "requests", version)
    same = read_months(spark, store, "report", REPORT_SCHEMA, lines).join(lines, LINE, "left_anti")
    corrected = lines.where("requests_after > 0").select(*LINE, "requests_after", "open_after")
    write_months(same.union(corrected), store, "report", version)
    commit(spark, store, version, {"requests": touched, "report": lines})
    return lines


def run_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a store from ``service_requests``, merge ``request_refresh`` and return the corrected report lines."""
    store = fresh_dir(spark, "request-store")
    start_store(spark, read_table(spark, data_dir, "service_requests"), store)
    return apply_pull(spark, store, read_table(spark, data_dir, "request_refresh"))


def _report_sql(source: str) -> str:
    return f"""(WITH {clean_requests_ctes(source)}
  SELECT borough, year, month, count(*) AS requests, count(*) - count(closed_date) AS open FROM clean_requests GROUP BY ALL)"""


# Reference SQL (DuckDB): both reports from scratch.
REFRESH_JOB_SQL = f"""
WITH before AS {_report_sql('service_requests')},
after AS {_report_sql('(SELECT * FROM service_requests UNION ALL BY NAME SELECT * FROM request_refresh)')}
SELECT borough, year, month, coalesce(b.requests, 0) AS requests_before, coalesce(a.requests, 0) AS requests_after,
       coalesce(b.open, 0) AS open_before, coalesce(a.open, 0) AS open_after
FROM before b FULL JOIN after a USING (borough, year, month)
WHERE requests_before != requests_after OR open_before != open_after"""

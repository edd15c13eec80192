"""Cleaning audits: row counts per stage, and every dropped row with its reason.

``stage_counts`` records, for each dataset, the raw and cleaned row counts as
observed metrics of the job that writes the cleaned table, so auditing costs
no extra pass over the data.

``rejected_rows`` gives every raw row a cleaner drops, with the first reason
that applies: a failed validity check of the spec, or ``duplicate`` for rows
removed by deduplication. Each distinct dropped record is stored once with
its number of dropped copies (``rows``), so a group of identical copies, however
large, is one aggregated row and never has to be rebuilt copy by copy in one
task. Duplicates are valid copies per record minus the copy that survives;
records are compared by their typed columns, and only dropped ones become
JSON.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.catalog import RAW_TABLES, SPECS, CleaningSpec
from civicspark.plans.cleaning import (
    CLEAN_COLLISIONS_CTES,
    CLEAN_REQUESTS_CTES,
    CLEAN_TRAFFIC_CTES,
    CleanedTable,
    canonical_rows,
    deduplicate,
    first_failure,
    typed_rows,
    write_cleaned,
)
from civicspark.sources.sinks import read_table as read_versioned
from civicspark.sources.sinks import write_table
from civicspark.storage import fresh_dir
from civicspark.tables import read_table

DATASET_ORDER = ("311_requests", "traffic_volume", "collisions")

REJECTS_SCHEMA = "dataset string, reason string, record string, rows bigint"


def stage_table(spark: SparkSession, tables: Iterable[CleanedTable]) -> DataFrame:
    """``(dataset, stage, row_count)`` rows from cleaned-table write results."""
    rows = []
    for t in tables:
        rows += [(t.dataset, "raw", t.raw_rows), (t.dataset, "cleaned", t.cleaned_rows)]
    return spark.createDataFrame(rows, "dataset string, stage string, row_count bigint")


def _as_record(df: DataFrame) -> Column:
    return F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})


def rejected_rows(raw: DataFrame, spec: CleaningSpec) -> DataFrame:
    """``(dataset, reason, record, rows)`` for the rows the cleaner drops:
    ``record`` is the row as JSON (NULL fields included), ``rows`` the number
    of dropped copies of it."""
    typed = typed_rows(raw, spec).withColumn("_reason", first_failure(spec))
    fields = typed.drop("_reason")
    invalid = (
        typed.where(F.col("_reason").isNotNull())
        .select(F.col("_reason").alias("reason"), _as_record(fields).alias("record"))
        .groupBy("reason", "record")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    valid = canonical_rows(typed.where(F.col("_reason").isNull()).drop("_reason"), spec)
    counted = valid.groupBy(*valid.columns).agg(F.count(F.lit(1)).alias("_valid"))
    if spec.key and spec.key in valid.columns:
        survivors = deduplicate(counted.drop("_valid"), spec)
        kept = survivors.select(*(F.col(c).alias(f"_{c}") for c in valid.columns), F.lit(1).alias("_kept"))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in valid.columns]
        counted = counted.join(kept, same, "left")
        rows = F.col("_valid") - F.coalesce("_kept", F.lit(0))
    else:
        # Removing exact repeats keeps one copy of every record.
        rows = F.col("_valid") - 1
    dropped = counted.withColumn("rows", rows).where(F.col("rows") > 0)
    duplicates = dropped.select(F.lit("duplicate").alias("reason"), _as_record(valid).alias("record"), "rows")
    return invalid.unionByName(duplicates).select(
        F.lit(spec.dataset).alias("dataset"), "reason", "record", "rows"
    )


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Dropped rows per dataset and reason."""
    return rejects.groupBy("dataset", "reason").agg(F.sum("rows").alias("rows")).orderBy(
        "dataset", "reason"
    )


def run_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and write the three datasets once each, returning the observed
    raw and cleaned row counts. The three independent writes run as
    concurrent Spark jobs."""
    root = fresh_dir(spark, "stage-counts")

    def write(d: str) -> CleanedTable:
        return write_cleaned(read_table(spark, data_dir, RAW_TABLES[d]), SPECS[d], f"{root}/{d}")

    with ThreadPoolExecutor(max_workers=len(DATASET_ORDER)) as pool:
        tables = list(pool.map(write, DATASET_ORDER))
    return stage_table(spark, tables)


def run_cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every dropped raw row with its reason to a rejects table, then
    count them per dataset and reason."""
    parts = [rejected_rows(read_table(spark, data_dir, RAW_TABLES[d]), SPECS[d]) for d in DATASET_ORDER]
    rejects = parts[0].unionByName(parts[1]).unionByName(parts[2])
    path = fresh_dir(spark, "rejects")
    write_table(rejects, path)
    return reject_counts(read_versioned(spark, path))


# Reference SQL (DuckDB) over the raw tables: dropped rows per dataset and reason.
CLEANING_REJECTS_SQL = f"""WITH {CLEAN_REQUESTS_CTES}, {CLEAN_TRAFFIC_CTES}, {CLEAN_COLLISIONS_CTES},
reasons AS (
  SELECT '311_requests' AS dataset,
         CASE WHEN created_date IS NULL THEN 'bad_created_date' WHEN borough IS NULL THEN 'null_borough' END AS reason
  FROM req_typed
  UNION ALL
  SELECT 'traffic_volume', CASE WHEN volume IS NULL OR volume < 0 THEN 'bad_volume'
                                WHEN year IS NULL THEN 'null_year' END
  FROM trf_typed
  UNION ALL
  SELECT 'collisions', CASE WHEN crash_date IS NULL THEN 'bad_crash_date'
                            WHEN NOT coalesce(upper(trim(borough, ' ')) IN ('MANHATTAN', 'BROOKLYN', 'QUEENS', 'BRONX', 'STATEN ISLAND', 'STATEN IS'), false)
                            THEN 'borough_not_allowed' END
  FROM col_typed
),
dups AS (
  SELECT '311_requests' AS dataset, 'duplicate' AS reason,
         (SELECT count(*) FROM req_valid) - (SELECT count(*) FROM clean_requests) AS rows
  UNION ALL
  SELECT 'traffic_volume', 'duplicate',
         (SELECT count(*) FROM trf_typed WHERE volume >= 0 AND year IS NOT NULL) - (SELECT count(*) FROM clean_traffic)
  UNION ALL
  SELECT 'collisions', 'duplicate', (SELECT count(*) FROM col_valid) - (SELECT count(*) FROM clean_collisions)
)
SELECT dataset, reason, count(*) AS rows FROM reasons WHERE reason IS NOT NULL GROUP BY dataset, reason
UNION ALL
SELECT dataset, reason, CAST(rows AS BIGINT) FROM dups WHERE rows > 0"""

# Reference SQL (DuckDB): raw and cleaned row counts per dataset.
STAGE_COUNTS_SQL = f"""WITH {CLEAN_REQUESTS_CTES}, {CLEAN_TRAFFIC_CTES}, {CLEAN_COLLISIONS_CTES}
SELECT '311_requests' AS dataset, 'raw' AS stage, (SELECT count(*) FROM service_requests) AS row_count
UNION ALL SELECT '311_requests', 'cleaned', (SELECT count(*) FROM clean_requests)
UNION ALL SELECT 'traffic_volume', 'raw', (SELECT count(*) FROM traffic_counts)
UNION ALL SELECT 'traffic_volume', 'cleaned', (SELECT count(*) FROM clean_traffic)
UNION ALL SELECT 'collisions', 'raw', (SELECT count(*) FROM collisions)
UNION ALL SELECT 'collisions', 'cleaned', (SELECT count(*) FROM clean_collisions)"""

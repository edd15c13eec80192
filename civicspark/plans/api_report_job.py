"""The report job from dataset names alone: load from the API or its cache, clean, report, summarise."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.catalog import SPECS, CleaningSpec
from civicspark.operators.conform import normalized_name
from civicspark.plans.report_job import JOB_DATASETS, REPORTS, write_reports
from civicspark.sources.api import load_catalog
from civicspark.sources.jsonl import columns_by_field

# The column of each report that adds up to its total.
TOTAL_COLUMNS = ("total_complaints", "count", "total_cases", "total_volume", "total_collisions", "collisions")


def with_expected_columns(records: DataFrame, spec: CleaningSpec) -> DataFrame:
    """``records`` with normalised headers and a NULL text column for each expected field that no record has.

    Of fields with one normalised header, the first that a record fills counts, the one spelled like the header before others.
    """
    columns: dict[str, list] = {}
    for field, column in sorted(columns_by_field(records).items(), key=lambda f: f[0] != normalized_name(f[0])):
        columns.setdefault(normalized_name(field), []).append(column)
    absent = [c for c in dict.fromkeys((*spec.required, *(spec.keep or ()))) if c not in columns]
    return records.select(
        *(F.coalesce(*same).alias(name) for name, same in columns.items()), *(F.lit(None).cast("string").alias(c) for c in absent)
    )


def run_api_reports(spark: SparkSession, root: str, fetcher, datasets: Iterable[str] | None = None) -> DataFrame:
    """Load the named catalog datasets (default: all), write their reports and summarise those.

    The cache is ``root/cache``, cleaned tables, reports and row counts before
    and after cleaning are in ``root/out``. Returns one row ``dataset, report,
    row_count, total`` per report; charts of reports are written, not listed.
    """
    root = root.rstrip("/")
    loaded = load_catalog(spark, f"{root}/cache", fetcher, datasets)
    raws = {job: with_expected_columns(loaded[d], SPECS[d]) for job, d in JOB_DATASETS.items() if d in loaded}
    charts = {name for reports in REPORTS.values() for name, build, *_ in reports if not build}
    summaries = []
    for job, report, path, _ in write_reports(spark, raws, f"{root}/out"):
        if report in charts:
            continue
        table = spark.read.parquet(path)
        [column] = [c for c in table.columns if c in TOTAL_COLUMNS]
        total = F.coalesce(F.sum(column), F.lit(0)).cast("long")
        summaries.append(table.agg(
            F.lit(JOB_DATASETS[job]).alias("dataset"), F.lit(report).alias("report"), F.count("*").alias("row_count"), total.alias("total")
        ))
    return reduce(DataFrame.union, summaries, spark.createDataFrame([], "dataset string, report string, row_count bigint, total bigint"))

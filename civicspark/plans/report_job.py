"""The report job: load, clean and write every report of the chosen datasets.

Order of work:

1. Validate the chosen names, then check every chosen dataset's required
   columns before any data is read.
2. For each dataset, in the fixed order 311, traffic, collisions: clean the
   raw table and write it once, observing its raw and cleaned row counts.
3. Compute each report from the written cleaned table (chart tables from the
   written report they reshape) and write it as its own table, observing its
   row count during the write. Reports of one wave are written concurrently.

The result lists one row per written report, ``(dataset, report,
row_count)``; the stage counts are written alongside as a table.
"""

from __future__ import annotations

import argparse
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civicspark.catalog import RAW_TABLES, SPECS
from civicspark.operators.conform import normalize_headers, require_columns
from civicspark.plans import charts, collisions, requests, traffic
from civicspark.plans.audit import stage_table
from civicspark.plans.cleaning import write_cleaned
from civicspark.sources.sinks import write_table
from civicspark.tables import read_table

# Command-line dataset names, in the fixed order the job runs them, and the
# catalog dataset each one cleans.
JOB_DATASETS: dict[str, str] = {
    "311": "311_requests",
    "traffic": "traffic_volume",
    "collisions": "collisions",
}

Report = tuple[str, Callable[[DataFrame], DataFrame] | None, str | None, Callable | None]

# (report, builder from the cleaned table, or None; source report; reshaper).
REPORTS: dict[str, list[Report]] = {
    "311": [
        ("requests_by_borough", requests.requests_by_borough, None, None),
        ("top_request_types", requests.top_request_types, None, None),
        ("resolution_by_agency", requests.resolution_by_agency, None, None),
        ("requests_monthly", requests.requests_monthly, None, None),
        ("requests_weekday_hour", requests.requests_weekday_hour, None, None),
        ("monthly_series", None, "requests_monthly", lambda df: charts.monthly_series(df, "count")),
        ("weekday_hour_matrix", None, "requests_weekday_hour", charts.weekday_hour_matrix),
        ("borough_bar_series", None, "requests_by_borough", charts.borough_bar_series),
    ],
    "traffic": [
        ("traffic_borough_hour", traffic.traffic_borough_hour, None, None),
        ("traffic_yearly", traffic.traffic_yearly, None, None),
        ("traffic_peak_hours", traffic.traffic_peak_hours, None, None),
        ("hour_bar_series", None, "traffic_peak_hours", charts.hour_bar_series),
    ],
    "collisions": [
        ("collision_severity", collisions.collision_severity, None, None),
        ("collisions_monthly", collisions.collisions_monthly, None, None),
        ("collision_corridors", collisions.collision_corridors, None, None),
        ("collision_rate", collisions.collision_rate, None, None),
        ("severity_long", None, "collision_severity", charts.severity_long),
        (
            "collision_monthly_series",
            None,
            "collisions_monthly",
            lambda df: charts.monthly_series(df, "collisions"),
        ),
    ],
}


def chosen_datasets(names: Iterable[str] | None) -> list[str]:
    """The chosen job datasets in the job's fixed order; unknown names fail."""
    names = list(JOB_DATASETS) if names is None else list(names)
    unknown = [n for n in names if n not in JOB_DATASETS]
    if unknown:
        raise ValueError(
            f"Unknown dataset(s) {', '.join(unknown)}; valid names are: {', '.join(JOB_DATASETS)}"
        )
    return [d for d in JOB_DATASETS if d in names]


def _write_counted(df: DataFrame, path: str) -> tuple[str, int]:
    obs = Observation()
    written = write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, overwrite=True)
    return written, obs.get["rows"]


def run_report_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    datasets: Sequence[str] | None = None,
    concurrent_reports: int = 4,
) -> DataFrame:
    """Run the job over the raw tables of ``data_dir`` into ``out_dir``."""
    raws = {d: read_table(spark, data_dir, RAW_TABLES[JOB_DATASETS[d]]) for d in chosen_datasets(datasets)}
    written = write_reports(spark, raws, out_dir, concurrent_reports)
    return spark.createDataFrame([(d, n, rows) for d, n, _, rows in written], "dataset string, report string, row_count bigint")


def write_reports(
    spark: SparkSession, raws: dict[str, DataFrame], out_dir: str, concurrent_reports: int = 4
) -> list[tuple[str, str, str, int]]:
    """Clean raw tables by job name and write their reports: ``(dataset, report, path, rows)`` of each.

    Every table is written as a new version of its folder, so running the
    job again into the same ``out_dir`` supersedes the earlier results (once
    complete) without deleting anything.

    Up to ``concurrent_reports`` report tables are written at the same time:
    each report is a small aggregate of the cleaned table, so running several
    Spark jobs together keeps the executors busy.
    """
    for d, raw in raws.items():
        spec = SPECS[JOB_DATASETS[d]]
        require_columns(normalize_headers(raw), spec.required, spec.dataset)

    results, stages = [], []
    with ThreadPoolExecutor(max_workers=max(1, concurrent_reports)) as pool:
        for d in raws:
            spec = SPECS[JOB_DATASETS[d]]
            cleaned = write_cleaned(raws[d], spec, f"{out_dir}/cleaned/{spec.dataset}", overwrite=True)
            stages.append(cleaned)
            clean = spark.read.parquet(cleaned.path)
            written: dict[str, tuple[str, int]] = {}

            def write(name: str, df: DataFrame, d: str = d) -> tuple[str, tuple[str, int]]:
                return name, _write_counted(df, f"{out_dir}/reports/{d}/{name}")

            # Reports of the cleaned table first, then the chart tables that
            # reshape them; the jobs of each wave run concurrently.
            base = [pool.submit(write, n, build(clean)) for n, build, _, _ in REPORTS[d] if build]
            written.update(f.result() for f in base)
            shaped = [
                pool.submit(write, n, reshape(spark.read.parquet(written[source][0])))
                for n, build, source, reshape in REPORTS[d]
                if not build
            ]
            written.update(f.result() for f in shaped)
            results += [(d, n, *written[n]) for n, *_ in REPORTS[d]]
    if stages:
        write_table(stage_table(spark, stages), f"{out_dir}/stage_counts", overwrite=True)
    return results


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job over every dataset, into a new folder under the work folder."""
    from civicspark.storage import fresh_dir

    return run_report_job(spark, data_dir, fresh_dir(spark, "report-job"))


def main(argv: Sequence[str] | None = None) -> None:
    """``python -m civicspark.plans.report_job --data DIR --out DIR [--dataset ...]``"""
    parser = argparse.ArgumentParser(description="Clean city datasets and write every report.")
    parser.add_argument("--data", required=True, help="folder of the raw Parquet tables")
    parser.add_argument("--out", required=True, help="folder for cleaned tables and reports")
    parser.add_argument("--dataset", nargs="+", default=list(JOB_DATASETS), choices=list(JOB_DATASETS))
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("city-report-job").getOrCreate()
    run_report_job(spark, args.data, args.out, args.dataset).show(truncate=False)


def _report_sql() -> dict[str, list[tuple[str, str]]]:
    return {
        "311": [
            ("requests_by_borough", requests.REQUESTS_BY_BOROUGH_SQL),
            ("top_request_types", requests.TOP_REQUEST_TYPES_SQL),
            ("resolution_by_agency", requests.RESOLUTION_BY_AGENCY_SQL),
            ("requests_monthly", requests.REQUESTS_MONTHLY_SQL),
            ("requests_weekday_hour", requests.REQUESTS_WEEKDAY_HOUR_SQL),
            ("monthly_series", charts.MONTHLY_SERIES_SQL),
            ("weekday_hour_matrix", charts.WEEKDAY_HOUR_MATRIX_SQL),
            ("borough_bar_series", charts.BOROUGH_BAR_SERIES_SQL),
        ],
        "traffic": [
            ("traffic_borough_hour", traffic.TRAFFIC_BOROUGH_HOUR_SQL),
            ("traffic_yearly", traffic.TRAFFIC_YEARLY_SQL),
            ("traffic_peak_hours", traffic.TRAFFIC_PEAK_HOURS_SQL),
            ("hour_bar_series", charts.HOUR_BAR_SERIES_SQL),
        ],
        "collisions": [
            ("collision_severity", collisions.COLLISION_SEVERITY_SQL),
            ("collisions_monthly", collisions.COLLISIONS_MONTHLY_SQL),
            ("collision_corridors", collisions.COLLISION_CORRIDORS_SQL),
            ("collision_rate", collisions.COLLISION_RATE_SQL),
            ("severity_long", charts.SEVERITY_LONG_SQL),
            ("collision_monthly_series", charts.COLLISION_MONTHLY_SERIES_SQL),
        ],
    }


# Reference SQL (DuckDB): the row count of every report of every dataset.
REPORT_JOB_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dataset, '{name}' AS report, (SELECT count(*) FROM ({sql})) AS row_count"
    for d, reports in _report_sql().items()
    for name, sql in reports
)


if __name__ == "__main__":
    main()

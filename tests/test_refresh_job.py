"""Merging pulls into a store that is kept by month."""

from __future__ import annotations

import oracle
from civicspark.plans.cleaning import clean_requests
from civicspark.plans.refresh_job import (
    LINES_SCHEMA,
    REPORT_SCHEMA,
    REQUESTS_SCHEMA,
    apply_pull,
    start_store,
)
from civicspark.sources.monthly import next_version, read_months, write_months
from civicspark.sources.sinks import read_table as read_versioned
from civicspark.storage import fresh_dir, list_dirs
from civicspark.tables import read_table

RAW = "unique_key string, created_date string, closed_date string, borough string, latitude string, longitude string, " \
    "agency string, complaint_type string, descriptor string, status string, city string, zip_code string"


def raw_rows(spark, *rows):
    return spark.createDataFrame([(*r, None, None, "A", "Noise", None, None, None, None) for r in rows], RAW)


def report(spark, store) -> set:
    return {tuple(r) for r in read_months(spark, store, "report", REPORT_SCHEMA).collect()}


def test_only_changed_months_are_written(spark):
    store = fresh_dir(spark, "store")
    start_store(spark, raw_rows(
        spark, ("1", "2024-01-05", None, "BRONX"), ("2", "2024-02-05", None, "BRONX"), ("3", "2024-03-05", None, "QUEENS"),
        ("4", "2024-04-05", None, "QUEENS"), (None, "2024-05-05", None, "QUEENS"),
    ), store)
    pull = raw_rows(
        spark, ("1", "2024-01-05", "2024-01-06", "BRONX"), ("2", "2024-06-05", "2024-06-06", "BRONX"), ("4", "2024-04-05", None, "QUEENS"),
        ("5", "never", None, "QUEENS"), ("6", "2024-03-07", None, "BRONX"), (None, "2024-05-05", "2024-05-06", "QUEENS"),
    )
    lines = apply_pull(spark, store, pull)
    assert {tuple(r) for r in lines.collect()} == {
        ("Bronx", 2024, 1, 1, 1, 1, 0), ("Bronx", 2024, 2, 1, 0, 1, 0), ("Bronx", 2024, 6, 0, 1, 0, 0),
        ("Bronx", 2024, 3, 0, 1, 0, 1), ("Queens", 2024, 5, 1, 1, 1, 0),
    }
    assert report(spark, store) == {
        ("Bronx", 2024, 1, 1, 0), ("Bronx", 2024, 6, 1, 0), ("Bronx", 2024, 3, 1, 1), ("Queens", 2024, 3, 1, 1),
        ("Queens", 2024, 4, 1, 1), ("Queens", 2024, 5, 1, 0),
    }
    assert "month=4" not in list_dirs(spark, f"{store}/requests/version=2/year=2024")
    rejects = read_versioned(spark, f"{store}-rejects").select("reason", "rows").collect()
    assert [tuple(r) for r in rejects] == [("bad_created_date", 1)]

    again = apply_pull(spark, store, pull)
    assert again.schema.simpleString() == lines.schema.simpleString() == spark.createDataFrame([], LINES_SCHEMA).schema.simpleString()
    assert again.count() == 0 and next_version(spark, store) == 3


def test_store_equals_cleaning_both_pulls(spark, odd_dir):
    store = fresh_dir(spark, "store")
    first, pull = (read_table(spark, odd_dir, t) for t in ("service_requests", "request_refresh"))
    start_store(spark, first, store)
    # An interrupted write leaves rows that no commit names.
    write_months(read_months(spark, store, "requests", REQUESTS_SCHEMA).limit(5), store, "requests", next_version(spark, store))
    apply_pull(spark, store, pull)
    merged = read_months(spark, store, "requests", REQUESTS_SCHEMA)
    assert oracle.rows_of(merged) == oracle.rows_of(clean_requests(first.unionByName(pull)))
    assert apply_pull(spark, store, pull).count() == 0

"""The refresh merge and the report job."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civicspark.plans.refresh_job import REQUESTS_SCHEMA, apply_pull, start_store
from civicspark.plans.report_job import REPORTS, chosen_datasets, run_report_job
from civicspark.sources.monthly import read_months
from civicspark.sources.sinks import read_table as read_versioned
from civicspark.tables import read_table


def hashes(df):
    return sorted(r[0] for r in df.select(F.hash(*df.columns)).collect())


def test_refresh_merge_is_idempotent(spark, odd_dir, scratch):
    path = f"{scratch}/requests"
    start_store(spark, read_table(spark, odd_dir, "service_requests"), path)
    refresh = read_table(spark, odd_dir, "request_refresh")
    apply_pull(spark, path, refresh)
    once = read_months(spark, path, "requests", REQUESTS_SCHEMA)
    first = hashes(once)
    apply_pull(spark, path, refresh)
    assert hashes(read_months(spark, path, "requests", REQUESTS_SCHEMA)) == first
    keys = once.groupBy("unique_key").count().where("count > 1").count()
    assert keys == 0


def test_report_job_order_and_counts(spark, odd_dir, scratch):
    assert chosen_datasets(["collisions", "311"]) == ["311", "collisions"]
    with pytest.raises(ValueError, match="bikes"):
        chosen_datasets(["bikes"])
    got = run_report_job(spark, odd_dir, f"{scratch}/job", ["collisions"]).collect()
    assert [r.report for r in got] == [name for name, *_ in REPORTS["collisions"]]
    assert {r.dataset for r in got} == {"collisions"}
    stages = read_versioned(spark, f"{scratch}/job/stage_counts").collect()
    assert {(r.dataset, r.stage) for r in stages} == {("collisions", "raw"), ("collisions", "cleaned")}
    severity = read_versioned(spark, f"{scratch}/job/reports/collisions/collision_severity")
    assert severity.count() == [r.row_count for r in got if r.report == "collision_severity"][0]
    # Running again into the same folder supersedes the earlier tables.
    again = run_report_job(spark, odd_dir, f"{scratch}/job", ["collisions"]).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in got]

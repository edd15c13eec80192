"""Physical plans: pruning and pushdown at the scan, broadcast of the small
dimension, top-k instead of a full sort, and no Python evaluation in reports."""

from __future__ import annotations

import re

from civicspark.plans import collisions, requests


def plan(df) -> str:
    """The formatted plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_requests_report_reads_only_needed_columns(spark, small_dir):
    text = plan(requests.run_requests_by_borough(spark, small_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "resolution_description" not in schema and "bbl" not in schema
    assert "unique_key" in schema and "borough" in schema
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_keyed_dedup_limits_rows_before_the_shuffle(spark, small_dir):
    df = requests.cleaned_requests_from(spark, small_dir)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(df)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert text.count("WindowGroupLimit") >= 2


def test_collision_rate_broadcasts_population(spark, small_dir):
    text = plan(collisions.run_collision_rate(spark, small_dir))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_top_k_is_planned_as_take_ordered(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(requests.run_top_request_types(spark, small_dir))
        corridors = plan(collisions.run_collision_corridors(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "TakeOrderedAndProject" in text
    assert "TakeOrderedAndProject" in corridors


def test_collision_filters_reach_the_scan(spark, small_dir):
    text = plan(collisions.run_collision_corridors(spark, small_dir))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", text).group(1)
    assert "IsNotNull(crash_date)" in pushed and "IsNotNull(borough)" in pushed


def test_yearly_read_prunes_partitions(spark, small_dir, scratch):
    from civicspark.plans.cleaning import clean_collisions
    from civicspark.plans.materialize import read_by_year, write_by_year
    from civicspark.tables import read_table

    cleaned = clean_collisions(read_table(spark, small_dir, "collisions")).select(
        "collision_id", "borough", "year"
    )
    path = write_by_year(cleaned, f"{scratch}/by-year")
    one_year = read_by_year(spark, path, cleaned.schema, 2022)
    text = plan(one_year)
    assert re.search(r"PartitionFilters: \[[^\]]*year", text)
    assert one_year.count() == cleaned.where("year = 2022").count()
    assert {r.year for r in one_year.select("year").distinct().collect()} == {2022}


def test_landing_reads_prune_to_one_dataset(spark, small_dir):
    from pyspark.sql import functions as F

    from civicspark.plans.landing import landing_from

    text = plan(landing_from(spark, small_dir).where(F.col("dataset") == "collisions"))
    assert re.search(r"PartitionFilters: \[[^\]]*dataset", text)

"""Streaming queries: after every record has arrived, with a stop and restart
on the same checkpoint, the results equal the batch results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import oracle
from civicspark.plans.cleaning import clean_collisions, clean_requests, clean_traffic
from civicspark.plans.collisions import collisions_monthly
from civicspark.plans.requests import requests_by_borough
from civicspark.plans.traffic import traffic_peak_hours
from civicspark.sources.landing import read_landing, land
from civicspark.streaming import arrival_days, arrivals, totals
from civicspark.streaming import landing as landing_stream
from civicspark.streaming import requests as request_streams
from civicspark.streaming.sinks import BatchFolderSink, batch_folders, latest_base, read_reduced
from civicspark.tables import read_table


def arrive_in_parts(df, parts):
    """``df`` cut into ``parts`` interleaved slices that arrive one after another."""
    numbered = df.withColumn("_part", F.pmod(F.monotonically_increasing_id(), F.lit(parts)))
    return [numbered.where(F.col("_part") == i).drop("_part") for i in range(parts)]


def run_with_restart(spark, df, build, mode, scratch, make_sink=BatchFolderSink):
    folder, sink_root, checkpoint = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    slices = arrive_in_parts(df, 4)
    sink = make_sink(sink_root)
    for phase in (slices[:2], slices[2:]):
        for part in phase:
            part.coalesce(1).write.mode("append").parquet(folder)
        stream = build(arrivals.raw_stream(spark, folder, df.schema))
        arrivals.start(stream, mode, sink.write, checkpoint).awaitTermination()
    return sink_root


def same_rows(a, b):
    assert sorted(map(oracle._key, oracle.rows_of(a))) == sorted(map(oracle._key, oracle.rows_of(b)))


@pytest.mark.parametrize("compact_every", [0, 3])
def test_clean_requests_stream(spark, odd_dir, scratch, compact_every):
    raw = read_table(spark, odd_dir, "service_requests")
    build = request_streams.clean_requests_stream
    root = run_with_restart(
        spark, raw, build, "update", scratch, lambda r: request_streams.change_sink(r, compact_every)
    )
    if compact_every:
        assert latest_base(spark, root) is not None
    current = request_streams.current_requests(spark, root, build(raw).schema)
    same_rows(current.select(*clean_requests(raw).columns), clean_requests(raw))
    counted = request_streams.borough_counts(spark, root, build(raw).schema)
    same_rows(counted, requests_by_borough(clean_requests(raw)).select("borough", "total_complaints"))


def test_arrivals_by_day_stream(spark, odd_dir, scratch):
    raw = read_table(spark, odd_dir, "service_requests")
    root = run_with_restart(spark, raw, lambda df: df, "append", scratch, arrival_days.ArrivalDays)
    late = arrival_days.late_records(spark, root, raw.schema)
    assert 0 < late.count() < raw.count()
    con = oracle.duckdb_over(odd_dir)
    oracle.assert_same(arrival_days.records_by_day(spark, root, raw.schema), con, arrival_days.ARRIVALS_BY_DAY_SQL)


def test_finished_days_leave_the_state_and_replays_change_nothing(spark, scratch):
    # Made-up arrivals: (borough, created_date) per micro-batch.
    schema = "borough string, created_date string"
    batches = [
        [("BRONX", "2024-01-01"), ("bronx ", "2024-01-01 10:00:00"), (None, "2024-01-01"), ("QUEENS", "n/a")],
        [("BRONX", "2024-01-09"), ("BRONX", "2024-01-01")],
        [("BRONX", "2024-01-01"), ("BRONX", "2024-01-02"), ("QUEENS", "2024-01-10")],
    ]
    sink = arrival_days.ArrivalDays(scratch)
    for i in (0, 1, 1, 2, 2):  # micro-batches 1 and 2 are replayed
        sink.write(spark.createDataFrame(batches[i], schema), i)
    _, state = batch_folders(spark, sink.counts.root)[-1]
    running = spark.read.schema(arrival_days.COUNTS_SCHEMA).parquet(state).where("NOT finished")
    assert {str(r.day) for r in running.collect()} == {"2024-01-09", "2024-01-10"}
    assert [r.created_date for r in arrival_days.late_records(spark, scratch, schema).collect()] == ["2024-01-01"]
    found = {(r.borough, str(r.day)): r.records for r in arrival_days.records_by_day(spark, scratch, schema).collect()}
    assert found == {("Bronx", "2024-01-01"): 4, ("Bronx", "2024-01-02"): 1, ("Bronx", "2024-01-09"): 1, ("Queens", "2024-01-10"): 1}


def test_traffic_peak_hours_stream(spark, odd_dir, scratch):
    raw = read_table(spark, odd_dir, "traffic_counts")
    root = run_with_restart(spark, raw, totals.traffic_peak_hours_stream, "complete", scratch)
    same_rows(totals.peak_hours(spark, root), traffic_peak_hours(clean_traffic(raw)))


def test_collisions_monthly_stream(spark, odd_dir, scratch):
    raw = read_table(spark, odd_dir, "collisions")
    root = run_with_restart(spark, raw, totals.collisions_monthly_stream, "complete", scratch)
    same_rows(totals.monthly_collisions(spark, root), collisions_monthly(clean_collisions(raw)))


def test_landing_stream(spark, odd_dir, scratch):
    raw = read_table(spark, odd_dir, "landed_records")
    root = run_with_restart(
        spark, raw, landing_stream.landing_lines_stream, "append", scratch,
        lambda r: landing_stream.landing_sink(r, 3),
    )
    assert latest_base(spark, root) is not None
    batch_root = f"{scratch}/batch-landing"
    land(raw, batch_root)
    same_rows(landing_stream.streamed_landing(spark, root), read_landing(spark, batch_root))


def test_sink_compaction_and_replays(spark, scratch):
    from civicspark.operators.dedup import keep_one_per_key
    from civicspark.streaming.sinks import compact, read_batches

    def best(df):
        return keep_one_per_key(df, "k", [("v", "desc")])

    schema = "k string, v int"
    sink = BatchFolderSink(f"{scratch}/sink", compact_every=2, reduce=best)
    batches = [[("a", 1), ("b", 1)], [("a", 3)], [("c", 1), ("b", 2)], [("a", 2)]]
    for i, rows in enumerate(batches):
        sink.write(spark.createDataFrame(rows, schema), i)
    # A replayed micro-batch (same id, same rows) after a restart.
    sink.write(spark.createDataFrame(batches[3], schema), 3)
    assert latest_base(spark, sink.root)[0] == 3
    expected = {"a": 3, "b": 2, "c": 1}
    assert {r.k: r.v for r in best(read_batches(spark, sink.root, schema)).collect()} == expected
    # Compacting again changes nothing for readers.
    compact(spark, sink.root, spark.createDataFrame([], schema).schema, best, 3)
    assert {r.k: r.v for r in best(read_batches(spark, sink.root, schema)).collect()} == expected


def test_a_compacted_table_is_read_without_choosing_rows_again(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "id int, name string")
    sink = BatchFolderSink(scratch, 2, lambda df: df.groupBy("id").agg(F.min("name").alias("name")))
    chosen = []

    def choose(df):
        chosen.append(df)
        return sink.reduce(df)

    def current():
        return sorted(map(tuple, read_reduced(spark, scratch, rows.schema, choose).collect()))

    sink.write(rows, 0)
    assert current() == [(1, "a"), (2, "c")] and len(chosen) == 1
    sink.write(rows, 1)
    assert current() == [(1, "a"), (2, "c")] and len(chosen) == 1
    sink.write(spark.createDataFrame([(2, "b")], rows.schema), 2)
    assert current() == [(1, "a"), (2, "b")] and len(chosen) == 2

"""Sources and sinks: round trips in fresh folders, completion markers, restart
and cache behaviour, and the paged record source with a file-backed fetcher.

Records and pages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from civicspark import storage
from civicspark.plans.cleaning import clean_requests
from civicspark.plans.materialize import write_and_read_back
from civicspark.sources import jsonl
from civicspark.sources.cache import load_cached
from civicspark.sources.landing import land, read_landing
from civicspark.sources.paged import HttpPageFetcher, group_pages, paged_scan, plan_pages
from civicspark.sources.sinks import TableExistsError, read_table, write_table
from civicspark.tables import read_table as read_raw

# The page fetcher below runs in Python workers, which cannot import this file.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LANDING_DDL = "dataset string, page_offset bigint, line_no bigint, fetched_at timestamp_ntz, record string"


def test_parquet_round_trip_and_overwrite_rule(spark, odd_dir, scratch):
    cleaned = clean_requests(read_raw(spark, odd_dir, "service_requests"))
    back = write_and_read_back(cleaned, f"{scratch}/requests")
    assert back.schema == cleaned.schema
    assert sorted(map(tuple, back.select(F.hash(*back.columns)).collect())) == sorted(
        map(tuple, cleaned.select(F.hash(*cleaned.columns)).collect())
    )
    with pytest.raises(TableExistsError):
        write_table(cleaned, f"{scratch}/requests")
    write_table(cleaned.limit(3), f"{scratch}/requests", overwrite=True)
    assert read_table(spark, f"{scratch}/requests").count() == 3


def test_incomplete_version_is_never_read(spark, scratch):
    df = spark.createDataFrame([(1,)], "x int")
    root = f"{scratch}/t"
    write_table(df, root)
    os.makedirs(f"{root}/v00000002")  # an interrupted write: no completion marker
    assert storage.current_version(spark, root).endswith("v00000001")
    assert read_table(spark, root).count() == 1


def lines(spark, rows):
    return spark.createDataFrame(rows, LANDING_DDL)


def test_landing_keeps_latest_landing_of_each_page(spark, scratch):
    t1, t2 = dt.datetime(2025, 1, 1, 1), dt.datetime(2025, 1, 1, 2)
    first = lines(spark, [
        ("collisions", 0, 0, t1, '{"a": "1"}'), ("collisions", 0, 1, t1, '{"a": "2"}'),
        ("collisions", 1000, 0, t1, '{"a": "3"}'),
    ])
    again = lines(spark, [("collisions", 0, 0, t2, '{"a": "1b"}')])
    root = f"{scratch}/landing"
    land(first, root)
    # A page that is already landed is skipped on restart.
    assert land(lines(spark, [("collisions", 1000, 0, t2, '{"a": "x"}')]), root) is None
    rows = {(r.page_offset, r.line_no): r.record for r in read_landing(spark, root).collect()}
    assert rows == {(0, 0): '{"a": "1"}', (0, 1): '{"a": "2"}', (1000, 0): '{"a": "3"}'}
    # The same page fetched again in one batch with a later time replaces its lines.
    both = lines(spark, [
        ("traffic_volume", 0, 0, t1, "{}"), ("traffic_volume", 0, 1, t1, "{}"),
        ("traffic_volume", 0, 0, t2, '{"b": null}'),
    ])
    root2 = f"{scratch}/landing2"
    land(both, root2)
    got = [(r.line_no, r.record) for r in read_landing(spark, root2).collect()]
    assert got == [(0, '{"b": null}')]
    assert again.count() == 1


def test_jsonl_validation_quarantine_and_skip(spark, scratch):
    t = dt.datetime(2025, 1, 1)
    records = [
        '{"name": "O\'Brien", "ok": true, "n": null, "loc": {"lat": "40.1"}}',
        '  {"text": "caf\\u00e9 é"}  ',
        "{'single': 'quotes'}",
        '{"cut": "off',
        "",
        "   ",
        "[1, 2]",
        '{"a":"1"}{"b":"2"}',
        '{"a":"1"} junk }',
        '{"a":"1"}}',
        '{"a":"1"},"b":{}',
        '{"text": "line\u2028and\u0085break", "text": "again"}',
        "{}",
    ]
    landing = lines(spark, [("311_requests", 0, i, t, r) for i, r in enumerate(records)])
    bad = {r.line_no: r.reason for r in jsonl.quarantine(landing).collect()}
    assert bad == {2: "malformed", 3: "malformed", 4: "empty", 5: "empty", **dict.fromkeys(range(6, 11), "malformed")}
    folders = jsonl.write_jsonl(landing, f"{scratch}/jsonl", ["311_requests"])
    back = jsonl.read_jsonl_lines(spark, folders["311_requests"], "311_requests").collect()
    assert [json.loads(r.record) for r in sorted(back, key=lambda r: r.line_no)] == [
        json.loads(records[i]) for i in (0, 1, 11, 12)
    ]
    assert "line\u2028and\u0085break" in [r.record for r in back if r.line_no == 11][0]
    assert len(back) + len(bad) == len(records)
    typed = jsonl.read_records(spark, folders["311_requests"], "name string, ok string, n string, text string")
    assert sorted(((r.name, r.ok, r.n, r.text) for r in typed.collect()), key=str) == sorted(
        [("O'Brien", "true", None, None), (None, None, None, "café é"), (None, None, None, "again"), (None,) * 4], key=str
    )
    # A complete folder is not written again.
    again = jsonl.write_jsonl(landing.limit(0), f"{scratch}/jsonl", ["311_requests"])
    assert again == folders


def test_load_cached_tiers(spark, scratch):
    t = dt.datetime(2025, 1, 1)
    calls = []

    def fetch():
        calls.append(1)
        return lines(spark, [("collisions", 0, 0, t, '{"collision_id": "7", "extra": 1}')])

    root = f"{scratch}/cache"
    first = load_cached(spark, "collisions", "collision_id string, borough string", root, fetch)
    second = load_cached(spark, "collisions", "collision_id string, borough string", root, fetch)
    assert [tuple(r) for r in first.collect()] == [("7", None)] == [tuple(r) for r in second.collect()]
    # A later call with more columns gets their values, not NULL.
    wider = load_cached(spark, "collisions", "extra string, collision_id string", root, fetch)
    assert [tuple(r) for r in wider.collect()] == [("1", "7")]
    assert len(calls) == 1
    with pytest.raises(ValueError, match="311_requests, collisions, traffic_volume"):
        load_cached(spark, "bikes", "x string", root, fetch)


class FolderPages:
    """Serves pages from a JSON file of records; fails on request when asked."""

    def __init__(self, path: str, fail_at: int | None = None) -> None:
        self.path = path
        self.fail_at = fail_at

    def count(self, dataset):
        with open(self.path) as f:
            return len(json.load(f))

    def fetch(self, dataset, offset, limit):
        if self.fail_at is not None and offset == self.fail_at:
            raise IOError("page failed")
        with open(self.path) as f:
            records = json.load(f)
        return [json.dumps(r) for r in records[offset : offset + limit]]


@pytest.mark.parametrize("n, cap, page", [(25, 20, 7), (12, 20, 5), (10, 10, 10), (0, 5, 2)])
def test_paged_scan_exact_cap(spark, scratch, n, cap, page):
    path = f"{scratch}/records.json"
    with open(path, "w") as f:
        json.dump([{"id": str(i)} for i in range(n)], f)
    got = paged_scan(spark, "collisions", FolderPages(path), page_size=page, cap=cap).collect()
    assert [r.position for r in got] == list(range(min(n, cap)))
    assert [json.loads(r.record)["id"] for r in got] == [str(i) for i in range(min(n, cap))]
    assert plan_pages(cap, page)[-1][1] == cap - (len(plan_pages(cap, page)) - 1) * page


def test_paged_scan_fails_on_a_failed_page(spark, scratch):
    path = f"{scratch}/records.json"
    with open(path, "w") as f:
        json.dump([{"id": str(i)} for i in range(30)], f)
    with pytest.raises(Exception, match="page failed"):
        paged_scan(spark, "collisions", FolderPages(path, fail_at=10), page_size=10, cap=30).collect()
    with pytest.raises(ValueError):
        paged_scan(spark, "collisions", FolderPages(path), page_size=60_000)


def test_paged_scan_reads_the_whole_feed_and_fails_on_a_short_page(spark, scratch):
    path = f"{scratch}/records.json"
    with open(path, "w") as f:
        json.dump([{"id": str(i)} for i in range(30)], f)
    assert paged_scan(spark, "collisions", FolderPages(path), page_size=7).count() == 30

    class ShortPages(FolderPages):
        def fetch(self, dataset, offset, limit):
            return super().fetch(dataset, offset, limit)[: 3 if offset == 10 else limit]

    with pytest.raises(Exception, match="page at 10 has 3 of 10 records"):
        paged_scan(spark, "collisions", ShortPages(path), page_size=10).collect()


def test_http_fetcher_counts_and_pages(monkeypatch):
    asked = []

    def urlopen(request, timeout):
        asked.append((request.full_url, request.get_header("X-app-token")))
        return io.BytesIO(b'[{"records": "12"}]' if "count" in request.full_url else '[{"a": "é"}]'.encode())

    monkeypatch.setattr("urllib.request.urlopen", urlopen)
    monkeypatch.setenv("CITY_DATA_APP_TOKEN", "made-up")
    fetcher = HttpPageFetcher({"collisions": "https://example.org/c.json"})
    assert fetcher.count("collisions") == 12 and fetcher.fetch("collisions", 10, 5) == ['{"a": "é"}']
    assert "%24limit=5&%24offset=10" in asked[1][0] and asked[1][1] == "made-up"


def test_page_plan_and_bounded_runs():
    pages = plan_pages(500_000, 50_000)
    assert len(pages) == 10 and pages[0] == (0, 50_000) and pages[-1] == (450_000, 50_000)
    assert plan_pages(120_000, 50_000)[-1] == (100_000, 20_000)
    runs = group_pages(pages, 4)
    assert len(runs) <= 4
    assert [p for run in runs for p in run] == pages
    assert group_pages([], 4) == []


def test_load_cached_uses_landed_lines_without_fetching(spark, scratch):
    t = dt.datetime(2025, 1, 1)
    root = f"{scratch}/cache"
    landing = lines(spark, [("traffic_volume", 0, 0, t, '{"id": "9", "vol": 12}'), ("traffic_volume", 0, 1, t, "oops")])
    jsonl.write_jsonl(landing, root, ["traffic_volume"])
    got = load_cached(spark, "traffic_volume", "id string, vol string, boro string", root)
    assert [tuple(r) for r in got.collect()] == [("9", "12", None)]
    assert storage.current_version(spark, f"{root}/traffic_volume.parquet") is not None
    with pytest.raises(FileNotFoundError):
        load_cached(spark, "collisions", "x string", root)

"""Loading datasets from a paged API: only missing pages are fetched, and nothing is lost."""

from __future__ import annotations

import json
import os
import sys

import pytest
from pyspark import cloudpickle

from civicspark.catalog import TRAFFIC_SPEC
from civicspark.plans.api_report_job import with_expected_columns
from civicspark.sources.api import field_counts, load_dataset, quarantine_folder
from civicspark.sources.sinks import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class LoggedPages:
    """Serves made-up records from a JSON file and logs each request as an empty file."""

    def __init__(self, folder: str, records: list[str], fail_at: int | None = None) -> None:
        self.folder, self.fail_at = folder, fail_at
        os.makedirs(f"{folder}/log", exist_ok=True)
        with open(f"{folder}/records.json", "w") as f:
            json.dump(records, f)

    def _records(self) -> list[str]:
        with open(f"{self.folder}/records.json") as f:
            return json.load(f)

    def count(self, dataset):
        return len(self._records())

    def fetch(self, dataset, offset, limit):
        if offset == self.fail_at:
            raise IOError("page failed")
        open(f"{self.folder}/log/{offset}-{len(os.listdir(f'{self.folder}/log'))}", "w").close()
        return self._records()[offset : offset + limit]

    def fetched(self) -> list[int]:
        return sorted(int(name.split("-")[0]) for name in os.listdir(f"{self.folder}/log"))


def test_a_stopped_load_fetches_only_missing_pages(spark, scratch):
    records = [json.dumps({"id": str(i), "note": None if i % 2 else ""}) for i in range(24)] + ["{'id': cut"]
    root = f"{scratch}/cache"
    broken = LoggedPages(f"{scratch}/first", records, fail_at=15)
    with pytest.raises(Exception, match="page failed"):
        load_dataset(spark, "collisions", root, broken, page_size=5, pages_per_batch=1)
    assert broken.fetched() == [0, 5, 10]
    whole = LoggedPages(f"{scratch}/second", records)
    for _ in range(2):  # the second load reads the cache
        table = load_dataset(spark, "collisions", root, whole, page_size=5, pages_per_batch=1)
        assert sorted(int(r.id) for r in table.collect()) == list(range(24))
        assert whole.fetched() == [15, 20]
    assert [r.record for r in read_table(spark, quarantine_folder(root, "collisions")).collect()] == ["{'id': cut"]
    counts = {tuple(r) for r in field_counts(table, "collisions").collect()}
    assert counts == {("collisions", "id", 24, 24), ("collisions", "note", 24, 12)}


def test_an_empty_feed_has_no_fields(spark, scratch):
    table = load_dataset(spark, "collisions", f"{scratch}/cache", LoggedPages(scratch, []))
    assert table.count() == 0 and field_counts(table, "collisions").count() == 0


def test_fields_that_differ_only_in_case(spark, scratch):
    records = [json.dumps(r) for r in ({"id": "a", "ID": 1.5, "Id": None}, {"ID": "b", "note": {"x": 1}}, {"id": "c", "ID_": "d"})]
    pages = LoggedPages(scratch, records)
    for _ in range(2):
        table = load_dataset(spark, "collisions", f"{scratch}/cache", pages, page_size=5)
        counts = {tuple(r)[1:] for r in field_counts(table, "collisions").collect()}
        assert counts == {("id", 3, 2), ("ID", 3, 2), ("Id", 3, 0), ("note", 3, 1), ("ID_", 3, 1)}
    upper = load_dataset(spark, "collisions", f"{scratch}/cache", pages, "ID string, other string", page_size=5)
    assert sorted((r.ID or "", r.other) for r in upper.collect()) == [("", None), ("1.5", None), ("b", None)]


def test_reports_from_headers_in_other_case(spark, scratch):
    records = spark.createDataFrame([("7", "BRONX", None), (None, "QUEENS", "x")], "Vol string, boro string, `Other Field` string")
    found = with_expected_columns(records, TRAFFIC_SPEC)
    assert found.columns[:3] == ["boro", "vol", "other_field"] and set(TRAFFIC_SPEC.keep) < set(found.columns)
    assert [r.vol for r in found.collect()] == ["7", None]
    # Made-up counts whose volume came under two spellings.
    pages = LoggedPages(scratch, [json.dumps(r) for r in ({"Vol": "7"}, {"vol": "8", "Vol": "9"})])
    both = load_dataset(spark, "traffic_volume", f"{scratch}/cache", pages, page_size=5)
    assert sorted(r.vol for r in with_expected_columns(both, TRAFFIC_SPEC).collect()) == ["7", "8"]

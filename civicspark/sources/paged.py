"""Paged record API as a Spark data source.

The feed is first asked for its number of records N. The scan is then planned
as page requests at offsets ``0, p, 2p, ...`` up to N, or to a smaller cap, and
the last request is shortened to fit. Pages are grouped into at most
``max_partitions`` input partitions, which bounds the number of concurrent
requests; each partition fetches its pages in order on an executor. A page
that fails or holds fewer records than requested raises, so the task and,
after its retries, the whole scan fail: a scan never returns a silent gap.

Output rows are ``(dataset, position, record)``: the record's position in the
feed and its text exactly as served; parsing happens later.

Page fetchers are plain objects with ``count(dataset) -> int`` and
``fetch(dataset, offset, limit) -> list[str]``. ``HttpPageFetcher`` talks to the city's API; its access token is
read from an environment variable on the executors, so it never appears in
options, plans or logs. Code in this module runs in Python workers, so it
uses only the standard library and PySpark, and is shipped by value.
"""

from __future__ import annotations

import json
import os
import sys
import urllib.parse
import urllib.request
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_SCHEMA = "dataset string, position bigint, record string"


class HttpPageFetcher:
    """Fetch pages from a Socrata-style JSON API (``$limit``, ``$offset``,
    ``$order=:id``), one JSON object per returned record."""

    def __init__(
        self,
        endpoints: dict[str, str],
        token_env: str = "CITY_DATA_APP_TOKEN",
        timeout: float = 60.0,
    ) -> None:
        self.endpoints = dict(endpoints)
        self.token_env = token_env
        self.timeout = timeout

    def count(self, dataset: str) -> int:
        [row] = self._query(dataset, {"$select": "count(*) AS records"})
        return int(row["records"])

    def fetch(self, dataset: str, offset: int, limit: int) -> list[str]:
        records = self._query(dataset, {"$limit": limit, "$offset": offset, "$order": ":id"})
        return [json.dumps(r, ensure_ascii=False) for r in records]

    def _query(self, dataset: str, parameters: dict) -> list[dict]:
        request = urllib.request.Request(f"{self.endpoints[dataset]}?{urllib.parse.urlencode(parameters)}")
        token = os.environ.get(self.token_env)
        if token:
            request.add_header("X-App-Token", token)
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            return json.load(response)


def plan_pages(cap: int, page_size: int) -> list[tuple[int, int]]:
    """``(offset, limit)`` of every request; the last one is shortened to the cap."""
    return [(o, min(page_size, cap - o)) for o in range(0, cap, page_size)]


def group_pages(pages: list[tuple[int, int]], max_partitions: int) -> list[list[tuple[int, int]]]:
    """Split pages into at most ``max_partitions`` contiguous runs."""
    n = max(1, min(max_partitions, len(pages)))
    size = -(-len(pages) // n) if pages else 1
    return [pages[i : i + size] for i in range(0, len(pages), size)]


class PageRun(InputPartition):
    def __init__(self, pages: list[tuple[int, int]]) -> None:
        self.pages = pages


class PagedReader(DataSourceReader):
    def __init__(self, source: type[PagedRecordSource]) -> None:
        self.fetcher, self.dataset = source.fetcher, source.dataset
        self.runs = group_pages(source.pages, source.max_partitions)

    def partitions(self):
        return [PageRun(run) for run in self.runs] or [PageRun([])]  # Spark wants a partition for an empty feed too

    def read(self, partition: PageRun):
        for offset, limit in partition.pages:
            lines = list(self.fetcher.fetch(self.dataset, offset, limit))[:limit]
            for i, line in enumerate(lines):
                yield (self.dataset, offset + i, line)
            if len(lines) < limit:
                raise IOError(f"{self.dataset}: page at {offset} has {len(lines)} of {limit} records")


class PagedRecordSource(DataSource):
    """``scan_pages`` makes a subclass for each scan, with its own name, fetcher and pages."""

    fetcher = None
    dataset = ""
    pages: list[tuple[int, int]] = []
    max_partitions = 16

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedReader(type(self))


def scan_pages(
    spark: SparkSession, dataset: str, fetcher, pages: list[tuple[int, int]], max_partitions: int = 16
) -> DataFrame:
    """The records of some pages, each given as ``(offset, limit)``."""
    name = f"city_paged_records_{uuid.uuid4().hex[:12]}"
    bound = {
        "name": classmethod(lambda cls: name), "fetcher": fetcher, "dataset": dataset, "pages": pages,
        "max_partitions": max_partitions,
    }
    spark.dataSource.register(type("BoundPagedRecordSource", (PagedRecordSource,), bound))
    return spark.read.format(name).load()


def checked_page_size(page_size: int | None) -> int:
    """The API's largest page by default; sizes that it doesn't serve fail."""
    from civicspark.catalog import MAX_PAGE_SIZE

    page_size = MAX_PAGE_SIZE if page_size is None else page_size
    if not 0 < page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"page size must lie in 1..{MAX_PAGE_SIZE}, got {page_size}")
    return page_size


def paged_scan(
    spark: SparkSession,
    dataset: str,
    fetcher,
    page_size: int | None = None,
    cap: int | None = None,
    max_partitions: int = 16,
) -> DataFrame:
    """Scan ``dataset`` from the paged API, all of it or its first ``cap``
    records, in pages of ``page_size`` (default and maximum: the API's
    largest page)."""
    from civicspark.catalog import api_dataset

    api_dataset(dataset)
    page_size = checked_page_size(page_size)
    total = fetcher.count(dataset)
    cap = total if cap is None else min(cap, total)
    return scan_pages(spark, dataset, fetcher, plan_pages(cap, page_size), max_partitions)

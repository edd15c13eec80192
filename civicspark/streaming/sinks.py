"""Micro-batch folder sinks for Structured Streaming queries.

``foreachBatch`` hands every micro-batch to ``BatchFolderSink.write``, which
writes it to its own folder ``batch-<id>-<attempt>``. A folder counts once
Spark's ``_SUCCESS`` marker is present. When a query restarts from its
checkpoint, a micro-batch that was cut off is replayed with the same id and
the same content, so readers take exactly one complete folder per batch id:
nothing is lost and nothing is counted twice, and no folder is ever deleted.

A sink can compact: every ``compact_every`` batches it writes
``base-<id>-<attempt>``, the result of a ``reduce`` function over the previous
base and the batches up to ``<id>`` (for a change log, the current row per
key). Readers then take the latest complete base and only the batches after
it, so reading costs what the current table costs, not the whole history.
``reduce`` must give the same result when applied again to its own output
together with later batches, as taking the best row per key does.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from civicspark import storage

_BATCH = re.compile(r"^batch-(\d{12})-[0-9a-f]+$")
_BASE = re.compile(r"^base-(\d{12})-[0-9a-f]+$")


class BatchFolderSink:
    """Writes each micro-batch of a streaming query under ``root``, compacting
    every ``compact_every`` batches with ``reduce`` when both are given."""

    def __init__(
        self,
        root: str,
        compact_every: int = 0,
        reduce: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.root = root.rstrip("/")
        self.compact_every = compact_every
        self.reduce = reduce

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(
            f"{self.root}/batch-{batch_id:012d}-{uuid.uuid4().hex}"
        )
        if self.reduce is not None and self.compact_every > 0 and (batch_id + 1) % self.compact_every == 0:
            compact(batch.sparkSession, self.root, batch.schema, self.reduce, batch_id)


def _complete(spark: SparkSession, root: str, pattern: re.Pattern) -> list[tuple[int, str]]:
    """``(id, path)``: one complete folder per id, in id order."""
    chosen: dict[int, str] = {}
    for name in storage.list_dirs(spark, root):
        m = pattern.match(name)
        if not m:
            continue
        folder_id, path = int(m.group(1)), f"{root.rstrip('/')}/{name}"
        if folder_id not in chosen and storage.is_complete(spark, path):
            chosen[folder_id] = path
    return sorted(chosen.items())


def batch_folders(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """``(batch_id, path)``: one complete folder per batch id, in id order."""
    return _complete(spark, root, _BATCH)


def latest_base(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """``(last batch id included, path)`` of the newest complete base."""
    bases = _complete(spark, root, _BASE)
    return bases[-1] if bases else None


def _read(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def compact(
    spark: SparkSession, root: str, schema, reduce: Callable[[DataFrame], DataFrame], upto: int
) -> str:
    """Write a base holding ``reduce`` of the current base and the batches up
    to ``upto``; returns its path."""
    base = latest_base(spark, root)
    after = base[0] if base else -1
    paths = ([base[1]] if base else []) + [
        p for i, p in batch_folders(spark, root) if after < i <= upto
    ]
    path = f"{root.rstrip('/')}/base-{upto:012d}-{uuid.uuid4().hex}"
    reduce(_read(spark, paths, schema)).write.mode("errorifexists").parquet(path)
    return path


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """Rows of the latest complete base and of every micro-batch after it,
    each batch once (every batch when the sink never compacted)."""
    base = latest_base(spark, root)
    after = base[0] if base else -1
    paths = ([base[1]] if base else []) + [p for i, p in batch_folders(spark, root) if i > after]
    return _read(spark, paths, schema)


def read_reduced(spark: SparkSession, root: str, schema, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The current table of a sink that compacts with ``reduce``. A base without later batches is that table already."""
    base = latest_base(spark, root)
    if base and all(i <= base[0] for i, _ in batch_folders(spark, root)):
        return _read(spark, [base[1]], schema)
    return reduce(read_batches(spark, root, schema))


def read_last_batch(spark: SparkSession, root: str, schema) -> DataFrame:
    """Rows of the latest micro-batch: the whole result of a complete-mode query."""
    folders = batch_folders(spark, root)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folders[-1][1])

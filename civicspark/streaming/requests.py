"""Continuous cleaning and counting of service requests.

The stream validates and derives each arriving row exactly as the batch
cleaner does, and keeps one current row per ``unique_key`` under the same
survivor order, so that once every record has arrived the results equal
the batch results, whatever the arrival order: a later closed version
replaces an open one even when it arrives first or last. No watermark is
used, since late rows must still count; state therefore holds one entry per
request key (a RocksDB state store suits large key counts).

``clean_requests_stream`` aggregates ``min`` of (order key, row) per key in
update mode; each micro-batch emits the new current rows of the keys it
touched, appended to a change folder (``change_sink``), which every few
batches folds them into a base holding one current row per key. The cleaned
table is read as the best row per key of the base and the later batches,
which is idempotent under replays.

The count of current requests per borough is taken from the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicspark.catalog import REQUESTS_SPEC
from civicspark.operators.dedup import best_per_key, keep_one_per_key
from civicspark.operators.summaries import counts
from civicspark.plans.cleaning import canonical_rows, derive, passes_all, typed_rows
from civicspark.streaming.sinks import BatchFolderSink, read_reduced


def clean_requests_stream(raw: DataFrame) -> DataFrame:
    """Streaming aggregation of the current cleaned row per request key.

    Columns that follow from others are derived after it, so the state doesn't hold them.
    """
    valid = canonical_rows(typed_rows(raw, REQUESTS_SPEC, only_valid_text=True).where(passes_all(REQUESTS_SPEC)), REQUESTS_SPEC)
    return derive(best_per_key(valid, REQUESTS_SPEC.key, REQUESTS_SPEC.survivor), REQUESTS_SPEC)


def current_rows(changes: DataFrame) -> DataFrame:
    """The best row per request key among change rows (and earlier bases)."""
    return keep_one_per_key(changes, REQUESTS_SPEC.key, REQUESTS_SPEC.survivor)


def change_sink(root: str, compact_every: int = 10) -> BatchFolderSink:
    """The sink of ``clean_requests_stream``: appends each micro-batch's new
    current rows and, every ``compact_every`` batches, folds them into a base
    holding the current row per key, so the cleaned table is upserted by key."""
    return BatchFolderSink(root, compact_every, current_rows)


def current_requests(spark: SparkSession, changes_root: str, schema) -> DataFrame:
    """The cleaned requests table from the change folder of the stream."""
    return read_reduced(spark, changes_root, schema, current_rows)


def borough_counts(spark: SparkSession, changes_root: str, schema) -> DataFrame:
    """Current requests per canonical borough, from the change folder of the stream."""
    return counts(current_requests(spark, changes_root, schema), ["borough"], "total_complaints")

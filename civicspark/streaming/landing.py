"""Continuous landing of API record lines.

Lines arrive as a stream (in fetch order). Each micro-batch is landed as one
batch folder of the landing store, stamped with the stream's batch id, so a
micro-batch replayed after a restart lands under the same id and readers keep
one folder per id. Reads see, per page, the lines of its latest landing: a
page landed again later replaces its earlier lines, one row per page line.
Progress (which input files were taken) is kept in the query checkpoint.
The sink folds older batches into a base every few batches, so reads cost
what the current landing costs, not the whole history of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicspark.sources.landing import LANDING_COLUMNS, latest_landing
from civicspark.streaming.sinks import BatchFolderSink, read_batches

LANDING_SCHEMA = (
    "dataset string, page_offset bigint, line_no bigint, fetched_at timestamp_ntz, record string"
)


def landing_lines_stream(raw: DataFrame) -> DataFrame:
    """The landing columns of an arriving stream of lines."""
    return raw.select(*LANDING_COLUMNS)


def landing_sink(root: str, compact_every: int = 10) -> BatchFolderSink:
    """The sink of the landing stream: one folder per micro-batch, folded every
    ``compact_every`` batches into a base holding each page's latest landing."""
    return BatchFolderSink(root, compact_every, latest_landing)


def streamed_landing(spark: SparkSession, root: str) -> DataFrame:
    """The landing as later reads see it: latest landing per page."""
    return latest_landing(read_batches(spark, root, LANDING_SCHEMA))

"""Streams of raw records arriving as files in a folder.

A raw feed lands as Parquet files in a folder; ``raw_stream`` reads it with
Structured Streaming's file source, in arrival order, a bounded number of
files per micro-batch. The file source records which files it has taken in
the query's checkpoint, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def raw_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Streaming DataFrame over the Parquet files arriving in ``folder``."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def start(
    df: DataFrame,
    output_mode: str,
    on_batch,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with checkpointed progress and state.

    ``available_now`` processes everything that has arrived and stops;
    otherwise the query keeps running with the given ``processing_time``
    trigger.
    """
    writer = df.writeStream.outputMode(output_mode).foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()

"""Runs of events that follow one another closely."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def episodes(events: DataFrame, keys: Sequence[str], time: str, max_gap_hours: int) -> DataFrame:
    """``keys, first, last, events``: the longest runs of events with equal keys and gaps of at most ``max_gap_hours``.

    ``time`` is a zone-less timestamp; events without one are left out. Events in one
    stretch of ``max_gap_hours`` always belong together, so they are
    counted before any shuffle, and what is left of a key is one row per
    stretch, however many events it has.
    """
    stretch = F.floor(F.unix_timestamp(time) / (max_gap_hours * 3600)).alias("_stretch")
    parts = events.where(F.col(time).isNotNull()).groupBy(*keys, stretch).agg(
        F.min(time).alias("first"), F.max(time).alias("last"), F.count("*").alias("events")
    )
    order = Window.partitionBy(*keys).orderBy("_stretch")
    resumes = F.col("first") <= F.lag("last").over(order) + F.expr(f"INTERVAL {max_gap_hours} HOURS")
    begins = F.when(resumes, 0).otherwise(1)
    numbered = parts.withColumn("_begins", begins).withColumn("_episode", F.sum("_begins").over(order))
    return numbered.groupBy(*keys, "_episode").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events")
    ).drop("_episode")

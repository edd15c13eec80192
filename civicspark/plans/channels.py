"""Through which channels each borough's residents reach each agency, against the agency's mix across the city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicspark.functions.names import canonical_borough
from civicspark.tables import read_table

_COLUMNS = ("unique_key", "borough", "agency", "open_data_channel_type")


def channel_mix(requests: DataFrame) -> DataFrame:
    """``(borough, agency, channel, requests, share, city_share)`` of raw service requests.

    Rows without a key or borough are left out; a NULL agency or channel is a
    value of its own. Re-sent rows and later versions of a request count once.
    The shares are computed from the counts, never from single requests.
    """
    named = requests.where("unique_key IS NOT NULL AND borough IS NOT NULL").select(
        "unique_key", canonical_borough("borough").alias("borough"), "agency", F.col("open_data_channel_type").alias("channel")
    )
    counts = named.distinct().groupBy("borough", "agency", "channel").agg(F.count("*").alias("requests"))

    def total(*keys: str):
        return F.sum("requests").over(Window.partitionBy(*keys))

    return counts.select(
        "borough", "agency", "channel", "requests",
        (F.col("requests") / total("borough", "agency")).alias("share"),
        (total("agency", "channel") / total("agency")).alias("city_share"),
    )


def run_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix over the general feed and the requests filed through the map."""
    feeds = [read_table(spark, data_dir, table).select(*_COLUMNS) for table in ("service_requests", "mapped_requests")]
    return channel_mix(feeds[0].union(feeds[1]))

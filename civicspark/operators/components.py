"""Connected components of a graph given as a table of links.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) turn every component into a star
around its smallest node. Links never leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.sources.sinks import written


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node that it can reach.

    ``links`` has two columns of one orderable type; a link counts in both
    directions, repeats and links of a node to itself change nothing, and
    links with a NULL end are ignored. Returns ``node, component`` with one
    row per node that has a link to another node.
    """
    a, b = links.columns
    stars = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("hub"))
    stars = written(spark, stars.distinct(), "links")
    before = _signature(stars)
    while before[0]:
        stars = written(spark, _small_star(_large_star(stars)), "links")
        after = _signature(stars)
        if after == before:
            break
        before = after
    return stars.select("node", F.col("hub").alias("component")).union(
        stars.select(F.col("hub").alias("node"), F.col("hub").alias("component")).distinct()
    )


def _signature(stars: DataFrame) -> tuple:
    """Equal for equal link tables: their number and a sum over their hashes."""
    hashed = F.xxhash64("node", "hub").cast("decimal(20,0)")
    return tuple(stars.agg(F.count("*"), F.sum(hashed)).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = stars.union(stars.select(F.col("hub").alias("node"), F.col("node").alias("hub")))
    smallest = both.groupBy("node").agg(F.min("hub").alias("low"))
    return (
        both.join(smallest, "node")
        .where(F.col("hub") > F.col("node"))
        .select(F.col("hub").alias("node"), F.least("node", "low").alias("hub"))
        .distinct()
    )


def _small_star(stars: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = stars.groupBy("node").agg(F.min("hub").alias("low"))
    moved = stars.join(smallest, "node").where(F.col("hub") != F.col("low"))
    return (
        moved.select(F.col("hub").alias("node"), F.col("low").alias("hub"))
        .union(smallest.select("node", F.col("low").alias("hub")))
        .distinct()
    )

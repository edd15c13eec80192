"""Requests that report one incident: the same type, close in time and place, directly or through others.

Requests are first gathered in *clumps*: one type, one cube so small that any two
points in it are near enough, and one stretch of time as long as the longest gap.
All requests of a clump are linked, however many there are, so they never have to be paired. What
remains is to link neighbouring clumps, by the places and times in them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.functions.geo import great_circle_m, grid_cell
from civicspark.functions.names import plain_name
from civicspark.functions.parsing import parse_double, parse_timestamp
from civicspark.operators.components import connected_components
from civicspark.plans.repeat_problems import all_requests
from civicspark.sources.sinks import written

_COLUMNS = ("unique_key", "created_date", "complaint_type", "latitude", "longitude")
#: Cubes a clump's neighbours can be away on each axis, and cubes per edge of the blocks in which neighbours are sought.
_REACH, _BLOCK = 2, 8


def located_requests(raw: DataFrame) -> DataFrame:
    """``(unique_key, opened, kind, lat, lon)``: one row per request with a type, an opening time and coordinates.

    Of several versions of a request the earliest opened counts. A coordinate of 0 is none.
    """
    typed = raw.select(
        "unique_key", parse_timestamp("created_date").alias("opened"), plain_name("complaint_type").alias("kind"),
        parse_double("latitude").alias("lat"), parse_double("longitude").alias("lon"),
    ).dropna().where("lat != 0 AND lon != 0")
    return typed.groupBy("unique_key").agg(F.min(F.struct("opened", "kind", "lat", "lon")).alias("r")).select("unique_key", "r.*")


def _neighbours(clumps: DataFrame, gap: Column) -> DataFrame:
    """Pairs of clumps, each once, that may hold linked requests: ``a, b`` and whether ``b`` is a stretch ``later``.

    A block holds only so many cubes, so a clump meets a bounded number of others.
    """
    axes = ("x", "y", "z")
    ours = clumps.select(
        F.struct("spot", "clump", "last").alias("a"), F.col("spot.kind").alias("kind"), F.col("spot.stretch").alias("stretch"),
        *(F.floor(F.col(f"spot.cube.{i}") / _BLOCK).alias(i) for i in axes),
    )
    theirs = clumps.select(F.struct("spot", "clump", "first").alias("b"), F.col("spot.kind").alias("kind"))
    for i in axes:
        at = F.col(f"b.spot.cube.{i}")
        theirs = theirs.withColumn(i, F.explode(F.sequence(F.floor((at - _REACH) / _BLOCK), F.floor((at + _REACH) / _BLOCK))))
    theirs = theirs.withColumn("later", F.explode(F.array(F.lit(False), F.lit(True))))
    theirs = theirs.withColumn("stretch", F.col("b.spot.stretch") - F.col("later").cast("int"))
    a, b = F.col("a.spot.cube"), F.col("b.spot.cube")
    near = reduce(lambda p, q: p & q, (F.abs(a[i] - b[i]) <= _REACH for i in axes))
    once = F.when(F.col("later"), F.col("b.first") <= F.col("a.last") + gap).otherwise(a < b)
    return ours.join(theirs, ["kind", "stretch", *axes]).where(near & once).select("a", "b", "later")


def incident_groups(spark: SparkSession, requests: DataFrame, within_m: float = 100.0, within_hours: int = 6) -> DataFrame:
    """``(unique_key, incident, requests)`` of all requests that share an incident with another.

    ``requests`` has the columns of ``located_requests``. Two requests are linked if their ``kind`` is equal
    and they lie at most ``within_m`` metres and ``within_hours`` hours apart; an incident is all that links
    join, named after its smallest ``unique_key``. Requests of one type, place and stretch of time are
    counted together before clumps are compared.
    """
    gap = F.expr(f"INTERVAL {within_hours} HOURS")
    # The longest line in a cube is 1.733 edges.
    cube = grid_cell(F.col("lat"), F.col("lon"), within_m / 1.75).alias("cube")
    stretch = F.floor(F.unix_timestamp("opened") / (within_hours * 3600)).alias("stretch")
    placed = written(spark, requests.withColumn("spot", F.struct("kind", cube, stretch)), "located-requests")
    places = written(spark, placed.groupBy("spot", "lat", "lon").agg(
        F.min("unique_key").alias("key"), F.min("opened").alias("first"), F.max("opened").alias("last"), F.count("*").alias("n")
    ), "request-places")
    clumps = written(spark, places.groupBy("spot").agg(
        F.min("key").alias("clump"), F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")
    ), "request-clumps")

    pairs = written(spark, _neighbours(clumps, gap), "clump-pairs")
    in_one_cube = F.col("a.spot.cube") == F.col("b.spot.cube")
    p, q = (places.select(F.col("spot").alias(f"{name}_spot"), F.struct("lat", "lon", "first", "last").alias(name)) for name in "pq")
    apart = great_circle_m(F.col("p.lat"), F.col("p.lon"), F.col("q.lat"), F.col("q.lon"))
    in_time = ~F.col("later") | (F.col("q.first") <= F.col("p.last") + gap)
    close = pairs.where(~in_one_cube).join(p, F.col("a.spot") == F.col("p_spot")).join(
        q, (F.col("b.spot") == F.col("q_spot")) & in_time & (apart <= within_m)
    )
    ends = (F.col("a.clump").alias("one"), F.col("b.clump").alias("other"))
    components = connected_components(spark, pairs.where(in_one_cube).select(*ends).union(close.select(*ends)))

    named = clumps.join(components, F.col("clump") == F.col("node"), "left").select(
        "spot", F.coalesce("component", "clump").alias("incident"), "n"
    )
    sizes = named.groupBy("incident").agg(F.sum("n").alias("requests")).where("requests > 1")
    shared = written(spark, named.drop("n").join(sizes, "incident"), "incidents")
    return placed.join(shared, "spot").select("unique_key", "incident", "requests")


def run_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return incident_groups(spark, located_requests(all_requests(spark, data_dir, *_COLUMNS)))

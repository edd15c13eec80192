"""Near-duplicate vectors by cosine, found with a graph of nearest neighbours (NN-descent).

Every vector keeps a short list of its nearest neighbours. The first lists come
from vectors that fall on the same sides of random planes. Then neighbours of
neighbours are compared, again and again, until the lists hardly improve (Dong et
al., "Efficient k-nearest neighbor graph construction", 2011). Small integer codes
rank the neighbours; links are decided in double precision.

A list full of links may hide more of them. It is enlarged to all vectors that
the links connect, compared in blocks, so a large group of near copies is
counted exactly but never written out in pairs. An audit compares sampled vectors with all
others; if too many links are missing, the search goes on with longer lists.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicspark.operators.components import connected_components
from civicspark.sources.sinks import written
from civicspark.tables import read_table

log = logging.getLogger(__name__)

#: How far a cosine of codes may lie below that of their vectors.
CODE_ERROR = 0.02


def _matrix(packed: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(packed), kind).reshape(len(packed), -1)


def unit_vectors(vectors: DataFrame, vector: str, width: int) -> DataFrame:
    """``vectors`` with ``unit``: the vector at length 1 as packed doubles, NULL if it has no direction.

    Vectors of fewer than ``width`` numbers count as ending in zeros.
    """

    def unit(values: np.ndarray | None) -> bytes | None:
        if values is None or not len(values):
            return None
        wide = np.zeros(width)
        wide[: len(values)] = values
        largest = np.abs(wide).max()
        if not np.isfinite(largest) or not largest:
            return None
        wide /= largest
        return (wide / np.sqrt(wide @ wide) + 0.0).tobytes()

    @F.pandas_udf("binary")
    def units(column: pd.Series) -> pd.Series:
        return column.map(unit)

    return vectors.withColumn("unit", units(F.col(vector).cast("array<double>")))


def _codes(units: np.ndarray) -> np.ndarray:
    return np.round(units / np.abs(units).max(axis=1, keepdims=True) * 127).astype(np.int8)


def _with_code(points: DataFrame) -> DataFrame:
    @F.pandas_udf("binary")
    def code(units: pd.Series) -> pd.Series:
        return pd.Series([c.tobytes() for c in _codes(_matrix(units, "float64"))], dtype=object)

    return points.select("node", code("unit").alias("code"))


def _directions(codes: pd.Series) -> np.ndarray:
    wide = _matrix(codes, "int8").astype(np.float32)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def _places(width: int, bits: int, trees: int, seed: int):
    """Each vector's code once per tree, with its place: the sides of ``bits`` random planes, then its distance to another."""
    planes = np.random.default_rng(seed).normal(size=(width, trees, bits + 1))
    planes /= np.linalg.norm(planes, axis=0)

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = _matrix(batch["unit"], "float64")
            codes = pd.Series([code.tobytes() for code in _codes(units)])
            for tree in range(trees):
                shadows = units @ planes[:, tree]
                sides = (shadows[:, :bits] > 0) @ (1 << np.arange(bits, dtype=np.int64))
                fine = ((shadows[:, bits] + 1) * (1 << 30)).astype(np.int64)
                yield pd.DataFrame({"tree": tree, "place": (sides << 32) + fine, "node": batch["node"], "code": codes})

    return per_partition


def _nearest(nodes: np.ndarray, alike: np.ndarray, keep: int) -> Iterator[tuple]:
    """For rows of similarities between ``nodes``, the ``keep`` nearest others of each."""
    top = np.argpartition(-alike, min(keep, alike.shape[1] - 1), axis=1)[:, :keep]
    for row, chosen in enumerate(top):
        found = alike[row, chosen]
        yield nodes[chosen[found > -1]], found[found > -1]


def _runs(keep: int, threshold: float, length: int = 256):
    """Nearest neighbours within runs of rows, and the first vector of the run that links lead to."""

    def compare(run: pd.DataFrame) -> pd.DataFrame:
        nodes, units = run["node"].to_numpy(), _directions(run["code"])
        alike = units @ units.T
        linked, head = alike >= threshold - CODE_ERROR, np.arange(len(nodes))
        while True:
            low = np.where(linked, head[None, :], len(nodes)).min(axis=1)
            low = np.minimum(low, head)[low]
            if (low == head).all():
                break
            head = low
        alike[nodes[:, None] == nodes[None, :]] = -2
        near, sims = zip(*_nearest(nodes, alike, keep))
        return pd.DataFrame({"node": nodes, "near": near, "alike": sims, "head": nodes[head]})

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = None
        for batch in batches:
            rows = batch if left is None else pd.concat([left, batch], ignore_index=True)
            whole = len(rows) - len(rows) % length
            for i in range(0, whole, length):
                yield compare(rows[i : i + length])
            left = rows[whole:]
        if left is not None and len(left):
            yield compare(left)

    return per_partition


def _meet(offers: int):
    """Compare the vectors sent to one neighbour; offer each the nearest of the others that its list lacks."""

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = None
        for batch in batches:
            rows = batch if left is None else pd.concat([left, batch], ignore_index=True)
            last = np.flatnonzero(rows["host"].to_numpy() == rows["host"].iloc[-1])[0]
            left = rows[last:]
            yield from compare(rows[:last])
        if left is not None:
            yield from compare(left)

    def compare(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if not len(rows):
            return
        host, nodes, low = (rows[c].to_numpy() for c in ("host", "node", "low"))
        units = _directions(rows["code"])
        starts = np.flatnonzero(np.r_[True, host[1:] != host[:-1]])
        sizes = np.diff(np.r_[starts, len(rows)])
        for size in np.unique(sizes[sizes > 1]):
            of_size = starts[sizes == size]
            for part in np.array_split(of_size, len(of_size) * size * size // 1_000_000 + 1):
                at = part[:, None] + np.arange(size)
                group, alike = nodes[at], np.matmul(units[at], units[at].transpose(0, 2, 1))
                alike[group[:, :, None] == group[:, None, :]] = -2
                alike[alike <= low[at][:, :, None]] = -2
                best = np.argsort(-alike, axis=2)[:, :, :offers]
                found = np.take_along_axis(alike, best, 2)
                g, i, j = np.nonzero(found > -2)
                yield pd.DataFrame({"node": group[g, i], "other": group[g, best[g, i, j]], "alike": found[g, i, j]})

    return per_partition


def _lists(pairs: DataFrame, keep: int) -> DataFrame:
    """``node, near``: the ``keep`` nearest of each node's different neighbours, nearest first."""
    once = pairs.repartition("node").groupBy("node", "other").agg(F.max("alike").alias("alike"))
    near = F.slice(F.sort_array(F.collect_list(F.struct("alike", "other")), asc=False), 1, keep)
    return once.groupBy("node").agg(near.alias("near"))


def _descend(spark: SparkSession, codes: DataFrame, graph: DataFrame, keep: int, rounds: int) -> DataFrame:
    """Improve the lists by comparing neighbours of neighbours until they gain less than one part in a hundred."""
    total = F.sum(F.aggregate("near", F.lit(0.0), lambda s, n: s + n["alike"]))
    before = graph.agg(total).first()[0] or 0.0
    for _ in range(rounds):
        pairs = graph.select("node", F.inline("near"))
        # Neighbours listed by very many vectors answer the nearest of them.
        closest = Window.partitionBy("other").orderBy(F.col("alike").desc(), "node")
        back = pairs.withColumn("_n", F.row_number().over(closest)).where(F.col("_n") <= keep)
        sent = pairs.select("node", F.col("other").alias("host")).union(back.select("other", "node")).distinct()
        low = F.when(F.size("near") == keep, F.element_at("near", -1)["alike"]).otherwise(-1.5)
        guests = sent.join(codes.join(graph.select("node", low.cast("float").alias("low")), "node"), "node")
        met = guests.select("host", "node", "low", "code").repartition("host").sortWithinPartitions("host")
        offers = met.mapInPandas(_meet(keep // 2), "node long, other long, alike float")
        graph = written(spark, _lists(pairs.select("node", "other", "alike").union(offers), keep), "neighbours")
        after = graph.agg(total).first()[0] or 0.0
        if after - before <= 0.01 * abs(before):
            break
        before = after
    return graph


def _verified(points: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """The different pairs ``a, b`` whose vectors have a cosine of at least ``threshold``."""

    @F.pandas_udf("boolean")
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(np.einsum("ij,ij->i", _matrix(left, "float64"), _matrix(right, "float64")) >= threshold)

    ends = [points.select(F.col("node").alias(end), F.col("unit").alias(f"unit_{end}")) for end in "ab"]
    once = pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return once.join(ends[0], "a").join(ends[1], "b").where(linked("unit_a", "unit_b")).select("a", "b")


def _count_links(threshold: float):
    """Links of each vector to those of one pair of blocks, which follow one another."""

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        units, copies = _matrix(rows["unit"], "float64"), rows["copies"].to_numpy()
        first = rows["block"].to_numpy() == rows["left"].to_numpy()
        links = np.zeros(len(rows), np.int64)
        if first.all():
            links = (units @ units.T >= threshold) @ copies
        else:
            near = units[first] @ units[~first].T >= threshold
            links[first], links[~first] = near @ copies[~first], copies[first] @ near
        return pd.DataFrame({"node": rows["node"], "links": links})

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, key = [], None
        for batch in batches:
            for same, rows in batch.groupby(["component", "left", "right"], sort=False):
                if same != key and held:
                    yield count(pd.concat(held, ignore_index=True))
                    held = []
                key = same
                held.append(rows)
        if held:
            yield count(pd.concat(held, ignore_index=True))

    return per_partition


def _links_within(points: DataFrame, component: DataFrame, threshold: float, block: int) -> DataFrame:
    """``node, component, links`` of all vectors in ``component``, compared with all others of their component.

    A component is cut into blocks of about ``block`` vectors, and every two blocks meet in a task of their own.
    """
    blocks = component.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    cut = component.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    met = cut.join(points, "node").select("component", "node", "unit", "copies", "block", others).select(
        "component", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "node", "unit", "copies", "block"
    )
    keys = ("component", "left", "right")
    counted = met.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(_count_links(threshold), "node long, links long")
    return component.join(counted.groupBy("node").agg(F.sum("links").alias("links")), "node")


def _recall(points: DataFrame, found: DataFrame, threshold: float, sample: int) -> float:
    """Share of the links of up to ``sample`` vectors that were found, by comparing them with all vectors."""
    chosen = points.orderBy(F.xxhash64("node"), "node").limit(sample).select("node", "unit").toPandas()
    if not len(chosen):
        return 1.0
    queries = _matrix(chosen["unit"], "float64").T

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        links = np.zeros(len(chosen), np.int64)
        for batch in batches:
            links += batch["copies"].to_numpy() @ (_matrix(batch["unit"], "float64") @ queries >= threshold)
        yield pd.DataFrame({"node": chosen["node"], "there": links})

    there = points.select("unit", "copies").mapInPandas(count, "node long, there long").groupBy("node").agg(F.sum("there").alias("there"))
    copies = points.select("node", "copies").join(there, "node").join(found, "node", "left")
    got, real = copies.agg(F.sum(F.coalesce("links", "copies") - 1), F.sum(F.col("there") - 1)).first()
    return got / real if real else 1.0


def near_duplicate_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    threshold: float = 0.95,
    keep: int = 6,
    trees: int = 6,
    rounds: int = 3,
    least_recall: float = 0.99,
    audited: int = 1000,
    block: int = 2048,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """One row ``vec_id, n_links, component_id, kept`` per row of ``vectors``.

    Vectors are linked if their cosine is at least ``threshold``. ``n_links`` counts a row's links to others,
    and ``component_id`` is the smallest id that links lead to, the row's own included. Vectors
    that are NULL, empty or zero, or hold a NULL or non-finite number, have no links. Shorter
    vectors count as ending in zeros. Equal vectors are compared once and all counted, repeated rows too.
    A NULL id never names a component, unless all its ids are NULL; such a row isn't ``kept``.

    Lists start with ``keep`` neighbours from ``trees`` random orders. While an audit of ``audited`` vectors finds
    fewer than ``least_recall`` of their links, up to three times, both are doubled.
    """
    width = vectors.agg(F.max(F.size(vector))).first()[0] or 0
    named = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    rows = unit_vectors(named, "vector", max(width, 1)).select("vec_id", "unit", F.md5("unit").alias("same"))
    rows = written(spark, rows, "unit-vectors")
    points = rows.where("unit IS NOT NULL").groupBy("same").agg(
        F.first("unit").alias("unit"), F.count("*").alias("copies"), F.min("vec_id").alias("low")
    )
    points = written(spark, points.withColumn("node", F.monotonically_increasing_id()), "different-vectors")
    bits = max(0, points.count() // 128).bit_length()

    known, heads = None, None
    for attempt in range(3):
        places = points.select("node", "unit").mapInPandas(_places(max(width, 1), bits, trees, attempt), "tree int, place long, node long, code binary")
        runs = places.repartitionByRange("tree", "place").sortWithinPartitions("tree", "place").select("node", "code")
        first = written(spark, runs.mapInPandas(_runs(keep, threshold), "node long, near array<long>, alike array<float>, head long"), "runs")
        pairs = first.select("node", F.inline(F.arrays_zip(F.col("near").alias("other"), F.col("alike").alias("alike"))))
        pairs = pairs if known is None else pairs.union(known.select("node", F.inline("near")).select("node", "other", "alike"))
        known = _descend(spark, _with_code(points), written(spark, _lists(pairs, keep), "neighbours"), keep, rounds)
        near = known.select("node", F.inline("near")).where(F.col("alike") >= threshold - CODE_ERROR).select("node", "other")
        heads = first.select("node", "head") if heads is None else heads.union(first.select("node", "head"))
        links = written(spark, _verified(points, near.union(heads).toDF("a", "b"), threshold), "vector-links")
        found = written(spark, _links_within(points, connected_components(spark, links), threshold, block), "linked-vectors")
        recall = _recall(points, found, threshold, audited)
        log.info("%.4f of the links of sampled vectors found with lists of %d", recall, keep)
        if recall >= least_recall:
            break
        keep, trees = 2 * keep, 2 * trees

    smallest = found.join(points.select("node", "low"), "node").groupBy("component").agg(F.min("low").alias("smallest"))
    owner = points.join(found.join(smallest, "component"), "node", "left").select(
        "same", (F.coalesce("links", "copies") - 1).alias("n_links"), F.coalesce("smallest", "low").alias("component_id")
    )
    lone = F.col("unit").isNull()
    return rows.join(owner, "same", "left").select(
        "vec_id",
        F.when(lone, 0).otherwise(F.col("n_links")).cast("long").alias("n_links"),
        F.when(lone, F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def run_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding of a data folder, by a cosine of at least 0.95."""
    return near_duplicate_vectors(spark, read_table(spark, data_dir, "embeddings"))

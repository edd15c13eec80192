"""Near-duplicate texts by SimHash fingerprints.

A text's fingerprint has 64 bits, each the majority of that bit over the
hashes of the text's word shingles. Two texts are linked when their
fingerprints differ in few bits, and linked texts form components.

Candidates come from the pigeonhole principle: fingerprints cut into blocks
that differ in at most ``max_distance`` bits agree in all but that many
blocks. Every choice of blocks that must agree is one lookup key. Texts with
one fingerprint are one node, so copies never meet each other in pairs.

A key shared by very many fingerprints is not compared pair by pair. Two
fingerprints within ``2 * r`` bits share a centre within ``r`` bits of both,
so each member lists its centres and is linked to one member of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators.components import connected_components
from civicspark.sources.sinks import written
from civicspark.tables import read_table

SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of a text; 0 without words.

    Letters A-Z count as lower case, words are runs of other characters than
    ASCII white space, and repeated shingles count each time. A text shorter
    than one shingle is a single shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[: n - 1].tolist()]
    stops = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], SEED) for i, j in zip(starts, stops)), np.dtype(">u8"), n)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1)
    ones = np.add.reduce(bits, axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of its text as a long column ``name``."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn(name, of_texts(F.col(text)))


def block_masks(blocks: int, max_distance: int) -> list[int]:
    """Bit masks of every choice of blocks in which close fingerprints agree."""
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << cuts[i + 1]) - (1 << cuts[i]) for i in range(blocks)]
    return [sum(chosen) for chosen in combinations(masks, blocks - max_distance)]


def link_close(
    spark: SparkSession, prints: DataFrame, max_distance: int, blocks: int | None = None, crowd: int = 1000
) -> DataFrame:
    """Links ``a, b`` whose components are those of all pairs within ``max_distance`` bits.

    ``prints`` has one long column of distinct fingerprints. More ``blocks``
    mean more lookup keys per fingerprint but fewer chance meetings; by
    default they follow the number of fingerprints, so that the bits that
    must agree tell most of them apart. Members of a key shared by more than
    ``crowd`` fingerprints are linked through shared centres. Every choice
    gives the same components.
    """
    column = prints.columns[0]
    if blocks is None:
        bits = max(1, prints.count()).bit_length()
        blocks = next(b for b in range(max_distance + 1, 65) if 64 * (b - max_distance) // b >= min(bits, 32))
    masks = [m - (1 << 64) if m >> 63 else m for m in block_masks(blocks, max_distance)]
    keys = F.array(*(F.struct(F.lit(i).alias("choice"), F.col(column).bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)))
    keyed = prints.select(F.inline(keys), F.col(column).alias("print"))
    met = keyed.repartition("choice", "bits").sortWithinPartitions("choice", "bits")
    met = written(spark, met.mapInPandas(_meetings(max_distance, crowd), "a long, b long"), "meetings")
    crowded = met.where("b IS NULL").select("a").distinct()
    centres = written(spark, crowded.mapInPandas(_centres(max_distance), "centre long, print long, near boolean"), "centres")
    hubs = centres.where("near").groupBy("centre").agg(F.min("print").alias("hub"))
    through = centres.join(hubs, "centre").where("print != hub").select("print", "hub")
    return met.where("b IS NOT NULL").union(through).distinct()


def _meetings(max_distance: int, crowd: int):
    """Per key, links that join all fingerprints with close ones; members of a crowded key alone (``b`` NULL)."""

    def stars(group: np.ndarray) -> np.ndarray:
        """Pairs of a member and the first member of its component."""
        near = np.bitwise_count((group[:, None] ^ group[None, :]).view(np.uint64)) <= max_distance
        label = np.arange(len(group))
        while True:
            low = np.where(near, label[None, :], len(group)).min(axis=1)
            low = low[low]
            if (low == label).all():
                break
            label = low
        own = label != np.arange(len(group))
        return np.stack([group[own], group[label[own]]], axis=1)

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held, is_crowd = None, [], False

        def close() -> Iterator[pd.DataFrame]:
            members = np.concatenate(held) if held else np.empty(0, np.int64)
            if is_crowd or len(members) > crowd:
                yield pd.DataFrame({"a": members, "b": pd.array([None] * len(members), "Int64")})
            elif len(members) > 1:
                pairs = stars(members)
                yield pd.DataFrame({"a": pairs[:, 0], "b": pd.array(pairs[:, 1], "Int64")})

        for batch in batches:
            choice, bits, prints = (batch[c].to_numpy() for c in ("choice", "bits", "print"))
            cuts = np.flatnonzero((choice[1:] != choice[:-1]) | (bits[1:] != bits[:-1])) + 1
            edges = np.unique([0, *cuts, len(prints)])
            sizes = np.diff(edges)
            shared = sizes > 1
            shared[:1] = shared[-1:] = True  # these keys may go on in another batch
            out = []
            for i, size in zip(edges[:-1][shared].tolist(), sizes[shared].tolist()):
                j = i + size
                if key != (choice[i], bits[i]):
                    out.extend(close())
                    key, held, is_crowd = (choice[i], bits[i]), [], False
                held.append(prints[i:j])
                if sum(map(len, held)) > crowd:
                    is_crowd = True
                    out.extend(close())
                    held = []
            if out:
                yield pd.concat(out, ignore_index=True)
        yield from close()

    return per_partition


def _centres(max_distance: int):
    """Each fingerprint with its centres: all values within half of ``max_distance`` bits, rounded up.

    ``near`` marks those within half rounded down. Any member is then within
    ``max_distance`` bits of every near member of its centre.
    """
    sizes = range((max_distance + 1) // 2 + 1)
    flips = np.array([sum(1 << b for b in chosen) for r in sizes for chosen in combinations(range(64), r)], np.uint64)
    near = np.bitwise_count(flips) <= max_distance // 2

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = batch["a"].to_numpy()
            for i in range(0, len(prints), 200):
                part = prints[i : i + 200]
                centres = part.view(np.uint64)[:, None] ^ flips[None, :]
                yield pd.DataFrame({
                    "centre": centres.view(np.int64).ravel(),
                    "print": np.repeat(part, len(flips)),
                    "near": np.tile(near, len(part)),
                })

    return per_partition


def near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    shingle: int = 4,
    max_distance: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row ``doc_id, fingerprint, component_id`` per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    row's own included. Texts without words share the fingerprint zero.
    Repeated rows each keep their row. A NULL id never names a component,
    unless all ids of its component are NULL.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    printed = written(spark, fingerprints(named, shingle).select("doc_id", "fingerprint"), "fingerprints")
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    distinct = written(spark, distinct, "distinct-fingerprints")
    links = link_close(spark, distinct.select("fingerprint"), max_distance)
    component = connected_components(spark, links).withColumnRenamed("node", "fingerprint")
    linked = written(spark, distinct.join(component, "fingerprint"), "linked")
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    of_print = linked.join(smallest, "component").select("fingerprint", "smallest")
    owner = distinct.join(of_print, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first").alias("component_id")
    )
    return printed.join(owner, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_component(spark: SparkSession, docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of their component.

    Rows without an id stay, and so does one copy of rows that repeat an id.
    """
    found = near_duplicates(spark, docs, shingle, max_distance)
    gone = found.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    named = kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    return named.union(kept.where("doc_id IS NULL"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of every document, over 4-word shingles and links of at most 4 bits."""
    found = near_duplicates(spark, read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))

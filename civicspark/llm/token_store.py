"""Token ids of a corpus in compact binary segments, ordered by document.

A store is a Parquet table of segments. Each holds whole documents one after
another: their ids and lengths, the shard and position where it starts, and
``data``, the token ids as patched frame-of-reference blocks:

====================  ======================================================
``u32 n, u32 blocks`` token ids and blocks of 128 ids (the last is padded)
``u32 x blocks``      index: where each block starts in the packed bytes
``u32 x blocks``      smallest id of each block
``u8 x blocks``       bits per packed id of each block
``u8 x blocks``       exceptions of each block
``u8 x exceptions``   position of each exception in its block
``u32 x exceptions``  the bits of each exception above the packed ones
the rest              packed bytes: id minus block minimum, low bits only
====================  ======================================================

All numbers are little-endian. A block's width is the one that holds a given
percentile of its ids, so a few large ids don't widen the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicspark.llm.tokens import batches_of, encoder, tokenizer_file
from civicspark.storage import fresh_dir
from civicspark.tables import read_table

BLOCK = 128
_POWERS = 1 << np.arange(33, dtype=np.uint64)


def _holding(width: int) -> np.dtype:
    """The smallest big-endian type for numbers of ``width`` bits."""
    return np.dtype(">u1" if width <= 8 else ">u2" if width <= 16 else ">u4")


def encode_ids(ids: np.ndarray, percentile: float = 0.9) -> bytes:
    """Token ids (unsigned 32-bit) as patched frame-of-reference blocks."""
    n = len(ids)
    blocks = np.concatenate([ids, np.repeat(ids[-1:], -n % BLOCK)]).astype(np.uint32).reshape(-1, BLOCK)
    low = blocks.min(axis=1) if n else np.empty(0, np.uint32)
    above = blocks - low[:, None]
    at = min(BLOCK - 1, int(percentile * BLOCK))
    width = np.searchsorted(_POWERS, np.partition(above, at, axis=1)[:, at], side="right").astype(np.uint8)
    high = above.astype(np.uint64) >> width[:, None]
    rows, positions = np.nonzero(high)
    sizes = width.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    packed = np.empty(int(sizes.sum()), np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        kind = _holding(w)
        bits = np.unpackbits(above[own].astype(kind).view(np.uint8)).reshape(-1, 8 * kind.itemsize)[:, -w:]
        packed[starts[own][:, None] + np.arange(w * BLOCK // 8)] = np.packbits(bits).reshape(len(own), -1)
    parts = (
        np.array([n, len(blocks)], "<u4"), starts.astype("<u4"), low.astype("<u4"), width,
        np.bincount(rows, minlength=len(blocks)).astype(np.uint8), positions.astype(np.uint8),
        high[rows, positions].astype("<u4"), packed,
    )
    return b"".join(p.tobytes() for p in parts)


def decode_ids(data: bytes) -> np.ndarray:
    """The token ids that ``encode_ids`` stored."""
    n, blocks = np.frombuffer(data, "<u4", 2).tolist()
    at = 8

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, count, at)
        at += found.nbytes
        return found

    starts, low, width, exceptions = take("<u4", blocks), take("<u4", blocks), take("u1", blocks), take("u1", blocks)
    positions = take("u1", int(exceptions.sum(dtype=np.int64)))
    high = take("<u4", len(positions))
    packed = np.frombuffer(data, np.uint8, offset=at)
    ids = np.zeros((blocks, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        bits = np.unpackbits(packed[starts[own].astype(np.int64)[:, None] + np.arange(w * BLOCK // 8)])
        kind = _holding(w)
        wide = np.zeros((len(own) * BLOCK, 8 * kind.itemsize), np.uint8)
        wide[:, -w:] = bits.reshape(-1, w)
        ids[own] = np.packbits(wide).view(kind).reshape(-1, BLOCK)
    rows = np.repeat(np.arange(blocks), exceptions)
    ids[rows, positions] |= high << width[rows].astype(np.uint32)
    return (ids + low[:, None]).ravel()[:n].astype("<u4")


def write_tokens(
    spark: SparkSession, docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
    segment_tokens: int = 65_536,
) -> None:
    """Encode every text whole, close it with ``end_id`` and write a store to ``path``.

    Documents are stored in ascending order of id, NULL first, and of text
    where ids repeat. A NULL text is empty. A segment closes once it holds
    ``segment_tokens`` ids.
    """
    end = np.array([end_id], "<u4").tobytes()

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = TaskContext.get().partitionId()
        ids, lengths, data, held, before = [], [], [], 0, 0

        def segment() -> pd.DataFrame:
            packed = encode_ids(np.frombuffer(b"".join(data), "<u4"))
            row = {"shard": shard, "before": before, "n_tokens": held, "doc_ids": ids, "lengths": lengths, "data": packed}
            return pd.DataFrame([row])

        for batch in batches:
            for rows in batches_of(list(zip(batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None), batch["text"]))):
                for (doc, _), tokens in zip(rows, encoder(tokenizer).encode([t or "" for _, t in rows])):
                    ids.append(doc)
                    data.append(tokens + end)
                    lengths.append(len(data[-1]) // 4)
                    held += lengths[-1]
                    if held >= segment_tokens:
                        yield segment()
                        before += held
                        ids, lengths, data, held = [], [], [], 0
        if ids:
            yield segment()

    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = dict(named.dtypes)["doc_id"]
    ordered = named.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = f"shard int, before long, n_tokens long, doc_ids array<{kind}>, lengths array<int>, data binary"
    ordered.mapInPandas(store, schema).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it, ``ids`` are its own
    as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.parquet(path)
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each writing task, so this table is small at any corpus size.
    shards = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shard_start"))
    placed = segments.join(F.broadcast(shards), "shard")

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                data = decode_ids(row.data).tobytes()
                ends = np.cumsum(np.asarray(row.lengths, np.int64))
                starts = ends - row.lengths
                yield pd.DataFrame({
                    "doc_id": pd.Series(list(row.doc_ids), dtype=object),
                    "start": row.shard_start + row.before + starts,
                    "n_tokens": ends - starts,
                    "ids": [data[4 * i : 4 * j] for i, j in zip(starts.tolist(), ends.tolist())],
                })

    kind = dict(segments.dtypes)["doc_ids"].removeprefix("array<").removesuffix(">")
    columns = placed.select("shard_start", "before", "doc_ids", "lengths", "data")
    return columns.mapInPandas(unpack, f"doc_id {kind}, start long, n_tokens long, ids binary")


def run_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to a token store and read back, with a checksum of each document's ids."""
    path = fresh_dir(spark, "token-store")
    write_tokens(spark, read_table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

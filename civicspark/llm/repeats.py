"""Passages that stand in more than one document, by hashes of all their windows.

A passage of 50 words is a window. Each window has an anchor, that of its places
whose next 20 words have the smallest hash, so equal windows have equal anchors.
Neighbouring windows with one anchor form a run. Runs whose anchor words stand in
one document only are dropped. Where runs with the same anchor words differ, the
windows in them are compared one by one; equal runs are compared as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.sources.sinks import written
from civicspark.tables import read_table

#: Words hashed at each place to find the anchors.
_GRAM = 20
#: Windows in a run at most, so that a long has a bit for each.
_RUN = 63
_BASE = 0x9E3779B97F4A7C15


class _WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


_hashes = _WordHashes()


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word; words are runs of characters other than ASCII white space."""
    words = (text or "").encode().split()
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def runs(words: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Runs of windows of ``least`` words: first window, number of windows, hashes of the anchor's words and of all words.

    The last array has the hash of every window. Each window is in one run.
    """
    n = len(words)
    if n < least:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    sums = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(words * _powers(_BASE, n))])
    back = _powers(pow(_BASE, -1, 1 << 64), n + 1)

    def between(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((sums[end] - sums[start]) * back[start]).view(np.int64)

    places = np.arange(n - _GRAM + 1)
    grams = between(places, places + _GRAM)
    within = np.lib.stride_tricks.sliding_window_view(grams, least - _GRAM + 1).argmin(axis=1)
    windows = np.arange(len(within))
    anchors, part = within + windows, within // _RUN
    at = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (part[1:] != part[:-1])]))
    size = np.diff(at, append=len(windows))
    return at, size, grams[anchors[at]], between(at, at + size - 1 + least), between(windows, windows + least)


def _merged(least: int):
    """The words in marked windows of one document's runs, as spans without overlap."""

    @F.pandas_udf("array<struct<start:long,end:long>>")
    def spans(found: pd.Series) -> pd.Series:
        merged = []
        for own in found:
            at, size, marks = (np.array([r[k] for r in own], np.int64) for k in ("at", "size", "marks"))
            offsets = np.arange(_RUN)
            marked = (marks[:, None] >> offsets & 1).astype(bool) & (offsets < size[:, None])
            starts = np.unique((at[:, None] + offsets)[marked])
            gaps = np.flatnonzero(np.diff(starts) > least)
            first, last = starts[np.concatenate([[0], gaps + 1])], starts[np.concatenate([gaps, [-1]])]
            merged.append([{"start": a, "end": b + least} for a, b in zip(first.tolist(), last.tolist())])
        return pd.Series(merged)

    return spans


def repeated_passages(
    spark: SparkSession, docs: DataFrame, least: int = 50, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Documents with passages of at least ``least`` words that another document holds too.

    Returns ``doc_id, spans, n_words``: merged word positions, end exclusive,
    and the number of words in them. Ids are integers; rows without an id
    aren't compared, and rows that share an id count as one document.
    """
    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL AND text IS NOT NULL")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [runs(word_hashes(t), least)[:4] for t in batch["text"]]
            at, size, gram, run = (np.concatenate(x) for x in zip(*found))
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(f[0]) for f in found])
            yield pd.DataFrame({"gram": gram, "run": run, "doc_id": ids, "at": at, "size": size})

    def open_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for t, low, wanted, highs in zip(batch["text"], batch["low"], batch["runs"], batch["highs"]):
                at, size, _, run, windows = runs(word_hashes(t), least)
                high_of = dict(zip(wanted.tolist(), highs.tolist()))
                high = np.array([high_of.get(r, -1) for r in run.tolist()], np.int64)
                kept = np.repeat(np.isin(run, wanted), size)
                offset = np.arange(len(windows)) - np.repeat(at, size)
                columns = {"window": windows, "run": np.repeat(run, size), "mark": np.int64(1) << offset, "high": np.repeat(high, size)}
                yield pd.DataFrame({k: v[kept] for k, v in columns.items()}).assign(low=low)

    every = written(spark, named.mapInPandas(cut, "gram long, run long, doc_id long, at int, size int"), "passage-runs")
    holders = F.min("doc_id").alias("low"), F.max("doc_id").alias("high")
    common = every.groupBy("gram").agg(*holders).where("low < high")
    shared = written(spark, every.join(common, "gram", "left_semi"), "passage-shared-runs")

    # One row for each different run; its windows are read from the text of the first document that holds it.
    kinds = written(spark, shared.groupBy("gram", "run").agg(*holders), "passage-run-kinds")
    differing = kinds.join(kinds.groupBy("gram").count().where("count > 1"), "gram", "left_semi")
    wanted = differing.groupBy("low").agg(F.collect_list(F.struct("run", "high")).alias("found"))
    wanted = wanted.select("low", F.col("found.run").alias("runs"), F.col("found.high").alias("highs"))
    texts = named.join(wanted, F.col("doc_id") == F.col("low")).select("text", "low", "runs", "highs")
    windows = written(spark, texts.mapInPandas(open_runs, "window long, run long, mark long, low long, high long"), "passage-windows")
    met = windows.groupBy("window").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high")
    marks = windows.join(met, "window", "left_semi").select("run", "mark").union(kinds.where("low < high").select("run", F.lit(-1).cast("long")))
    marks = marks.groupBy("run").agg(F.bit_or("mark").alias("marks"))

    found = shared.join(marks, "run").groupBy("doc_id").agg(F.collect_list(F.struct("at", "size", "marks")).alias("found"))
    spans = found.select("doc_id", _merged(least)("found").alias("spans"))
    return spans.withColumn("n_words", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]))


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that share passages of 50 or more words with others, and where."""
    return repeated_passages(spark, read_table(spark, data_dir, "documents"))

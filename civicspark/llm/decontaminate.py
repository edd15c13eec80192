"""Words of documents that also stand in benchmark items.

An item is cut into windows of consecutive words, and a document word is hit
when it lies inside any occurrence of a window. This is a containment join of
word sequences with a prefix filter: pairs of neighbouring words are ordered
by how rarely they occur in the corpus, and a window can only occur where its
rarest pair does. The pair's place in the window gives the place where the
window would start; if it fits into the document, the words are compared.

Windows are handled in blocks of bounded number, one pass over the documents
for each, so a benchmark of any size fits into memory.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.sources.sinks import written
from civicspark.tables import read_table

#: A-Z to lower case; other ASCII than letters and digits separates words.
_TO_WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())

_FOUND = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case, as UTF-8."""
    return (text or "").encode().translate(_TO_WORDS).split()


def _pairs(words: list[bytes]) -> list[tuple[bytes, ...]]:
    """Neighbouring words; a single word stands alone."""
    return list(zip(words, words[1:])) if len(words) > 1 else [tuple(words)]


def item_windows(items: DataFrame, size: int, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The distinct windows of all items, ``window`` and the ``items`` that hold it.

    An item with fewer words is one window, an item without words has none.
    """

    @F.pandas_udf("array<binary>")
    def cut(texts: pd.Series) -> pd.Series:
        def windows(words: list[bytes]) -> list[bytes]:
            return [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []

        return texts.map(lambda t: windows(words_of(t)), na_action=None)

    cut_items = items.select(F.col(item_id).cast("string").alias("item"), F.explode(cut(F.col(text))).alias("window"))
    return cut_items.groupBy("window").agg(F.collect_set("item").alias("items"))


def _pair_counts(docs: DataFrame, windows: list[bytes], text: str) -> Counter:
    """How often each pair of neighbouring words in the windows occurs in all documents."""
    known = {p for w in windows for p in _pairs(w.split())}
    singles = {p[0] for p in known if len(p) == 1}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for t in batch[text]:
                words = words_of(t)
                seen.update(filter(known.__contains__, zip(words, words[1:])))
                if singles:
                    seen.update((w,) for w in words if w in singles)
        yield pd.DataFrame({"pair": [b" ".join(p) for p in seen], "n": list(seen.values())})

    counts = docs.select(text).mapInPandas(count, "pair binary, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return Counter({tuple(bytes(r.pair).split()): r.n for r in counts.collect()})  # only pairs of this block of windows


def find_benchmark_words(
    spark: SparkSession,
    docs: DataFrame,
    items: DataFrame,
    size: int = 10,
    text: str = "text",
    block: int = 100_000,
) -> DataFrame:
    """``docs`` with the struct column ``benchmark``: ``n_words``, hit ``spans`` and ``items``.

    Spans are word positions, end exclusive, merged and in order. Items are
    the ids, as text, of items with an occurring window; items without an id
    hit words but aren't listed. A NULL text has no words. At most about
    ``block`` windows are in memory at a time. An existing column ``benchmark`` is
    replaced.
    """
    windows = written(spark, item_windows(items, size), "benchmark-windows")
    blocks = max(1, -(-windows.count() // block))
    empty = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast("array<struct<start:long,end:long>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    found = docs.withColumn("benchmark", empty)
    for i in range(blocks):
        own = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == i).collect()  # at most about ``block`` rows
        if i:
            found = written(spark, found, "benchmark-pass")
        counts = _pair_counts(docs, [bytes(r.window) for r in own], text)
        found = found.withColumn("benchmark", _search(own, counts)(F.col(text), F.col("benchmark.spans"), F.col("benchmark.items")))
    return found


def _search(windows: list, counts: Counter):
    """A function of texts and earlier findings that adds where the windows occur."""
    by_pair = defaultdict(list)
    for r in windows:
        words = bytes(r.window).split()
        pairs = _pairs(words)
        at = min(range(len(pairs)), key=lambda i: (counts[pairs[i]], pairs[i]))
        by_pair[pairs[at]].append((at, len(words), bytes(r.window), list(r["items"])))
    by_pair = dict(by_pair)
    singles = any(len(p) == 1 for p in by_pair)

    @F.pandas_udf(_FOUND)
    def search(texts: pd.Series, spans: pd.Series, items: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(*row) for row in zip(texts, spans, items)], columns=["n_words", "spans", "items"])

    def one(text: str | None, spans: list, items: list) -> tuple[int, list, list]:
        words = words_of(text)
        hits = [(s["start"], s["end"]) for s in spans]
        named = set(items)
        places = [(i, p) for i, p in enumerate(zip(words, words[1:])) if p in by_pair]
        if singles:
            places += [(i, (w,)) for i, w in enumerate(words) if (w,) in by_pair]
        for i, pair in places:
            for at, n, window, own in by_pair[pair]:
                start = i - at
                if start >= 0 and start + n <= len(words) and b" ".join(words[start : start + n]) == window:
                    hits.append((start, start + n))
                    named.update(own)
        merged: list[list[int]] = []
        for start, end in sorted(hits):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        return len(words), [{"start": a, "end": b} for a, b in merged], sorted(named)

    return search


def run_benchmark_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the words that stand in windows of 10 benchmark words, and the items they come from."""
    docs, items = read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark")
    found = find_benchmark_words(spark, docs, items)
    n_hit = F.aggregate("benchmark.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "benchmark.n_words",
        n_hit.alias("n_hit"),
        F.size("benchmark.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )

"""Packing tokenized documents into training sequences of a fixed length.

Documents are cut into pieces of at most the sequence length, and pieces are
packed by bin completion. What matters for packing is only how many pieces
have each length, so the search runs on that table, which never has more rows
than a sequence has tokens. Its answer is a list of fillings, each with the
number of sequences filled so, and Spark places every piece by its length and
its rank among the pieces of that length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicspark.llm.tokens import batches_of, encoder, tokenizer_file
from civicspark.sources.sinks import written
from civicspark.tables import read_table

#: A filling: the number of sequences filled so, and the lengths in one of them.
Filling = tuple[int, list[int]]


def _times(counts: np.ndarray, lengths: list[int]) -> int:
    """How many sequences the remaining pieces can fill with these lengths."""
    return min(int(counts[x]) // lengths.count(x) for x in set(lengths))


def _best_fit(counts: np.ndarray, capacity: int) -> list[Filling]:
    """Best fit: the largest piece, then always the largest one that still fits."""
    counts, found = counts.copy(), []
    while counts.any():
        lengths, room = [], capacity
        while True:
            fits = np.flatnonzero(counts[: room + 1])
            if not len(fits):
                break
            lengths.append(int(fits[-1]))
            room -= lengths[-1]
            counts[lengths[-1]] -= 1
        for x in lengths:
            counts[x] += 1
        times = _times(counts, lengths)
        for x in lengths:
            counts[x] -= times
        found.append((times, lengths))
    return found


class Steps:
    """Counts the steps of a search and ends it after ``most``; never if that is None."""

    def __init__(self, most: int | None):
        self.left = float("inf") if most is None else most

    def go_on(self) -> bool:
        self.left -= 1
        return self.left >= 0


def _sums(counts: np.ndarray, capacity: int) -> list[int]:
    """For each length, a number whose bit ``n`` tells whether pieces up to that length can add up to ``n`` tokens."""
    every, sums, reached = (1 << capacity + 1) - 1, [], 1
    for length, n in enumerate(counts.tolist()):
        shift = length
        while n and length and shift <= capacity:
            reached |= reached << shift & every
            shift *= 2
        sums.append(reached)
    return sums


def _completions(counts: np.ndarray, capacity: int, sums: list[int], steps: Steps) -> Iterator[list[int]]:
    """Every undominated filling around the largest remaining piece, least waste first.

    A filling is dominated if a piece that is left fits into its waste, or fits in place of a smaller piece.
    """
    largest = int(np.flatnonzero(counts)[-1])
    room = capacity - largest
    left = counts[: room + 1].copy()
    if largest <= room:
        left[largest] -= 1

    def fillings(rest: int, longest: int) -> Iterator[list[int]]:
        """All ways to fill exactly ``rest`` tokens with pieces up to ``longest``, the longest first."""
        if not rest:
            yield []
            return
        for x in np.flatnonzero(left[: min(rest, longest) + 1])[::-1].tolist():
            if sums[x] >> rest & 1 == 0:
                return  # shorter pieces reach no more sums
            for n in range(min(int(left[x]), rest // x), 0, -1):
                if not steps.go_on():
                    return
                left[x] -= n
                for others in fillings(rest - n * x, x - 1):
                    yield [x] * n + others
                left[x] += n

    for waste in range(room + 1):
        if sums[room] >> room - waste & 1:
            for chosen in fillings(room - waste, room):
                if not (waste and (left[: waste + 1].any() or any(left[x + 1 : x + waste + 1].any() for x in set(chosen)))):
                    yield [largest, *chosen]


def complete_bins(counts: np.ndarray, capacity: int, max_steps: int | None = 200_000) -> list[Filling]:
    """Fillings that use ``counts[n]`` pieces of each length ``n`` in as few sequences as found.

    Starts from the best-fit solution and looks for a better one by branch and
    bound. Each node completes the largest remaining piece in one of the undominated ways, in as many
    sequences as possible first, and a branch ends once its wasted tokens
    rule out fewer sequences than the best solution has. The search stops when the solution
    meets the lower bound, or after ``max_steps``. Without that limit the solution is the best there is.
    """
    counts = np.asarray(counts, np.int64).copy()
    total = int(counts @ np.arange(len(counts)))
    bound = max(-(-total // capacity), int(counts[capacity // 2 + 1 :].sum()))
    best = _best_fit(counts, capacity)
    bins = sum(t for t, _ in best)
    if bins == bound:
        return best
    steps, sums, seen = Steps(max_steps), _sums(counts, capacity), set()

    def options() -> Iterator[Filling]:
        for lengths in _completions(counts, capacity, sums, steps):
            for times in range(_times(counts, lengths), 0, -1):
                yield times, lengths

    path: list[Filling] = []
    wasted, branches = 0, [options()]
    while branches and bins > bound and steps.go_on():
        times, lengths = next(branches[-1], (0, []))
        if not times:
            branches.pop()
            if path:
                times, lengths = path.pop()
                wasted -= times * (capacity - sum(lengths))
                for x in lengths:
                    counts[x] += times
            continue
        waste = times * (capacity - sum(lengths))
        if total + wasted + waste > (bins - 1) * capacity:
            continue
        for x in lengths:
            counts[x] -= times
        path.append((times, lengths))
        wasted += waste
        state = (wasted, hashlib.sha256(counts).digest())
        if not counts.any():
            best, bins = list(path), sum(t for t, _ in path)
        branches.append(iter(()) if state in seen or not counts.any() else options())
        seen.add(state)
    return best


def token_pieces(
    spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int, capacity: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The token ids of all documents, cut into pieces of at most ``capacity`` tokens.

    Each text is encoded whole and closed by ``end_id``. A NULL text is empty.
    Returns ``doc_id, piece, start, length, ids`` (``ids``: little-endian
    unsigned 32-bit integers), and for ``pack`` the writing task ``part`` and
    the piece's ``rank`` among those of its length in that task.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for rows in batches_of(list(zip(batch["doc_id"], batch["text"]))):
                out = []
                for (doc, _), ids in zip(rows, encoder(tokenizer).encode([t or "" for _, t in rows])):
                    ids += end
                    for piece, i in enumerate(range(0, len(ids), 4 * capacity)):
                        data = ids[i : i + 4 * capacity]
                        n = len(data) // 4
                        out.append((doc, piece, i // 4, n, data, part, seen[n]))
                        seen[n] += 1
                yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids", "part", "rank"])

    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = dict(named.dtypes)["doc_id"]
    schema = f"doc_id {kind}, piece int, start long, length long, ids binary, part int, rank long"
    return written(spark, named.mapInPandas(cut, schema), "token-pieces")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Place every piece: adds ``sequence_id`` and ``offset``, drops ``part`` and ``rank``.

    ``pieces`` has the columns ``part``, ``length`` and ``rank`` of
    ``token_pieces``; any others are kept. Sequences have no gaps, and pieces
    of equal length are interchangeable.
    """
    tally = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = tally.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # one row for each length at most
        counts[length] = n
    keys, places = _intervals(complete_bins(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        i = np.searchsorted(keys, (length.to_numpy() << 48) + rank.to_numpy(), side="right") - 1
        sequence, offset, each = places[i].T
        into = rank.to_numpy() - (keys[i] & ((1 << 48) - 1))
        return pd.DataFrame({"sequence_id": sequence + into // each, "offset": offset + into % each * length.to_numpy()})

    ranked = pieces.join(firsts, ["part", "length"]).withColumn("place", place("length", F.col("first") + F.col("rank")))
    kept = [c for c in pieces.columns if c not in ("part", "rank")]
    return ranked.select(*kept, "place.sequence_id", "place.offset")


def _intervals(fillings: list[Filling]) -> tuple[np.ndarray, np.ndarray]:
    """Where the pieces of each length go, by rank.

    Keys are ``length << 48 | first rank``; places hold the first sequence,
    the offset of the first piece there and the number of such pieces in one.
    """
    rows, used, sequence = [], {}, 0
    for times, lengths in fillings:
        offset = 0
        for x in sorted(set(lengths), reverse=True):
            each = lengths.count(x)
            rows.append(((x << 48) + used.get(x, 0), sequence, offset, each))
            used[x] = used.get(x, 0) + times * each
            offset += x * each
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return table[:, 0].copy(), table[:, 1:].copy()


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """One row per piece with its ids, their checksum and its place."""
    pieces = token_pieces(spark, docs, tokenizer, end_id, capacity)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")), capacity)


def sequences(placed: DataFrame) -> DataFrame:
    """The training sequences that the pieces of ``pack_documents`` form, one row each.

    Returns ``sequence_id, length, ids`` and ``pieces``, which tells in order where each piece comes from.
    """
    piece = F.struct("offset", "doc_id", "piece", "start", "length", "ids_crc32")
    return placed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens of a lower-casing word tokenizer."""
    return pack_documents(spark, read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json")).drop("ids")

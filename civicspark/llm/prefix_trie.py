"""The tree of conversation beginnings, with what sharing each of them saves.

Conversations that begin with the same turns share a node for each of those
turns, as a server shares the cached state of a common prompt. A turn's id is
the first 16 bytes of the SHA-256 of its role and text, so the ids of a
conversation in a row are its key, and conversations that share turns share
the beginning of their keys.

Keys are dealt to tasks by range, and each task builds adaptive radix trees
over runs of neighbouring keys. A popular beginning is thus spread over many
runs. Only the nodes on the first and last key of a run can go on in another
one; these few are added up afterwards, less what neighbouring runs both counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.sources.sinks import written

#: Bytes of a turn id.
WIDTH = 16

_COLUMNS = {
    "node": "binary", "parent": "binary", "depth": "long", "conv_id": "long", "parent_conv_id": "long", "n_convs": "long",
    "n_children": "long", "n_leaves": "long", "saved_tokens": "long", "ends_sha256": "string",
    "task": "int", "first": "binary", "last": "binary", "sizes": "array<int>",
}


class Branch:
    """A node of an adaptive radix tree: bytes that all keys below it share, then one child per next byte.

    Up to 16 children are found by searching their bytes. Up to 48 have a
    table from byte to child, and more have one place for every byte.
    """

    __slots__ = ("path", "item", "edges", "kids", "n", "low", "leaves", "saved", "tops", "sample", "above")

    def __init__(self, path: bytes, item: tuple | None = None):
        self.path, self.item, self.edges, self.kids = path, item, bytearray(), []

    def child(self, byte: int) -> Branch | None:
        if self.edges is None:
            return self.kids[byte]
        at = self.edges.find(byte) if len(self.edges) <= 16 else self.edges[byte] - 1
        return self.kids[at] if at >= 0 else None

    def add(self, byte: int, kid: Branch) -> None:
        if self.edges is None:
            self.kids[byte] = kid
            return
        self.kids.append(kid)
        if len(self.kids) <= 16:
            self.edges.append(byte)
        elif len(self.kids) == 17:
            table = bytearray(256)
            for slot, known in enumerate([*self.edges, byte], 1):
                table[known] = slot
            self.edges = table
        elif len(self.kids) <= 48:
            self.edges[byte] = len(self.kids)
        else:
            places = [self.kids[slot - 1] if slot else None for slot in self.edges]
            places[byte] = kid
            self.edges, self.kids = None, places

    def split(self, at: int) -> None:
        """End the shared bytes at ``at``; what followed moves into a child."""
        lower = Branch(self.path[at + 1 :], self.item)
        lower.edges, lower.kids = self.edges, self.kids
        edge, self.path = self.path[at], self.path[:at]
        self.item, self.edges, self.kids = None, bytearray(), []
        self.add(edge, lower)


def insert(root: Branch, key: bytes, item: tuple) -> None:
    node, at = root, 0
    while True:
        if not key.startswith(node.path, at):
            rest = key[at : at + len(node.path)]
            node.split(next((i for i, (a, b) in enumerate(zip(node.path, rest)) if a != b), len(rest)))
        at += len(node.path)
        if at == len(key):
            node.item = item
            return
        kid = node.child(key[at])
        if kid is None:
            node.add(key[at], Branch(key[at + 1 :], item))
            return
        node, at = kid, at + 1


def shared_turns(a: bytes, b: bytes) -> int:
    """With how many equal turns two keys begin."""
    most = min(len(a), len(b)) // WIDTH
    return next((i for i in range(most) if a[i * WIDTH : (i + 1) * WIDTH] != b[i * WIDTH : (i + 1) * WIDTH]), most)


def _names(key: bytes) -> list[bytes]:
    """A digest of every beginning of a key, from no turn to all of them."""
    digest = hashlib.sha256()
    names = [digest.digest()]
    for i in range(0, len(key), WIDTH):
        digest.update(key[i : i + WIDTH])
        names.append(digest.digest())
    return names


def _turn_nodes(root: Branch, first: bytes, last: bytes) -> Iterator[tuple]:
    """The nodes of a tree that end with a whole turn, in the order of ``_COLUMNS`` up to ``ends_sha256``.

    Items are ``(key, sizes, copies, smallest id, digest of the ids)``. Nodes
    on the path to the first or last key have a name, and their children
    name them as the parent.
    """
    order = [(root, -1, len(root.path), None)]
    for node, _, end, _ in order:
        order.extend((kid, end, end + 1 + len(kid.path), node) for kid in node.kids if kid)
    for node, start, end, _ in reversed(order):
        kids = [kid for kid in node.kids if kid]
        own = [node.item] if node.item else []
        node.sample = node.item or kids[0].sample
        node.n = sum(i[2] for i in own) + sum(k.n for k in kids)
        node.low = min([i[3] for i in own] + [k.low for k in kids])
        node.leaves = sum(k.leaves for k in kids) or 1
        depths = range(start // WIDTH + 1, end // WIDTH + 1)
        node.tops = 1 if depths else sum(k.tops for k in kids)
        node.saved = sum(k.saved for k in kids) + (node.n - 1) * sum(node.sample[1][d - 1] for d in depths if d)
    names = [(key, _names(key)) for key in (first, last)]

    def name(key: bytes, depth: int) -> bytes | None:
        return next((known[depth] for edge, known in names if depth < len(known) and edge.startswith(key[: depth * WIDTH])), None)

    for node, start, end, upper in order:
        key, sizes = node.sample[:2]
        node.above = upper.above if upper else None
        saved = node.saved
        for depth in range(start // WIDTH + 1, end // WIDTH + 1):
            closes = depth == end // WIDTH
            children = sum(k.tops for k in node.kids if k) if closes else 1
            ends = node.item[4] if node.item and closes else None
            parent = name(key, depth - 1) if depth else None
            yield name(key, depth), parent, depth, node.low, None if parent else node.above, node.n, children, node.leaves, saved, ends
            saved -= (node.n - 1) * int(sizes[depth - 1]) if depth else 0
            node.above = node.low


def _counted_twice(last: bytes, first: bytes, sizes: Iterable[int]) -> Iterator[tuple]:
    """What to add to the shared nodes of a run that ends with ``last`` and the next one, which begins with ``first``."""
    shared = shared_turns(last, first)
    names = _names(first[: shared * WIDTH])
    was_leaf = len(last) == shared * WIDTH
    saved = 0
    for depth in range(shared, -1, -1):
        saved += int(sizes[depth - 1]) if depth else 0
        yield names[depth], None, depth, None, None, 0, -(depth < shared), -was_leaf, saved, None


def _trees(run_keys: int):
    """Radix trees over runs of ``run_keys`` different keys, from rows in the order of their keys."""

    def items(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        key = None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.key != key:
                    if key is not None:
                        yield key, sizes, n, low, ids.hexdigest()
                    key, sizes, n, low, ids = row.key, row.sizes, 0, row.low, hashlib.sha256()
                ids.update((("," if n else "") + row.ids).encode())
                n += row.n
        if key is not None:
            yield key, sizes, n, low, ids.hexdigest()

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        none, begin, last, count, root = (None,) * 4, None, None, 0, None
        for item in items(batches):
            if count == run_keys:
                yield from (r + none for r in _turn_nodes(root, first, last))
                yield from (r + none for r in _counted_twice(last, item[0], item[1]))
                count = 0
            if not count:
                root, first = Branch(b""), item[0]
                begin = begin or item
            insert(root, item[0], item)
            last, count = item[0], count + 1
        if count:
            yield from (r + none for r in _turn_nodes(root, first, last))
            yield (None,) * 10 + (TaskContext.get().partitionId(), begin[0], last, begin[1])

    return lambda batches: _frames(rows(batches))


def _between_tasks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Corrections for neighbouring tasks, from one row per task in their order."""

    def rows() -> Iterator[tuple]:
        last = None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if last is not None:
                    yield from (r + (None,) * 4 for r in _counted_twice(last, row.first, row.sizes))
                last = row.last

    return _frames(rows())


def _frames(rows: Iterator[tuple], size: int = 10_000) -> Iterator[pd.DataFrame]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pd.DataFrame(held, columns=list(_COLUMNS), dtype=object)
            held = []
    if held:
        yield pd.DataFrame(held, columns=list(_COLUMNS), dtype=object)


def turn_keys(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row ``conv_id, key, sizes`` per conversation: its turn ids in a row and the UTF-8 bytes of each text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * WIDTH)
    turn = F.struct("turn", role.alias("role"), digest.alias("id"), F.octet_length(text).alias("size"))
    rows = messages.where("conv_id IS NOT NULL").select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id"), allowMissingColumns=True)
    turns = F.sort_array(F.collect_list("turn"))  # leaves out the NULL of a conversation without messages
    return rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(turns.alias("turns")).select(
        "conv_id",
        F.unhex(F.array_join(F.transform("turns", lambda t: t["id"]), "")).alias("key"),
        F.transform("turns", lambda t: t["size"]).alias("sizes"),
    )


def prefix_trie(
    spark: SparkSession, messages: DataFrame, conversations: DataFrame | None = None, run_keys: int = 50_000
) -> DataFrame:
    """One row per different beginning of conversations, from the empty one (depth 0) on.

    ``messages`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``;
    other columns are ignored. Turns stand in the order of ``turn``, NULL first, then of role
    and a digest of the text; repeated messages stay. A NULL role or text is empty,
    and messages without a ``conv_id`` are left out. ``conversations`` may
    name more ids, whose conversations have no turns. No conversation gives no row.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin this way, and
    ``parent_conv_id`` that of the beginning one turn shorter. ``n_leaves`` counts the longest
    beginnings below, the node itself if none is longer. ``saved_tokens`` adds up, over the
    node and all below, the bytes of the last text for each conversation but one.
    ``ends_sha256`` digests the ids of the conversations that end here, ascending and joined by commas.

    ``run_keys`` bounds the different conversations in one tree and changes no result.
    """
    keys = turn_keys(messages, conversations)
    copies = keys.groupBy("key", F.shiftright("conv_id", 12).alias("block")).agg(
        F.first("sizes").alias("sizes"),
        F.count("*").alias("n"),
        F.min("conv_id").alias("low"),
        F.concat_ws(",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")).alias("ids"),
    )
    copies = written(spark, copies, "conversation-keys")
    ordered = copies.repartitionByRange("key").sortWithinPartitions("key", "block")
    schema = ", ".join(f"{name} {kind}" for name, kind in _COLUMNS.items())
    nodes = written(spark, ordered.mapInPandas(_trees(run_keys), schema), "trie-nodes")

    ends = nodes.where("task IS NOT NULL").coalesce(1).sortWithinPartitions("task")
    shared = nodes.where("node IS NOT NULL").union(ends.mapInPandas(_between_tasks, schema)).groupBy("node", "depth").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("parent_conv_id").alias("parent_conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("ends_sha256").alias("ends_sha256"),
    )
    shared = written(spark, shared, "shared-nodes")
    inner = nodes.where("node IS NULL AND depth IS NOT NULL").select(shared.columns)
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    below = inner.where("parent IS NOT NULL").union(shared).join(parents, "parent", "left")
    found = inner.where("parent IS NULL").withColumn("_above", F.col("parent_conv_id")).unionByName(below)
    return found.select(
        "conv_id", "depth", F.col("_above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )

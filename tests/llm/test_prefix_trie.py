"""The prefix trie of conversations against a plain dictionary of beginnings."""

from __future__ import annotations

import hashlib
import random

import pytest

from civicspark.llm.prefix_trie import Branch, insert, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, n_convs string"


def plain_trie(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        leaves = sum(not any(o[:-1] == leaf for o in below if o) for leaf in below)
        saved = sum((len(members[o]) - 1) * len(o[-1][1].encode()) for o in below if o)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        children = sum(bool(o) and o[:-1] == node for o in below)
        rows.add((min(convs), len(node), parent, len(convs), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple]]:
    """Made-up conversations: most begin alike, some are copies, beginnings of others, very long or without turns."""
    rng = random.Random(3)
    words = ["", "hi", "äß 漢", "go on\n"]
    found = {i: [("user", "hello")] * (i % 3 > 0) + [(rng.choice("ua"), rng.choice(words)) for _ in range(rng.randint(0, 4))] for i in range(150)}
    found |= {i: [("user", "same"), ("assistant", "same")] for i in range(5000, 5040)}
    found |= {9000 + i: [("user", str(n % 7)) for n in range(60 + i)] for i in range(4)}
    return found | {-3: [], 9999: [("", "")]}


@pytest.fixture(scope="module")
def expected(conversations) -> set[tuple]:
    return plain_trie(conversations)


@pytest.mark.parametrize("run_keys", [1, 7, 50_000])
def test_equals_plain_trie(spark, conversations, expected, run_keys):
    rows = [(c, n or None, role, text, "clash") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    messages = spark.createDataFrame(rows + [(None, 1, "user", "no conversation", None)], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in prefix_trie(spark, messages, ids, run_keys).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected


def test_missing_values_and_no_rows(spark):
    messages = spark.createDataFrame([(1, None, None, None, None), (2, 5, "", "", None)], SCHEMA)
    assert sorted((r.depth, r.n_convs) for r in prefix_trie(spark, messages).collect()) == [(0, 2), (1, 2)]
    assert prefix_trie(spark, messages.where("false")).collect() == []


def test_branches_of_every_size():
    root, keys = Branch(b""), [bytes([b, c]) for b in range(256) for c in range(b % 60)]
    for key in keys:
        insert(root, key, (key,))
    for key in keys:
        node, at = root, 0
        while at + len(node.path) < len(key):
            at += len(node.path)
            node, at = node.child(key[at]), at + 1
        assert node.item == (key,)
    assert root.child(0) is None

"""Conversation repair against a search of all edits."""

from __future__ import annotations

import heapq
import itertools
import re

import pytest

from civicspark.llm.repair import apply_edits, cheapest_edits, digest_repaired, repair_conversations

PATTERN = re.compile(r"(s?(ua)+)?")


def plain_repair(kinds: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, from the cheapest edit lists on, whatever they lead to."""
    heap = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(kinds) and PATTERN.fullmatch(roles):
            return cost, edits
        if len(edits) < len(kinds) + 3:
            for role in "ua":
                heapq.heappush(heap, (cost + 5, edits + "I", at, roles + role))
        if at < len(kinds):
            kind = kinds[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, roles))
            if kind != "x":
                late = 5 if kind in "SUA!" else 0
                heapq.heappush(heap, (cost + late, edits + "K", at + 1, roles + kind.lower()))
                for role in "ua":
                    heapq.heappush(heap, (cost + late + 1, edits + "R", at + 1, roles + role))


@pytest.mark.parametrize("length", range(5))
def test_edits_are_cheapest(length):
    every = itertools.product("suaU?x" if length == 4 else "sua?SUA!x", repeat=length)
    for kinds in map("".join, itertools.islice(every, 0, None, 1 if length < 3 else 7)):
        edits = cheapest_edits(kinds)
        late = sum(k in "SUA!" and e != "D" for k, e in zip(kinds, edits.replace("I", "")))
        cost = edits.count("R") + 2 * edits.count("D") + 5 * (edits.count("I") + late)
        assert (cost, edits) == plain_repair(kinds), kinds


def test_long_conversation_needs_no_repair():
    assert cheapest_edits("s" + "ua" * 20_000) == "K" * 40_001


def test_repair_of_made_up_conversations(spark):
    rows = [
        (1, 4, "user", "Is it late?", 0), (1, None, "system", "Be kind.", 0), (1, 6, "assistant", "It is", 0), (1, 7, "assistant", "Yes.", 0),
        (2, 1, "user", " \n", 0), (2, 2, None, "Hello.", 0), (2, 2, None, "Hello.", 0), (2, 9, "tool", None, 0),
        (3, 1, "user", "Anyone?", 0), (None, 1, "user", "No conversation.", 0),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit int").repartition(3)
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,), (4,)], "conv_id long")
    found = {r.conv_id: r for r in repair_conversations(messages, ids).collect()}
    assert sorted(found) == [1, 2, 3, 4]
    assert found[1][1:8] == (1, 0, 0, 1, 1, 2, "KKDK")
    assert [tuple(t) for t in found[1].turns] == [("system", "Be kind."), ("user", "Is it late?"), ("assistant", "Yes.")]
    assert found[2][1:8] == (6, 2, 1, 0, 3, 8, "DDDD")
    assert found[3][1:8] == (0, 0, 0, 0, 0, 2, "D")
    assert found[4][1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert repair_conversations(messages.where("false")).collect() == []
    empty = digest_repaired(repair_conversations(messages, ids)).where("conv_id = 4").first().repaired_sha256
    assert empty == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_edits_are_applied():
    turns = [("tool", "a"), ("user", "b"), ("assistant", "c"), ("user", "d")]
    assert apply_edits(turns, "RDKKI") == [("user", "a"), ("assistant", "c"), ("user", "d"), ("assistant", "")]

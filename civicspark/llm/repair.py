"""Faults in the structure of conversations, and their cheapest repair.

A well-formed conversation is an optional system turn, then user and assistant
turns in alternation, ending with the assistant. Blank and repeated turns must go,
and turns cut off in mid-sentence cost as much to keep as a missing turn costs to fill in.

The cheapest edits are found by divide and conquer (Hirschberg, 1975). Costs
from the start and costs to the end, for each of the four states a conversation
can be in, meet in the middle. The best crossing splits the conversation in
two, so the search holds eight numbers instead of a table of all turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5

#: States of a conversation after a turn, and the state that a turn of each role leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 60

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SPACE = " \t\n\v\f\r"


class End(NamedTuple):
    """What remains to be paid and done from a state on."""

    cost: int
    edits: str = ""


#: A conversation may end before its first turn or after an assistant's; else turns are added.
CLOSED = [End(0), End(2 * INSERT, "II"), End(INSERT, "I"), End(0)]


def kind_of(role: str, fault: str | None) -> str:
    """A turn as one character: its role's initial, upper case if cut off, ``x`` if it must go, ``?`` for other roles."""
    if fault in (BLANK, DUPLICATE):
        return "x"
    initial = role[:1] if role[:1] in ("s", "u", "a") else "?"
    return {"s": "S", "u": "U", "a": "A", "?": "!"}[initial] if fault == TRUNCATED else initial


def _moves(kind: str) -> list[dict[int, tuple[int, str]]]:
    """For each state, the states that a turn can lead to with the cheapest edits, ties by their letters."""
    table = []
    for begin in range(4):
        best: dict[int, tuple[int, str]] = {}
        state, cost, edits = begin, 0, ""
        for _ in range(3):  # a third turn filled in would repeat an earlier state
            offers = [(state, DELETE, "D")]
            if kind != "x":
                extra = CUT_OFF if kind in "SUA!" else 0
                offers += [(to, extra + KEEP, "K") for initial, to in NEXT[state].items() if initial == kind.lower()]
                offers += [(to, extra + REROLE, "R") for to in NEXT[state].values() if to in ROLE_OF]
            for to, price, edit in offers:
                best[to] = min(best.get(to, (NEVER, "")), (cost + price, edits + edit))
            state, cost, edits = next(to for to in NEXT[state].values() if to in ROLE_OF), cost + INSERT, edits + "I"
        table.append(best)
    return table


MOVES = {kind: _moves(kind) for kind in "sua?SUA!x"}


def _from_start(kinds: str, state: int) -> tuple[list[int], list[int]]:
    """Cheapest cost of each state after ``kinds``, and the rank of its edits among the four by their letters.

    Edits up to the same turn never begin one another, so later edits can't change their order.
    """
    costs, ranks = [NEVER] * 4, [0] * 4
    costs[state] = 0
    for kind in kinds:
        best = [(NEVER, 0, "")] * 4
        for begin, moves in enumerate(MOVES[kind]):
            if costs[begin] < NEVER:
                for to, (price, edits) in moves.items():
                    best[to] = min(best[to], (costs[begin] + price, ranks[begin], edits))
        costs = [b[0] for b in best]
        order = sorted(range(4), key=lambda to: best[to][1:])
        ranks = [order.index(to) for to in range(4)]
    return costs, ranks


def _to_end(kinds: str, end: list[End]) -> list[int]:
    """Cheapest cost from each state over ``kinds`` to the end."""
    costs = [e.cost for e in end]
    for kind in reversed(kinds):
        costs = [min(price + costs[to] for to, (price, _) in moves.items()) for moves in MOVES[kind]]
    return costs


def cheapest_edits(kinds: str, state: int = START, end: list[End] = CLOSED) -> str:
    """Letters of the cheapest edits (Keep, Rerole, Delete, Insert), the first in ASCII order among equals."""
    if not kinds:
        return end[state].edits
    if len(kinds) == 1:
        return min((price + end[to].cost, edits + end[to].edits) for to, (price, edits) in MOVES[kinds][state].items())[1]
    half = len(kinds) // 2
    costs, ranks = _from_start(kinds[:half], state)
    rest = _to_end(kinds[half:], end)
    crossing = min(range(4), key=lambda s: (costs[s] + rest[s], ranks[s]))
    there = [End(0 if s == crossing else NEVER) for s in range(4)]
    return cheapest_edits(kinds[:half], state, there) + cheapest_edits(kinds[half:], crossing, end)


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns (role and text) after the edits."""
    state, left, out = START, iter(turns), []
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit == "K":
            state = NEXT[state][role[0]]
        else:
            state = next(to for to in NEXT[state].values() if to in ROLE_OF)
            role = ROLE_OF[state]
        out.append((role, text))
    return out


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each turn, if any."""
    seen, found = set(), []
    for turn in turns:
        said = turn[1].rstrip(SPACE)
        found.append(BLANK if not said else DUPLICATE if turn in seen else TRUNCATED if said[-1] not in ".!?" else None)
        seen.add(turn)
    return found


def _repair(conv_id: int, numbers: list[int], turns: list[tuple[str, str]]) -> tuple:
    found = faults(turns)
    kinds = "".join(kind_of(role, fault) for (role, _), fault in zip(turns, found))
    edits = cheapest_edits(kinds)
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    cut_off = sum(k in "SUA!" and e != "D" for k, e in zip(kinds, edits.replace("I", "")))
    return (
        conv_id,
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        *(found.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)),
        sum(pair not in ("su", "ua", "au") for pair in pairs),
        REROLE * edits.count("R") + DELETE * edits.count("D") + INSERT * edits.count("I") + CUT_OFF * cut_off,
        edits,
        [{"role": role, "text": text} for role, text in apply_edits(turns, edits)],
    )


_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "turns array<struct<role:string,text:string>>"
)


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repair conversations whose rows follow one another."""
    columns = [field.split()[0] for field in _SCHEMA.split(", ")]
    conv_id, numbers, turns = None, [], []
    for batch in batches:
        out = []
        missing = batch["turn"].isna()
        for conv, turn, no_turn, role, text in zip(batch["conv_id"], batch["turn"], missing, batch["role"], batch["text"]):
            if conv != conv_id:
                if conv_id is not None:
                    out.append(_repair(conv_id, numbers, turns))
                conv_id, numbers, turns = conv, [], []
            if not no_turn:
                numbers.append(int(turn))
            turns.append((role, text))
        if out:
            yield pd.DataFrame(out, columns=columns)
    if conv_id is not None:
        yield pd.DataFrame([_repair(conv_id, numbers, turns)], columns=columns)


def repair_conversations(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired ``turns`` (role and text).

    ``messages`` has integers ``conv_id`` and ``turn``, and ``role`` and ``text``; other columns are
    ignored. Rows stand in the order of ``turn``, NULL first, then of role and text. A NULL role
    or text is empty, so the turn counts as one of another role, or as blank. Messages
    without a ``conv_id`` are left out. ``conversations`` may name more ids:
    those without messages have no faults and no turns.

    ``gaps`` counts the numbers missing between the first and last ``turn``. ``blank``, ``duplicate`` (role and
    text stood earlier) and ``truncated`` (no ``.``, ``!`` or ``?`` at the end) count each turn by its first
    fault, and ``illegal`` the neighbours whose roles may not follow one another. ``audit`` has one letter
    per edit: Keep, Rerole (to user or assistant), Delete, Insert (an empty turn). One task holds a conversation at a time.
    """
    rows = messages.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    repaired = ordered.mapInPandas(_conversations, _SCHEMA)
    if conversations is None:
        return repaired
    ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    counts = [c for c in repaired.columns if c not in ("conv_id", "audit", "turns")]
    return ids.join(repaired, "conv_id", "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>")).alias("turns"),
    )


def digest_repaired(repaired: DataFrame) -> DataFrame:
    """Repaired conversations with a checksum of their ``role:text`` lines in place of the turns."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repaired.withColumn("repaired_sha256", F.sha2(lines, 256)).drop("turns")

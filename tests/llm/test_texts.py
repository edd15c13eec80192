"""Per-document results against plain Python over made-up documents."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from civicspark.llm import language, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("distance, crowd", [(4, 1000), (4, 1), (3, 1), (3, 1000)])
def test_links_join_what_pairwise_comparison_joins(spark, distance, crowd):
    rng = np.random.default_rng(distance)
    centres = rng.integers(0, 2**63, 6, dtype=np.uint64)
    near = [c ^ np.uint64(sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 6)))) for c in centres for _ in range(12)]
    prints = np.unique(np.array(near, np.uint64)).view(np.int64)
    table = spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")
    links = simhash.link_close(spark, table, distance, crowd=crowd)
    found = {r.node: r.component for r in simhash.connected_components(spark, links).collect()}
    assert {int(p): found.get(int(p), int(p)) for p in prints} == reachable(prints, distance)


def reachable(prints, distance):
    close = np.bitwise_count((prints[:, None] ^ prints[None, :]).view(np.uint64)) <= distance
    label = prints.copy()
    while True:
        low = np.where(close, label[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (low == label).all():
            return dict(zip(prints.tolist(), label.tolist()))
        label = low


def covered_words(found):
    return {r.doc_id: {w for s in r.spans for w in range(s.start, s.end)} for r in found}


def test_word_scores_back_off_to_shorter_parts():
    model = language.LanguageModel({"aa": {"ab": 3, "c": 1}, "bb": {"c": 4, "bd": 1}}, longest=2)
    known = [[3, 1, 0], [0, 4, 1]]  # ab, c, bd
    shares = [[(n + 0.5) / (sum(row) + 1.5) for n in row] for row in known]
    assert np.allclose(np.exp(model.word_scores("c")), [shares[0][1], shares[1][1]])
    # Of the pairs in " xb " only "b " is known, and of those in " dx " none, so its single characters decide.
    pairs = {"aa": {" a": 3, "ab": 3, "b ": 3, " c": 1, "c ": 1}, "bb": {" c": 4, "c ": 4, " b": 1, "bd": 1, "d ": 1}}
    single = {"aa": {" ": 8, "a": 3, "b": 3, "c": 1}, "bb": {" ": 10, "c": 4, "b": 1, "d": 1}}
    every = {*pairs["aa"], *pairs["bb"], *single["aa"], *single["bb"]}
    totals = {k: sum(pairs[k].values()) + sum(single[k].values()) + 0.5 * len(every) for k in pairs}
    expected = [np.log((pairs[k].get("b ", 0) + 0.5) / totals[k]) for k in ("aa", "bb")]
    assert np.allclose(model.word_scores("xb"), expected)
    expected = [np.mean([np.log((single[k].get(c, 0) + 0.5) / totals[k]) for c in " d "]) for k in ("aa", "bb")]
    assert np.allclose(model.word_scores("dx"), expected)

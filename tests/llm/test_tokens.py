"""Encoding by remembered pieces equals encoding whole texts."""

from __future__ import annotations

from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from civicspark.llm.tokens import PieceEncoder, batches_of, tokenizer_file

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
#: Made-up text with what splits words in unusual places.
SPECIAL = ["<|endoftext|>", "<|EndOfText|>", "<|startoftext|>"]
ODD = st.lists(st.sampled_from([*"aBé Σςß1_'’.,!?;:$&%#*-\n\t\r  \x1c\x85́İK漢🙂<|>", *SPECIAL]), max_size=40).map("".join)


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.one_of(ODD, st.text(max_size=30)), max_size=4))
def test_pieces_give_the_ids_of_the_whole_text(name, texts):
    texts = [t.encode("utf-8", "ignore").decode() for t in texts]
    encoder, whole = _encoders(name)
    expected = [np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode(texts) == expected
    assert encoder.encode(texts) == expected


@pytest.mark.parametrize("name", FILES)
def test_pieces_that_are_part_of_other_pieces(name):
    words = ["one.", "one", "two;\none.", "x\ntwo;\n\none.", "Ünë!?", "\n", "12,5", ""]
    texts = [" ".join(words[i:] + words[:i]) for i in range(len(words))] + ["one.  two;", "one. \n two;", " one.\n", "\tone. "]
    whole = Tokenizer.from_file(tokenizer_file(name))
    expected = [np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert PieceEncoder(tokenizer_file(name)).encode(texts) == expected


@pytest.mark.parametrize("name", FILES)
def test_white_space_in_a_row(name):
    spaces = [" ", "\n", "\t", "\r\n", "\xa0", "\x85", "\x1c", "\u2028", "\0"]
    runs = [a + b + c for a in spaces for b in ["", *spaces] for c in ["", *spaces]]
    texts = [f"one{run}two." for run in runs] + [f"one{run}" for run in runs] + [f"{run}two" for run in runs]
    whole = Tokenizer.from_file(tokenizer_file(name))
    expected = [np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    encoder = PieceEncoder(tokenizer_file(name))
    assert encoder.encode(texts) == expected
    assert [encoder.encode([t])[0] for t in texts] == expected


@pytest.mark.parametrize("name", FILES)
def test_white_space_before_a_special_token(name):
    texts = ["one\n\n<|endoftext|>two", "one  <|endoftext|>  two", "one \n<|endoftext|>\n\n"]
    whole = Tokenizer.from_file(tokenizer_file(name))
    expected = [np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert PieceEncoder(tokenizer_file(name)).encode(texts) == expected


def test_a_word_and_the_marks_after_it_are_remembered_apart():
    encoder = PieceEncoder(tokenizer_file(FILES[0]))
    encoder.encode([" one, one. one; one... two, two."])
    assert set(encoder._recent) == {"", " one", " two", ",", ".", ";", "..."}


def test_batches_hold_every_row_once_and_end_by_length():
    rows = [(0, "abc"), (1, None), (2, "de"), (3, "f" * 9), (4, ""), (5, "g")]
    assert list(batches_of(rows, 5)) == [rows[:3], rows[3:4], rows[4:]]
    assert list(batches_of([], 5)) == []


class CountedLookups(dict):
    lookups = 0

    def get(self, *key):
        self.lookups += 1
        return super().get(*key)

    def __getitem__(self, key):
        self.lookups += 1
        return super().__getitem__(key)


def test_repeated_pieces_are_looked_up_once():
    encoder = PieceEncoder(tokenizer_file(FILES[0]))
    encoder._recent = CountedLookups()
    encoder.encode(["one two three" * 500, "one two " * 500])
    assert 0 < encoder._recent.lookups < 50


@cache
def _encoders(name: str) -> tuple[PieceEncoder, Tokenizer]:
    """An encoder that forgets early, so that old and new pieces mix, and the library's own."""
    return PieceEncoder(tokenizer_file(name), remember=20), Tokenizer.from_file(tokenizer_file(name))

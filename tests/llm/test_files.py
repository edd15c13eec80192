"""Packing, the token store, web archives, chat text and the pipeline: round trips over made-up rows."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from civicspark.llm import chat, packing, token_store, warc
from civicspark.llm.tokens import tokenizer_file


def whole_ids(name, text, end):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 40), st.lists(st.integers(1, 40), max_size=40))
def test_fillings_use_every_piece_once(capacity, lengths):
    counts = np.bincount([min(x, capacity) for x in lengths], minlength=capacity + 1)
    used = np.zeros_like(counts)
    fillings = packing.complete_bins(counts, capacity, max_steps=500)
    for times, filling in fillings:
        assert sum(filling) <= capacity and times > 0
        for x in filling:
            used[x] += times
    assert (used == counts).all()
    assert sum(t for t, _ in fillings) <= sum(t for t, _ in packing._best_fit(counts, capacity))


def test_branching_beats_best_fit():
    counts = np.bincount([6, 5, 5, 4, 4, 3, 3], minlength=11)  # best fit: 6+4, 5+5, 4+3+3
    assert sum(t for t, _ in packing.complete_bins(counts, 10)) == 3
    counts = np.bincount([7, 5, 5, 4, 3, 3, 3], minlength=11)
    assert sum(t for t, _ in packing.complete_bins(counts, 10)) == 3


def test_fillings_of_many_small_pieces():
    lengths = {2056: 6000, 1040: 6000, 1032: 6000, 1008: 12_000}
    counts = np.zeros(4097, np.int64)
    counts[list(lengths)] = list(lengths.values())
    assert sum(t for t, _ in packing.complete_bins(counts, 4096)) == 9000
    counts = np.bincount([3] * 5000 + [4096 - 7] * 3 + [5] * 7, minlength=4097)
    assert sum(t for t, _ in packing.complete_bins(counts, 4096)) == 7


@settings(max_examples=150, deadline=None)
@given(st.integers(5, 30), st.lists(st.integers(1, 30), max_size=9))
def test_unlimited_search_finds_the_fewest_sequences(capacity, lengths):
    lengths = tuple(sorted((min(x, capacity) for x in lengths), reverse=True))

    def fewest(at: int, rooms: tuple[int, ...]) -> int:
        """Put every piece into each sequence that has room, or into a new one."""
        if at == len(lengths):
            return len(rooms)
        x = lengths[at]
        old = [fewest(at + 1, tuple(sorted((*rooms[:i], r - x, *rooms[i + 1 :])))) for i, r in enumerate(rooms) if r >= x and r not in rooms[:i]]
        return min([fewest(at + 1, tuple(sorted((*rooms, capacity - x)))), *old])

    counts = np.bincount(lengths, minlength=capacity + 1)
    assert sum(t for t, _ in packing.complete_bins(counts, capacity, max_steps=None)) == fewest(0, ())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=300))
def test_blocks_restore_all_ids(ids):
    assert token_store.decode_ids(token_store.encode_ids(np.array(ids, np.uint32))).tolist() == ids


def test_captures_come_back_and_large_copies_are_stored_once(spark, scratch):
    inner = "WARC/1.1\r\nWARC-Type: response\r\n\r\nmade up"  # a payload that looks like a record
    pages = [(1, "a", "x" * 1000), (2, "b", "x" * 1000), (3, None, "x" * 1000), (4, "c\r\nd", "y" * 999), (5, "e", "y" * 999)]
    pages += [(6, "f", None), (7, "g", ""), (8, "h", inner), (9, "i", f"ä\r\n\r\n{inner}\r\n\r\n"), (None, "j", "z" * 2000)]
    table = spark.createDataFrame(pages, "id long, url string, html string")
    warc.write_captures(table, f"{scratch}/warc", "id", "url", "html")
    found = warc.captures(warc.read_records(spark, f"{scratch}/warc")).collect()
    ids = {r.record_id: int(r.record_id.split(":")[2] or 0) for r in found}
    assert len(found) == len(pages)
    for page_id, url, html in pages:
        [got] = [r for r in found if ids[r.record_id] == (page_id or 0)]
        body = (html or "").encode()
        revisit = page_id in (1, 2)
        assert (got.type, got.payload_bytes, got.payload_digest) == ("revisit" if revisit else "response", len(body), hashlib.sha1(body).hexdigest())
        assert bytes(got.payload) == (b"" if revisit else body) and got.refers_to == ("<urn:capture:3:response>" if revisit else None)
        assert got.url == (url and url.replace("\r\n", "%0D%0A")) and got.request.http.startswith("GET ")
        assert got.metadata.fields["payload-bytes"] == str(len(body))


def test_read_captures_tell_of_their_request_and_metadata(spark, tiny_dir):
    pages = {r.page_id: r for r in spark.read.parquet(f"{tiny_dir}/pages.parquet").collect()}
    found = warc.run_web_captures(spark, tiny_dir).collect()
    assert len(found) == len(pages)
    for r in found:
        assert r.request_line == f"GET {pages[r.page_id].url or '/'} HTTP/1.1"
        assert r.stated_bytes == r.payload_bytes == len((pages[r.page_id].html or "").encode())


def test_chat_text_restores_turns_and_marks_what_to_learn(spark):
    odd = r"<|end|> <\|text|> <\\| <|turn|>user<"  # made-up text that imitates control strings
    turns = [(1, 1, "assistant", odd), (1, 0, "user", None), (1, 1, "assistant", odd), (2, None, None, "a"), (None, 0, "<|text|>", "b")]
    messages = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(messages, chat.text_parts(F.col("text")))
    text, loss = chat.conversation_text(F.col("segments")), chat.loss_text(F.col("segments"))
    found = {r.conv_id: r for r in formatted.select("conv_id", "n_turns", chat.read_turns(text).alias("turns"), loss.alias("loss")).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", ""), ("assistant", odd), ("assistant", odd)] and found[1].loss == odd + odd
    assert [tuple(t) for t in found[2].turns] == [("", "a")] and [tuple(t) for t in found[None].turns] == [("<|text|>", "b")]
    assert chat.format_conversations(messages.where("false"), chat.text_parts(F.col("text"))).count() == 0


def test_attachments_become_placeholders_in_order(spark):
    parts = [("text", "Look: ", None, None), ("image", None, "a.png", 2.0), ("audio", None, "b.wav", 1.5), (None, "<|image|>", None, None), ("document", None, None, None)]
    message = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS}")
    [row] = chat.format_conversations(message, F.col("parts")).collect()
    assert row.segments[1].text == r"Look: <|image|><|audio|><\|image|><|document|>"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 1152), ("audio", "b.wav", 38), ("document", None, 1500)]
    assert row.attachment_tokens == 2690


def test_no_parts_can_write_a_control_string(spark):
    # Made-up parts that would form control strings if each were escaped by itself.
    parts = [("text", "a <", None, None), ("text", "|end|> b <\\", None, None), (None, "|turn|>", None, None), ("end", None, "x", 1.0), ("text", "|end|>", None, None)]
    message = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS}")
    formatted = chat.format_conversations(message, F.col("parts"))
    text = chat.conversation_text(F.col("segments"))
    row = formatted.select(text.alias("text"), chat.read_turns(text).alias("turns"), "attachments").first()
    assert row.text.count("<|end|>") == row.text.count("<|turn|>") == 1
    assert [tuple(t) for t in row.turns] == [("user", "a <|end|> b <\\|turn|><|other|>|end|>")]
    assert [tuple(a) for a in row.attachments] == [("end", "x", 0)]


def test_pipeline_stages_keep_the_columns_of_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.dtypes == docs.dtypes and 0 < kept.count() <= docs.count()
        assert stage(spark, docs.where("false"), odd_dir).count() == 0


def test_unwanted_and_doubtful_languages_go(spark):
    # Made-up languages; the last two rows are in neither.
    texts = [("aa", "bado kene mira")] * 9 + [("bb", "voxu zutty qyrr")] * 9 + [(None, "kene bado"), (None, "zutty"), (None, "1234 ²"), (None, "kene zutty")]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")

    def kept(**choice) -> set[int]:
        return {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "", **choice).collect()}

    assert kept(least_score=0.9) == {*range(20)}
    assert kept(languages=["aa"], least_score=0.9) == {*range(9), 18}

"""Conversations as training text with placeholders for attachments and a loss mask.

A message is a list of typed parts. Text is escaped and kept, and an image, audio
or document becomes a placeholder; the conversation lists its attachments in
the order of their placeholders, each with the tokens that it expands to. Parts
of other types get the placeholder ``<|other|>`` and no tokens.
Everything here is a built-in expression.

Layout of a message: ``<|turn|>role<|text|>content<|end|>``. Inside roles and
texts a backslash is put into every ``<|``, and one more into every ``<`` and
``|`` that already have backslashes between them, so no text can hold a
control string and ``unescape`` restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: Tokens that one unit of an attachment expands to: an image tile, a second of audio, a page of a document.
TOKENS_PER_UNIT = {"image": 576, "audio": 25, "document": 1500}

#: The parts of a message. ``text`` is for text parts, ``ref`` and ``units`` for attachments.
PARTS = "array<struct<type:string,text:string,ref:string,units:double>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def text_parts(text: Column) -> Column:
    """A message that is only text; NULL counts as empty."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), none.alias("ref"), none.alias("units"))).cast(PARTS)


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def _flatten(parts: Column) -> Column:
    """Parts as one text: neighbouring texts are joined and escaped, others become placeholders.

    Only the types of ``TOKENS_PER_UNIT`` name their placeholder, so no type can write a control string.
    """
    def add(so_far: Column, part: Column) -> Column:
        kind = F.when(part["type"].isin(*TOKENS_PER_UNIT), part["type"]).otherwise("other")
        text = F.struct(so_far["done"].alias("done"), F.concat(so_far["open"], F.coalesce(part["text"], F.lit(""))).alias("open"))
        closed = F.concat(so_far["done"], escape(so_far["open"]), F.lit("<|"), kind, F.lit("|>"))
        return F.when(_is_text(part), text).otherwise(F.struct(closed.alias("done"), F.lit("").alias("open")))

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    return F.aggregate(parts, start, add, lambda end: F.concat(end["done"], escape(end["open"])))


def _attachment(part: Column) -> Column:
    rate = F.lit(0)
    for kind, tokens in TOKENS_PER_UNIT.items():
        rate = F.when(part["type"] == kind, tokens).otherwise(rate)
    tokens = F.ceil(rate * F.coalesce(part["units"], F.lit(1.0))).cast("long")
    return F.struct(part["type"].alias("type"), part["ref"].alias("ref"), tokens.alias("tokens"))


def format_conversations(
    messages: DataFrame, parts: Column, learn: str = "assistant", conv_id: str = "conv_id", turn: str = "turn", role: str = "role"
) -> DataFrame:
    """One row per conversation: ``conv_id, n_turns, segments, attachments, attachment_tokens``.

    ``segments`` in order make up the text, and those with ``loss`` are what a
    model learns to write: the content of turns whose role is ``learn``.
    Messages stand in the order of ``turn``, NULL first, then of role and
    content; repeated messages stay. A NULL role is empty.
    """
    named = messages.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(parts, F.array().cast(PARTS)).alias("parts"),
    )
    content = _flatten(F.col("parts"))
    attached = F.transform(F.filter("parts", lambda p: ~_is_text(p)), _attachment)
    message = F.struct("turn", "role", content.alias("content"), attached.alias("attached"))
    grouped = named.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("turns"))

    def segments(m: Column) -> Column:
        def part(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        no = F.lit(False)
        head = F.concat(F.lit(TURN), escape(m["role"]), F.lit(TEXT))
        return F.array(part(head, no), part(m["content"], m["role"] == learn), part(F.lit(END), no))

    attachments = F.flatten(F.transform("turns", lambda m: m["attached"]))
    return grouped.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def conversation_text(segments: Column) -> Column:
    """The training text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The ``role`` and ``text`` of every turn in a formatted text."""

    def turn(marked: Column) -> Column:
        return F.struct(
            unescape(F.substring_index(marked, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(marked, TEXT, -1), END, 1)).alias("text"),
        )

    marked = F.split(text, r"<\|turn\|>", -1)
    return F.transform(F.slice(marked, F.lit(2), F.greatest(F.size(marked) - 1, F.lit(0))), turn)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Sizes and checksums of formatted conversations, taken from their text and loss mask."""
    texts = formatted.select("conv_id", conversation_text(F.col("segments")).alias("text"), loss_text(F.col("segments")).alias("loss"))
    turns = read_turns(F.col("text"))
    lines = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return texts.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"),
    )

"""Token ids of whole texts from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import TYPE_CHECKING
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# White space of the Unicode standard with the text that follows it. Python
# also counts U+001C to U+001F as white space; the standard doesn't.
_PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")

# Texts that can't simply be parted before each space and line break: three or more white space characters
# in a row, or two at the end, hold tokens of several. Fields between tabs would become one long piece.
_SPACE = r"[\s\v\pZ\x1c-\x1f\x{85}]"
_LONG_SPACE = rf"{_SPACE}{_SPACE}(?:{_SPACE}|$)|\t"

# Punctuation at the end of a piece, after a letter that no normalizer turns into a letter and an accent.
_LETTER, _MARKS = r"[\p{Ll}A-Z]", "[.,!?;:$&%#*]+"


def _parted(texts: list[str], special: list[str]) -> pa.ListArray:
    """The pieces of each text. White space before a special token ends there, as at the end of a text."""
    # Control characters and those beyond ASCII have no meaning in a pattern.
    mark = next(c for c in map(chr, chain(range(0x20), range(0x80, 0x110000))) if not any(c in t for t in texts))
    long_space = pc.match_substring_regex(pa.array(texts, pa.large_string()), _LONG_SPACE).to_pylist()
    marked = [
        mark.join(_PIECE.findall(t)) if long or any(s in t for s in special) else t.replace(" ", mark + " ").replace("\n", mark + "\n")
        for t, long in zip(texts, long_space)
    ]
    parted = pc.replace_substring_regex(
        pa.array(marked, pa.large_string()), f"({_LETTER})({_MARKS}(?:{mark}|$))", rf"\1{mark}\2"
    )
    return pc.split_pattern(parted, mark)


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces seen before.

    A piece is a run of white space with the word after it, or the punctuation
    marks that end such a word. Word-splitting tokenizers never join a character
    to white space that follows it, nor a letter to a mark of ``_MARKS`` beside
    it. So the ids of the pieces, in order, are the ids of the text. Most words of a corpus repeat,
    which makes this several times faster than encoding texts, and a piece that
    repeats within one call is looked up once. New words are
    encoded together with a comma between them, whose id parts them again.
    Strings of special tokens inside a text become those tokens, as in the library.

    ``remember`` bounds the recent pieces; as many older ones are kept.
    """

    def __init__(self, path: str, remember: int = 500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import Punctuation

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        # Lower-case ASCII words stay whole and as they are, so the model can have them without the steps before it.
        self._model = Tokenizer(self._tokenizer.model)
        self._model.pre_tokenizer = Punctuation("isolated")
        self._space = self._tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0].removesuffix("a")
        self._plain = not any(s.strip().isalpha() for s in self._special)
        normalizer = self._tokenizer.normalizer
        self._lower = normalizer is not None and normalizer.normalize_str("A") == "a"
        self._comma = self._tokenizer.encode("a,", add_special_tokens=False).ids[-1]
        self._remember = remember
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _folded(self, text: str) -> str:
        """The text in lower case if the tokenizer can't tell the difference, so that more pieces repeat."""
        lower = text.lower()
        # Special tokens are found before the tokenizer lowers the text, so lowering could make or break one.
        if any(s in text or s in lower for s in self._special):
            return text
        same = "\u03a3" not in text and is_normalized("NFC", text) and is_normalized("NFC", lower)
        return lower if same else text

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if self._lower:
            texts = [self._folded(t) for t in texts]
        if len(self._recent) > self._remember:
            self._older, self._recent = self._recent, {}
        pieces = _parted(texts, self._special)
        coded = pieces.flatten().dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self._recent.get, different))
        new = [i for i, ids in enumerate(found) if ids is None]
        self._learn([different[i] for i in new])
        for i in new:
            found[i] = self._recent[different[i]]
        ids = pa.array(found, pa.large_binary()).take(coded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(pieces.offsets, ids), pa.scalar(b"", pa.large_binary())).to_pylist()

    def _learn(self, pieces: list[str]) -> None:
        """Remember pieces that are new or were seen long ago."""
        plain, words, others = [], [], []
        for piece in pieces:
            word = piece.removeprefix(" ")
            if piece in self._older:
                self._recent[piece] = self._older[piece]
            elif self._plain and word.isascii() and word.isalpha() and word.islower():
                plain.append(piece)
            # Lower case can end in an accent, which joins the mark after it.
            elif piece.lstrip(" \t\n").lower().isalpha():
                words.append(piece)
            else:
                others.append(piece)
        for piece, found in zip(others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self._recent[piece] = np.array(found.ids, "<u4").tobytes()
        self._learn_words(self._tokenizer, words, ",".join(words))
        self._learn_words(self._model, plain, ",".join(plain).replace(" ", self._space))

    def _learn_words(self, tokenizer: Tokenizer, words: list[str], joined: str) -> None:
        if words:
            [found] = tokenizer.encode_batch_fast([joined + ","], add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            data, start = ids.tobytes(), 0
            for piece, end in zip(words, (4 * np.flatnonzero(ids == self._comma)).tolist(), strict=True):
                self._recent[piece] = data[start:end]
                start = end + 4


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """One encoder per file and Python process, so that tasks share its memory."""
    return PieceEncoder(path)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def batches_of(rows: list[tuple], characters: int = 4_000_000) -> Iterator[list[tuple]]:
    """Rows of an id and a text, in slices that end once their texts hold this many characters.

    The more text an encoder gets at once, the more of its pieces repeat.
    """
    start = held = 0
    for end, (_, text) in enumerate(rows, 1):
        held += len(text or "")
        if held >= characters:
            yield rows[start:end]
            start, held = end, 0
    if start < len(rows):
        yield rows[start:]

"""Quality rules for texts as a cascade that stops at the first failure.

What a rule costs and how many texts it rejects is estimated on a sample.
The rules then run in the order of rejections per second, so most poor texts
meet few rules. The order never changes which texts are kept.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.tables import read_table

_SPACES = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_WINDOW = 8


class TextFacts:
    """Measures of one text, each computed when first asked for.

    Words are runs of characters other than ASCII white space.
    """

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, _SPACES))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, _SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines with a word."""
        return [line for line in self.text.encode().split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside any run of 8 words that occurs more than once, the first occurrence included."""
        windows = list(map(hash, zip(*(self.words[i:] for i in range(_WINDOW)))))
        if len(set(windows)) == len(windows):
            return 0
        seen, covered, end = Counter(windows), 0, 0
        for i, window in enumerate(windows):
            if seen[window] > 1:
                covered += i + _WINDOW - max(i, end)
                end = i + _WINDOW
        return covered

    @cached_property
    def capital_words(self) -> int:
        return sum(len(w) > 1 and w.isupper() for w in self.text.split())

    @cached_property
    def words_without_letters(self) -> int:
        return sum(w.lower() == w.upper() for w in self.text.split())

    @cached_property
    def top_word(self) -> int:
        """Occurrences of the most frequent word."""
        return max(Counter(self.words).values(), default=0)


#: What every kept text must fulfil before the cascade: 20 words, at most 30% of them repeated.
def base_failed(t: TextFacts) -> bool:
    return t.n_words < 20 or 100 * t.n_repeat_words > 30 * t.n_words


#: Rules by name; a text for which one returns true is rejected.
RULES: dict[str, Callable[[TextFacts], bool]] = {
    "symbols": lambda t: t.n_symbols > 0.1 * t.n_words,
    "word_length": lambda t: not 3 * t.n_words <= t.word_chars <= 10 * t.n_words,
    "duplicate_lines": lambda t: t.n_dup_lines > 0.5 * len(t.lines),
    "capitals": lambda t: t.capital_words > 0.3 * t.n_words,
    "letters": lambda t: t.words_without_letters > 0.2 * t.n_words,
    "one_word": lambda t: t.n_words >= 50 and t.top_word > 0.2 * t.n_words,
}


def cascade_order(docs: DataFrame, text: str = "text", fraction: float = 0.01) -> list[str]:
    """Rule names by falling rejections per second, measured on a share of the texts."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seconds, rejected = Counter(), Counter()
        for batch in batches:
            for t in batch[text]:
                for name, rejects in RULES.items():
                    began = time.perf_counter()
                    rejected[name] += rejects(TextFacts(t))
                    seconds[name] += time.perf_counter() - began
        yield pd.DataFrame({"rule": list(RULES), "s": [float(seconds[r]) for r in RULES], "n": [rejected[r] for r in RULES]})

    sample = docs.select(text).sample(fraction, seed=1)
    totals = sample.mapInPandas(measure, "rule string, s double, n long").groupBy("rule").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    gain = {r.rule: r.n / r.s if r.s else 0.0 for r in totals.collect()}  # one row for each rule
    return sorted(RULES, key=lambda name: -gain.get(name, 0.0))


def judge_quality(docs: DataFrame, text: str = "text", fraction: float = 0.01) -> DataFrame:
    """``docs`` with the struct column ``quality``.

    It holds the measures of the whole text, ``base_failed``, ``kept`` and
    ``rejected_by``, the first rule of the cascade that failed. A NULL text
    has no words, which fails the base. An existing column ``quality`` is replaced.
    """
    order = cascade_order(docs, text, fraction)
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = ", ".join(f"{m} long" for m in measures) + ", base_failed boolean, kept boolean, rejected_by string"

    @F.pandas_udf(schema)
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in map(TextFacts, texts):
            failed = base_failed(t)
            first = "base" if failed else next((name for name in order if RULES[name](t)), None)
            rows.append((*(getattr(t, m) for m in measures), failed, first is None, first))
        return pd.DataFrame(rows, columns=[*measures, "base_failed", "kept", "rejected_by"])

    return docs.withColumn("quality", judge(F.col(text)))


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    return judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "quality.*")

"""The language of texts from word frequencies, with character n-grams for unknown words.

Known words count with the logarithm of their frequency in each language. A
word never seen in training counts by its longest known character n-grams:
if none of its n-grams of one length is known, the next shorter ones decide.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.sources.sinks import written
from civicspark.tables import read_table

UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]+")


def _words(text: str | None) -> list[str]:
    """Runs of letters in lower case. Signs such as ``²`` and ``½`` are no letters, and no word has only those."""
    return [w for w in _WORD.findall((text or "").lower()) if w.isalpha() or any(map(str.isalpha, w))]


class LanguageModel:
    """Scores words by language; ``counts`` has the training count of each word per language."""

    def __init__(self, counts: dict[str, dict[str, int]], longest: int = 5):
        self.languages = sorted(counts)
        self.longest = longest
        self._words = self._frequencies(counts)
        grams: dict[str, Counter] = {}
        for language, words in counts.items():
            grams[language] = Counter()
            for word, n in words.items():
                for size in range(1, longest + 1):
                    for gram in self._grams(word, size):
                        grams[language][gram] += n
        self._by_gram = self._frequencies(grams)
        self._seen: dict[str, np.ndarray] = {}

    def _frequencies(self, counts: dict) -> dict[str, np.ndarray]:
        """Logarithms of smoothed shares in each language."""
        table: dict[str, np.ndarray] = defaultdict(lambda: np.full(len(self.languages), 0.5))
        for i, language in enumerate(self.languages):
            for key, n in counts[language].items():
                table[key][i] += n
        totals = np.array([sum(counts[language].values()) + 0.5 * len(table) for language in self.languages])
        return {key: np.log(row / totals) for key, row in table.items()}

    @staticmethod
    def _grams(word: str, size: int) -> list[str]:
        padded = f" {word} "
        return [padded[i : i + size] for i in range(len(padded) - size + 1)]

    def word_scores(self, word: str) -> np.ndarray:
        """The word's logarithmic frequency, or the mean of its longest known n-grams, per language."""
        if word in self._words:
            return self._words[word]
        for size in range(self.longest, 0, -1):
            known = [self._by_gram[g] for g in self._grams(word, size) if g in self._by_gram]
            if known:
                return np.mean(known, axis=0)
        return np.zeros(len(self.languages))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language, ties to the first by name, and its probability; ``und`` and 0 without letters."""
        words = _words(text)
        if not words or not self.languages:
            return UNKNOWN, 0.0
        if len(self._seen) > 300_000:
            self._seen.clear()
        for word in set(words).difference(self._seen):
            self._seen[word] = self.word_scores(word)
        total = np.sum([self._seen[w] for w in words], axis=0)
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 2000, words: int = 20_000) -> LanguageModel:
    """Fit a model on a sample of about ``per_language`` texts of each language.

    Rows without a language or text teach nothing. The model keeps the
    ``words`` most frequent words of each language, so its size is bounded.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    sample = known.sampleBy("lang", {k: min(1.0, per_language / n) for k, n in sizes.items()}, seed=1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                seen = Counter(w for t in texts for w in _words(t))
                yield pd.DataFrame({"lang": language, "word": list(seen), "n": list(seen.values())})

    totals = sample.mapInPandas(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    totals = written(labelled.sparkSession, totals, "language-words")
    counts: dict[str, dict[str, int]] = {}
    for language in sizes:
        top = totals.where(F.col("lang") == language).orderBy(F.desc("n"), "word").limit(words)
        counts[language] = {r.word: r.n for r in top.collect()}
    return LanguageModel({k: v for k, v in counts.items() if v})


def predict(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct ``lang, score`` for each text, from the text alone."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def of_texts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return of_texts(text)


def has_letters(text: Column) -> Column:
    """Whether a text has any letters to tell a language by; false for NULL."""

    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)

    return found(text)


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, which never teach the model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def run_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document by a model that never saw the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.where(~is_held_out(F.col("doc_id"))))
    found = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), predict(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")

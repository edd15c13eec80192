"""Prepare a corpus for training: from raw documents to packed sequences.

Every stage works on all documents that the one before it kept, and each
result is written before the next stage reads it. All stages but the last
return documents with unchanged columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm import decontaminate, language, packing, secret_scan, simhash
from civicspark.llm.tokens import tokenizer_file
from civicspark.sources.sinks import written
from civicspark.storage import fresh_dir
from civicspark.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, languages: Iterable[str] | None = None, least_score: float = 0.5
) -> DataFrame:
    """Documents in one of ``languages`` (by default, all that the labels name) with a probability of ``least_score``.

    Texts without letters go, and so do those in which no language is likelier than the others together.
    If no document has a label to learn from, all documents with letters stay.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(language.has_letters(F.col("text")))
    judged = docs.withColumn("_language", language.predict(spark, model, F.col("text")))
    wanted = F.col("_language.lang").isin(*(model.languages if languages is None else languages))
    return judged.where(wanted & (F.col("_language.score") >= least_score)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    return simhash.keep_one_per_component(spark, docs, shingle=4, max_distance=4)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = decontaminate.find_benchmark_words(spark, docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("benchmark.spans") == 0).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their texts masked."""
    found = secret_scan.scan(spark, docs, fresh_dir(spark, "secret-ledger"))
    masked = found.withColumn("text", secret_scan.redact(F.col("text"), F.col("findings")))
    if "n_chars" in docs.columns:
        changed = F.when(F.size("findings") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
        masked = masked.withColumn("n_chars", changed)
    return masked.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences: their token ids, and which piece of which document stands where."""
    return packing.sequences(packing.pack_documents(spark, docs, tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=4096))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_texts),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs

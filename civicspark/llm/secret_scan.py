"""Scan every version of a text for secrets, each distinct content only once.

Contents are addressed by their SHA-256 and recorded in a ledger, a folder
with one Parquet table per scan. A scan looks only at pairs of content and
rule that no earlier scan has seen; findings are then joined back to all rows
that hold the content. Everything here is a built-in expression.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark import storage
from civicspark.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Finds leftmost non-overlapping matches whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        """Changes with anything that can change the findings."""
        return hashlib.sha256(repr(self).encode()).hexdigest()[:16]


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+"),
)

_FOUND = "array<struct<start:bigint,end:bigint,kind:string>>"


def find_all(text: Column, rule: Rule) -> Column:
    """The rule's findings in ``text`` as ``start, end, kind`` (code points, end exclusive).

    Positions come from the text between matches, which ``split`` returns.
    """
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
        F.split(text, rule.pattern, -1).alias("before"),
    )

    def step(seen: Column, match: Column) -> Column:
        start = seen["at"] + F.char_length(match["before"])
        end = start + F.coalesce(F.char_length(match["whole"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end"), F.lit(rule.kind).alias("kind"))).cast(_FOUND)
        is_found = F.char_length(match["value"]) >= rule.least
        return F.struct(
            end.cast("long").alias("at"),
            F.when(is_found, F.concat(seen["found"], span)).otherwise(seen["found"]).alias("found"),
        )

    none = F.array().cast(_FOUND)
    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("found"))
    return F.when(text.rlike(rule.pattern), F.aggregate(matches, start, step, lambda seen: seen["found"])).otherwise(none)


def scan(
    spark: SparkSession, versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text: str = "text"
) -> DataFrame:
    """``versions`` with the column ``findings``: all secrets in each row's text.

    Unseen contents and rules are scanned first and added to the folder
    ``ledger``. Findings are ordered by start, then by the order of ``rules``.
    A NULL text is empty, and rows with equal text get equal findings. An
    existing column ``findings`` is replaced.
    """
    versions = versions.drop("findings")
    content = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    blobs = versions.where(F.col(text) != "").select(content.alias("_blob"), F.col(text).alias("_text"))
    current = F.array(*(F.lit(r.version) for r in rules))
    seen = _read(spark, ledger)
    if seen is None:
        blobs = blobs.withColumn("_missing", current)
    else:
        known = seen.groupBy("_blob").agg(F.array_distinct(F.flatten(F.collect_list("scanned"))).alias("_known"))
        missing = F.array_except(current, F.coalesce("_known", F.array().cast("array<string>")))
        blobs = blobs.join(known, "_blob", "left").select("_blob", "_text", missing.alias("_missing")).where("size(_missing) > 0")
    unseen = blobs.dropDuplicates(["_blob"])
    found = [
        F.when(F.array_contains("_missing", r.version), find_all(F.col("_text"), r)).otherwise(F.array().cast(_FOUND))
        for r in rules
    ]
    by_rule = F.map_from_arrays(current, F.array(*found))
    scanned = unseen.select("_blob", F.col("_missing").alias("scanned"), F.map_filter(by_rule, lambda _, v: F.size(v) > 0).alias("found"))
    scanned.write.parquet(storage.next_version(spark, ledger))

    def order(kind: Column) -> Column:
        return reduce(lambda rest, i: F.when(kind == rules[i].kind, i).otherwise(rest), range(len(rules)), F.lit(len(rules)))

    current_only = _read(spark, ledger).where("size(found) > 0").select("_blob", F.explode("found").alias("rule", "spans"))
    current_only = current_only.where(F.col("rule").isin([r.version for r in rules]))
    spans = F.flatten(F.collect_list("spans"))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), order(s["kind"]).alias("order"), s["end"].alias("end"), s["kind"].alias("kind")))
    ordered = F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    found = current_only.groupBy("_blob").agg(ordered.alias("findings"))
    joined = versions.withColumn("_blob", content).join(found, "_blob", "left")
    return joined.select(*versions.columns, F.coalesce("findings", F.array().cast(_FOUND)).alias("findings"))


def _read(spark: SparkSession, ledger: str) -> DataFrame | None:
    """All completed scans of a ledger."""
    folders = [f"{ledger.rstrip('/')}/{name}" for name in storage.versions(spark, ledger)]
    complete = [f for f in folders if storage.is_complete(spark, f)]
    return spark.read.parquet(*complete) if complete else None


def redact(text: Column, findings: Column, mask: str = "[secret]") -> Column:
    """``text`` with every finding replaced by ``mask``; overlapping ones by a single mask."""

    def step(seen: Column, span: Column) -> Column:
        gap = F.substring(text, (seen["at"] + 1).cast("int"), (span["start"] - seen["at"]).cast("int"))
        return F.struct(
            F.greatest(seen["at"], span["end"]).alias("at"),
            F.when(span["start"] < seen["at"], seen["out"]).otherwise(F.concat(seen["out"], gap, F.lit(mask))).alias("out"),
        )

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def close(seen: Column) -> Column:
        return F.concat(seen["out"], F.substring(text, (seen["at"] + 1).cast("int"), F.lit(2**31 - 1)))

    return F.when(F.size(findings) > 0, F.aggregate(findings, start, step, close)).otherwise(text)


def spans_text(findings: Column) -> Column:
    """``kind:start:end`` of all findings, comma-joined."""
    return F.array_join(F.transform(findings, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(findings: Column, kind: str) -> Column:
    """The number of findings of one kind."""
    return F.size(F.filter(findings, lambda s: s["kind"] == kind)).cast("long")


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind, all spans and their digest, scanned into a new ledger."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan(spark, docs, storage.fresh_dir(spark, "secret-ledger"))
    counts = [count_of(F.col("findings"), r.kind).alias(f"n_{r.kind}") for r in RULES]
    spans = spans_text(F.col("findings"))
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))

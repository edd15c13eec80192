"""The most similar name of a list, misspellings included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a name that are varied to find similar ones.
VARIED = 16


def _digits(name: str) -> Column:
    return F.regexp_replace(name, "[^0-9]", "")


def _shortened(names: Column) -> Column:
    """Every text of the array and every text that lacks one of its characters."""
    def without_one(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    return F.array_distinct(F.concat(names, F.flatten(F.transform(names, without_one))))


def with_variants(names: DataFrame, name: str, max_edits: int) -> DataFrame:
    """``names`` once per variant: its digits, and its beginning without up to ``max_edits`` characters.

    Names within ``max_edits`` edits share a variant: an edit costs each of them one character at most.
    """
    found = F.array(F.substring(name, 1, VARIED))
    for _ in range(max_edits):
        found = _shortened(found)
    return names.select("*", _digits(name).alias("_digits"), F.explode(found).alias("_variant"))


def most_similar(names: DataFrame, known: DataFrame, max_edits: int = 2) -> DataFrame:
    """``(name, match, distance)``: for each different name the nearest of ``known``.

    Both tables have one text column. Characters inserted, deleted or
    replaced count as one edit each. Names match within ``max_edits`` if their
    digits are equal; ties go to the smaller name, and without a match both columns are NULL. NULL names are left out.
    """
    wanted = names.toDF("name").where("name IS NOT NULL").distinct()
    listed = known.toDF("match").where("match IS NOT NULL").distinct()
    keys = ["_digits", "_variant"]
    pairs = with_variants(wanted, "name", max_edits).join(with_variants(listed, "match", max_edits), keys).select("name", "match").distinct()
    near = pairs.withColumn("distance", F.levenshtein("name", "match", max_edits)).where("distance >= 0")
    best = near.groupBy("name").agg(F.min(F.struct("distance", "match")).alias("best"))
    return wanted.join(best, "name", "left").select("name", "best.match", "best.distance")

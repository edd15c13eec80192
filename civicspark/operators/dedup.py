"""Deduplication: one row per key with a deterministic survivor, or distinct rows.

``keep_one_per_key`` uses ``row_number() == 1`` over a window partitioned by
the key. Spark plans this as a partial ``WindowGroupLimit`` before the shuffle
and a final one after it, so every map task forwards at most one row per key:
a key holding a large share of all rows is cut down before it moves, and the
shuffle carries at most (map tasks x keys) rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def _orderable(df: DataFrame) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if not isinstance(f.dataType, (MapType, ArrayType, StructType))
    ]


def survivor_order(df: DataFrame, key: str, first: Sequence[tuple[str, str]] = ()) -> list[Column]:
    """Order of the rows of one key, best first.

    ``first`` lists ``(column, "asc" | "desc")`` pairs; NULLs always rank last.
    All remaining columns follow in table order, ascending, NULLs last, so the
    survivor is the same whatever the input order or partitioning.
    """
    order = [
        F.col(c).desc_nulls_last() if d == "desc" else F.col(c).asc_nulls_last() for c, d in first
    ]
    named = {c for c, _ in first} | {key}
    order += [F.col(c).asc_nulls_last() for c in _orderable(df) if c not in named]
    return order


def keep_one_per_key(
    df: DataFrame, key: str, first: Sequence[tuple[str, str]] = ()
) -> DataFrame:
    """One row per distinct ``key`` value (all NULL keys form one group)."""
    w = Window.partitionBy(key).orderBy(*survivor_order(df, key, first))
    return df.withColumn("_survivor_rank", F.row_number().over(w)).where(
        F.col("_survivor_rank") == 1
    ).drop("_survivor_rank")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows removed; NULL equals NULL. Map-side partial
    aggregation drops repeats before the shuffle."""
    return df.distinct()


def _micros(c: Column) -> Column:
    """Microseconds since 1970 of a zone-less timestamp, with no zone applied."""
    return F.unix_timestamp(c) * F.lit(1_000_000) + F.date_format(c, "SSSSSS").cast("long")


def _ordered_names(df: DataFrame, key: str, first: Sequence[tuple[str, str]]) -> list[str]:
    named = {c for c, _ in first}
    return [c for c, _ in first] + [c for c in _orderable(df) if c not in named and c != key]


def order_key(df: DataFrame, key: str, first: Sequence[tuple[str, str]] = ()) -> list[Column]:
    """The survivor order of ``survivor_order`` as non-null sortable columns.

    Each ordered column becomes a NULL flag (NULLs last) and a value with
    NULLs replaced, negated for descending numeric and time columns. Comparing
    the resulting structs field by field gives the same order as the window.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    direction = dict(first)
    cols: list[Column] = []
    for i, name in enumerate(_ordered_names(df, key, first)):
        c, t, desc = F.col(name), types[name], direction.get(name) == "desc"
        if t.startswith("timestamp"):
            value = F.coalesce(_micros(c), F.lit(0).cast("long"))
        elif t == "date":
            value = F.coalesce(F.datediff(c, F.lit("1970-01-01").cast("date")), F.lit(0))
        elif t == "boolean":
            value = F.coalesce(c.cast("int"), F.lit(0))
        elif t == "string":
            if desc:
                raise ValueError(f"descending order on text column {name!r} is not supported")
            value = F.coalesce(c, F.lit(""))
        else:
            value = F.coalesce(c, F.lit(0).cast(t))
        if desc:
            value = -value
        cols += [c.isNull().cast("int").alias(f"_n{i}"), value.alias(f"_v{i}")]
    return cols


def best_per_key(df: DataFrame, key: str, first: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """One row per ``key`` by the survivor order, as an aggregation.

    ``min`` over a struct of the order key and the row: usable in streaming
    aggregations, where the state keeps only the current best row per key.
    Text is in the state once: its values are read back from the order key.
    """
    texts = {name for name, kind in df.dtypes if kind == "string"}
    columns = {key: F.col(key)} if key in texts else {}
    for i, name in enumerate(_ordered_names(df, key, first)):
        if name in texts:
            columns[name] = F.when(F.col(f"_best._n{i}") == 0, F.col(f"_best._v{i}"))
    others = [c for c in df.columns if c not in columns]
    columns |= {c: F.col(f"_best._c{i}") for i, c in enumerate(others)}
    best = F.min(F.struct(*order_key(df, key, first), *(F.col(c).alias(f"_c{i}") for i, c in enumerate(others))))
    return df.groupBy(key).agg(best.alias("_best")).select(*(columns[c].alias(c) for c in df.columns))

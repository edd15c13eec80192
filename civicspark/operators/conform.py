"""Header normalisation and tolerant projection of raw tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalized_name(name: str) -> str:
    """Lower-case a header and turn each space into an underscore."""
    return name.lower().replace(" ", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised header; values are unchanged."""
    mapping = {c: normalized_name(c) for c in df.columns if normalized_name(c) != c}
    return df.withColumnsRenamed(mapping) if mapping else df


def require_columns(df: DataFrame, columns: Iterable[str], dataset: str = "input") -> None:
    """Fail before any work starts when required columns are missing, naming them."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{dataset}: missing required column(s): {', '.join(missing)}")


def keep_known(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep the listed columns that exist, in list order; absent ones are skipped."""
    present = set(df.columns)
    return df.select(*[F.col(c) for c in columns if c in present])


def conform(df: DataFrame, columns: Iterable[str] | None) -> DataFrame:
    """Normalise headers, then keep the known columns (all when ``columns`` is None)."""
    df = normalize_headers(df)
    return df if columns is None else keep_known(df, columns)

"""Row filters: required values, inclusive ranges, allow-lists, optional columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.catalog import BOROUGH_ALIASES


def require_values(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows in which any listed column is NULL; empty strings stay."""
    return df.na.drop(how="any", subset=list(columns))


def range_filter(df: DataFrame, column: str, lo: float, hi: float | None = None) -> DataFrame:
    """Keep rows with ``lo <= column`` (and ``column <= hi``); NULL fails."""
    cond = F.col(column) >= F.lit(lo)
    if hi is not None:
        cond = cond & (F.col(column) <= F.lit(hi))
    return df.where(cond)


def allow_list(
    df: DataFrame, column: str, allowed: Iterable[str] = tuple(BOROUGH_ALIASES)
) -> DataFrame:
    """Keep rows whose value, with U+0020 padding removed and upper-cased, is allowed."""
    return df.where(F.upper(F.trim(F.col(column))).isin([a.upper() for a in allowed]))


def ensure_column(df: DataFrame, column: str, data_type: str = "string") -> DataFrame:
    """Add an absent optional column as typed NULLs, so later steps keep their schema."""
    if column in df.columns:
        return df
    return df.withColumn(column, F.lit(None).cast(data_type))

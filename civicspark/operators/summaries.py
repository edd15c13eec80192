"""General summaries: grouped measures, ranked counts, top-k and per-capita rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicspark.functions.numeric import round_half_up_ratio


def counts(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Row count per group; a NULL key is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def with_rank(df: DataFrame, measure: str, name: str = "rank") -> DataFrame:
    """Competition rank by ``measure``, largest first: 1 plus the number of rows
    with a strictly larger value, so ties share a rank and leave a gap.

    The window has no partition, so use it on aggregates, whose size is the
    number of groups rather than the number of input rows.
    """
    return df.withColumn(name, F.rank().over(Window.orderBy(F.col(measure).desc())))


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties at the cut go to the
    smaller keys, ascending, NULLs last. Planned as a per-partition top-k
    followed by one small merge (``TakeOrderedAndProject``)."""
    order: list[Column] = [F.col(measure).desc()] + [F.col(c).asc_nulls_last() for c in keys]
    return df.orderBy(*order).limit(k)


def per_capita(
    facts: DataFrame,
    population: DataFrame,
    key: str,
    count_col: str,
    rate_col: str,
    per: int = 100_000,
    places: int = 2,
) -> DataFrame:
    """Join aggregated counts to a population dimension and add a rounded rate.

    ``population`` is a dimension with one row per ``key`` whose size is fixed
    by the reference data, so it is broadcast; the facts are aggregated before
    the join. The rate is ``count * per / population`` rounded half up; NULL
    when the population is 0.
    """
    joined = facts.join(F.broadcast(population), key, "inner")
    return joined.withColumn("_scaled", F.col(count_col) * F.lit(per)).withColumn(
        rate_col, round_half_up_ratio("_scaled", "population", places)
    ).drop("_scaled")

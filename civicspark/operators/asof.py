"""The latest earlier observation for each row (as-of join)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, observations: DataFrame, keys: Sequence[str], row_time: str, time: str, value: str) -> DataFrame:
    """``rows`` with ``time`` and ``value`` of the latest observation with equal keys at or before ``row_time``.

    Both are NULL if there is none; of observations at one time the largest ``value`` counts.
    ``keys`` are never NULL. ``rows`` must have no column named ``time`` or ``value``.

    Every day of a key is searched by itself, so a key with very many observations is spread over many
    tasks. A day begins with the last observation of the days before, taken from one row per key and day.
    """
    columns = rows.columns
    seen = F.struct(F.col(time).alias("time"), F.col(value).alias("value")).alias("_seen")
    observed = observations.groupBy(*keys, time).agg(F.max(value).alias(value)).select(
        *keys, F.to_date(time).alias("_day"), F.col(time).alias("_at"), seen
    )
    asked = rows.select(*keys, F.to_date(row_time).alias("_day"), F.col(row_time).alias("_at"), F.struct(*columns).alias("_row"))
    days = observed.groupBy(*keys, "_day").agg(F.max("_seen").alias("_seen")).unionByName(
        asked.select(*keys, "_day").distinct(), allowMissingColumns=True
    )
    earlier = Window.partitionBy(*keys).orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("_day", F.datediff("_day", F.lit("1970-01-01").cast("date"))).select(
        *keys, F.date_add(F.lit("1970-01-01").cast("date"), "_day").alias("_day"),
        F.max("_seen").over(earlier).alias("_seen"),
    ).where("_seen IS NOT NULL").distinct()
    events = observed.unionByName(carried, allowMissingColumns=True).unionByName(asked, allowMissingColumns=True)
    # At one time, observations come before the rows that ask for them; a carried one has no time and comes first.
    so_far = Window.partitionBy(*keys, "_day").orderBy("_at", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    answered = events.withColumn("_seen", F.last("_seen", ignorenulls=True).over(so_far)).where("_row IS NOT NULL")
    return answered.select("_row.*", F.col("_seen.time").alias(time), F.col("_seen.value").alias(value))

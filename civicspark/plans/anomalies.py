"""Unusual traffic count intervals.

An interval is unusual when its volume is far from the typical volume of the
same counter, direction and hour of day. Typical volume and spread are the
median and the median absolute deviation (MAD) of that series, both from
mergeable quantile sketches, so a counter holding a large share of all rows
is summarised map-side instead of in one task. The robust score is the
modified z-score ``0.6745 * (volume - median) / spread``; intervals scoring
above ``threshold`` in absolute value are flagged as spikes or drops. The
spread is the MAD plus ``(median + 1) / n`` for a series of ``n`` intervals:
the fewer there are, the less sure their typical volume is, and the further
an interval must lie from it.

The per-series statistics are joined back to the rows on the series key.
Spark's adaptive execution picks the join at run time: a broadcast when the
statistics turn out small, otherwise a shuffle join whose skewed partitions
(a hot counter) are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.plans.traffic import cleaned_traffic_from

SERIES = ("id", "direction", "hour")
SCORE_THRESHOLD = 3.5
QUANTILE_ACCURACY = 10_000


def _join_series(rows: DataFrame, statistics: DataFrame) -> DataFrame:
    """Add the statistics of each row's series; a NULL direction is a value like any other."""
    theirs = statistics.withColumnsRenamed({key: f"_{key}" for key in SERIES})
    same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in SERIES]
    return rows.join(theirs, same).drop(*(f"_{key}" for key in SERIES))


def traffic_anomalies(
    clean: DataFrame,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Flagged intervals with their series' median, MAD and robust score."""
    keyed = clean.where(F.col("id").isNotNull() & F.col("hour").isNotNull())
    centre = keyed.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("intervals"),
        F.percentile_approx("volume", 0.5, QUANTILE_ACCURACY).alias("typical_volume"),
    )
    with_centre = _join_series(keyed, centre)
    deviation = F.abs(F.col("volume") - F.col("typical_volume"))
    spread = with_centre.groupBy(*SERIES).agg(
        F.percentile_approx(deviation, 0.5, QUANTILE_ACCURACY).alias("mad")
    )
    unsure = (F.col("typical_volume") + 1) / F.col("intervals")
    scored = _join_series(with_centre, spread).withColumn(
        "score", F.lit(0.6745) * (F.col("volume") - F.col("typical_volume")) / (F.col("mad") + unsure)
    )
    flagged = scored.where(F.abs("score") > threshold)
    return flagged.select(
        "id", "direction", "borough", "year", "month", "day", "hour", "mm", "volume",
        "typical_volume", "mad", F.round("score", 2).alias("score"),
        F.when(F.col("score") > 0, "spike").otherwise("drop").alias("kind"),
    ).orderBy(F.abs("score").desc(), "id", "direction", "year", "month", "day", "hour", "mm")


def run_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_anomalies(cleaned_traffic_from(spark, data_dir))

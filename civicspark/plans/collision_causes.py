"""When collisions happen and what reports blame for them.

* ``collision_hours``: collisions, injuries and deaths per borough and hour of
  the crash, to set against traffic volume per borough and hour.
* ``collision_factors``: the contributing factors cited most often per
  borough. A collision counts once for each distinct factor named for its
  first or second vehicle; ``Unspecified`` and missing factors are not
  factors.

Both are aggregations with map-side partial aggregation; the factor ranking
window runs per borough over the aggregated (borough, factor) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicspark.functions.parsing import parse_int
from civicspark.plans.cleaning import CLEAN_COLLISIONS_CTES, integer_sql
from civicspark.plans.collisions import cleaned_collisions_from

# Factors of these columns are counted, in this order.
FACTOR_COLUMNS = ("contributing_factor_vehicle_1", "contributing_factor_vehicle_2")
# Factor text that names no cause.
NO_FACTOR = "Unspecified"
# Factors listed per borough (ties at the cut included).
FACTOR_RANK_DEPTH = 5

CRASH_TIME_PATTERN = r"^([0-9]{1,2}):[0-9]{2}\z"


def crash_hour(c: Column | str) -> Column:
    """Hour 0-23 of ``H:MM`` crash time text; NULL for other text or hours."""
    col = F.col(c) if isinstance(c, str) else c
    text = F.trim(col)
    hour = parse_int(F.regexp_extract(text, CRASH_TIME_PATTERN, 1))
    return F.when(text.rlike(CRASH_TIME_PATTERN) & hour.between(0, 23), hour)


def collision_hours(clean: DataFrame) -> DataFrame:
    """``(borough, hour, collisions, injured, killed)``; a crash time that is
    missing or not ``H:MM`` gives a NULL hour, which is its own group."""
    return (
        clean.groupBy("borough", crash_hour("crash_time").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("collisions"),
            F.sum("persons_injured").alias("injured"),
            F.sum("persons_killed").alias("killed"),
        )
        .orderBy(F.col("borough").asc_nulls_last(), F.col("hour").asc_nulls_last())
    )


def collision_factors(clean: DataFrame, depth: int = FACTOR_RANK_DEPTH) -> DataFrame:
    """``(borough, factor, collisions, injured, rank)``: per borough, the factors
    with rank up to ``depth`` (competition rank by collisions, largest first)."""
    present = [c for c in FACTOR_COLUMNS if c in clean.columns]
    factors = F.array_distinct(F.array(*[F.col(c) for c in present]))
    cited = clean.select("borough", "persons_injured", F.explode(factors).alias("factor")).where(
        F.col("factor").isNotNull() & (F.col("factor") != F.lit(NO_FACTOR))
    )
    per_factor = cited.groupBy("borough", "factor").agg(
        F.count(F.lit(1)).alias("collisions"), F.sum("persons_injured").alias("injured")
    )
    w = Window.partitionBy("borough").orderBy(F.col("collisions").desc())
    ranked = per_factor.withColumn("rank", F.rank().over(w))
    return ranked.where(F.col("rank") <= depth).orderBy(
        F.col("borough").asc_nulls_last(), "rank", "factor"
    )


def run_collision_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return collision_hours(cleaned_collisions_from(spark, data_dir))


def run_collision_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return collision_factors(cleaned_collisions_from(spark, data_dir))


# Reference SQL (DuckDB) over the raw table ``collisions``.

_HOUR_TEXT = "regexp_extract(trim(crash_time, ' '), '^([0-9]{1,2}):[0-9]{2}$', 1)"

COLLISION_HOURS_SQL = f"""WITH {CLEAN_COLLISIONS_CTES},
timed AS (
  SELECT borough, persons_injured, persons_killed,
         CASE WHEN regexp_full_match(trim(crash_time, ' '), '[0-9]{{1,2}}:[0-9]{{2}}')
              THEN {integer_sql(_HOUR_TEXT)} END AS h
  FROM clean_collisions
)
SELECT borough, CASE WHEN h BETWEEN 0 AND 23 THEN h END AS hour, count(*) AS collisions,
       CAST(sum(persons_injured) AS BIGINT) AS injured, CAST(sum(persons_killed) AS BIGINT) AS killed
FROM timed GROUP BY borough, CASE WHEN h BETWEEN 0 AND 23 THEN h END"""

COLLISION_FACTORS_SQL = f"""WITH {CLEAN_COLLISIONS_CTES},
cited AS (
  SELECT DISTINCT collision_id, borough, persons_injured, factor FROM (
    SELECT collision_id, borough, persons_injured, contributing_factor_vehicle_1 AS factor FROM clean_collisions
    UNION ALL
    SELECT collision_id, borough, persons_injured, contributing_factor_vehicle_2 FROM clean_collisions)
  WHERE factor IS NOT NULL AND factor <> 'Unspecified'
),
per_factor AS (
  SELECT borough, factor, count(*) AS collisions, CAST(sum(persons_injured) AS BIGINT) AS injured
  FROM cited GROUP BY borough, factor
)
SELECT * FROM (
  SELECT borough, factor, collisions, injured,
         CAST(rank() OVER (PARTITION BY borough ORDER BY collisions DESC) AS INTEGER) AS rank
  FROM per_factor) WHERE rank <= 5"""

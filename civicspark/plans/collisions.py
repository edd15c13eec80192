"""Collision reports: severity, monthly trend, corridors and per-capita rates.

Aggregation always happens before any join, and the only join is to the
five-row population dimension, which is broadcast. Corridor rankings use
windows over the (borough, street) aggregate; ``rank() <= k`` is planned with
a partial group limit before the shuffle, so a borough holding most streets
never sends more than k rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicspark.catalog import BOROUGH_POPULATION
from civicspark.functions.numeric import round_half_up_ratio, round_half_up_sql
from civicspark.operators.filters import ensure_column
from civicspark.operators.summaries import counts, per_capita, top_k
from civicspark.plans.cleaning import CLEAN_COLLISIONS_CTES, clean_collisions
from civicspark.tables import read_table

# Corridors need at least this many collisions, and the report lists this many.
CORRIDOR_MIN_COLLISIONS = 50
CORRIDOR_TOP = 20
# Streets kept per borough in the per-borough corridor ranking.
CORRIDOR_RANK_DEPTH = 5


def collision_severity(clean: DataFrame) -> DataFrame:
    """Collisions, injuries and deaths per borough, with the mean injuries over
    reports that state them (3 places)."""
    agg = clean.groupBy("borough").agg(
        F.count(F.lit(1)).alias("total_collisions"),
        F.sum("persons_injured").alias("total_injured"),
        F.sum("persons_killed").alias("total_killed"),
        F.count("persons_injured").alias("_stated"),
    )
    return agg.select(
        "borough",
        "total_collisions",
        "total_injured",
        "total_killed",
        round_half_up_ratio("total_injured", "_stated", 3).alias("avg_injured_per_collision"),
    ).orderBy(F.col("total_collisions").desc(), F.col("borough").asc_nulls_last())


def collisions_monthly(clean: DataFrame) -> DataFrame:
    """Collisions, injuries and deaths per (year, month) of the crash."""
    return clean.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("collisions"),
        F.sum("persons_injured").alias("injured"),
        F.sum("persons_killed").alias("killed"),
    ).orderBy("year", "month")


def _street_counts(clean: DataFrame) -> DataFrame:
    streets = ensure_column(clean, "on_street_name").where(F.col("on_street_name").isNotNull())
    return counts(streets, ["borough", "on_street_name"], "collisions")


def collision_corridors(
    clean: DataFrame, min_collisions: int = CORRIDOR_MIN_COLLISIONS, top: int = CORRIDOR_TOP
) -> DataFrame:
    """The ``top`` (borough, street) pairs with the most collisions overall, among
    pairs with at least ``min_collisions``. Street text is compared exactly.
    Empty, with the same three columns, when no pair qualifies or the input has
    no street column."""
    pairs = _street_counts(clean).where(F.col("collisions") >= min_collisions)
    return top_k(pairs, "collisions", ["borough", "on_street_name"], top)


def corridor_rank_by_borough(clean: DataFrame, depth: int = CORRIDOR_RANK_DEPTH) -> DataFrame:
    """Streets ranked by collisions within each borough; ranks up to ``depth``,
    ties included (so a borough may list more than ``depth`` streets)."""
    w = Window.partitionBy("borough").orderBy(F.col("collisions").desc())
    ranked = _street_counts(clean).withColumn("rank", F.rank().over(w))
    return ranked.where(F.col("rank") <= depth).orderBy(
        F.col("borough").asc_nulls_last(), "rank", "on_street_name"
    )


def population_table(spark: SparkSession, population: dict[str, int] = BOROUGH_POPULATION) -> DataFrame:
    """The population dimension ``(borough, population)``."""
    return spark.createDataFrame(list(population.items()), "borough string, population bigint")


def collision_rate(
    clean: DataFrame, population: dict[str, int] = BOROUGH_POPULATION, per: int = 100_000
) -> DataFrame:
    """Collisions per ``per`` residents per borough over the whole input period
    (2 places, half up); worst first. Boroughs missing on either side are left
    out; a population of 0 gives a NULL rate."""
    totals = counts(clean, ["borough"], "total_collisions")
    dim = population_table(clean.sparkSession, population)
    return per_capita(totals, dim, "borough", "total_collisions", "collisions_per_100k", per).select(
        "borough", "total_collisions", "population", "collisions_per_100k"
    ).orderBy(F.col("collisions_per_100k").desc_nulls_last(), "borough")


def cleaned_collisions_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_collisions(read_table(spark, data_dir, "collisions"))


def run_collision_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return collision_severity(cleaned_collisions_from(spark, data_dir))


def run_collisions_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return collisions_monthly(cleaned_collisions_from(spark, data_dir))


def run_collision_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    return collision_corridors(cleaned_collisions_from(spark, data_dir))


def run_corridor_rank_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return corridor_rank_by_borough(cleaned_collisions_from(spark, data_dir))


def run_collision_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return collision_rate(cleaned_collisions_from(spark, data_dir))


# Reference SQL (DuckDB) over the raw table ``collisions``.

POPULATION_SQL = "population(borough, population) AS (VALUES " + ", ".join(
    f"('{b}', CAST({p} AS BIGINT))" for b, p in BOROUGH_POPULATION.items()
) + ")"

COLLISION_SEVERITY_SQL = f"""WITH {CLEAN_COLLISIONS_CTES}
SELECT borough, count(*) AS total_collisions, CAST(sum(persons_injured) AS BIGINT) AS total_injured,
       CAST(sum(persons_killed) AS BIGINT) AS total_killed,
       {round_half_up_sql('sum(persons_injured)', 'count(persons_injured)', 3)} AS avg_injured_per_collision
FROM clean_collisions GROUP BY borough"""

COLLISIONS_MONTHLY_SQL = f"""WITH {CLEAN_COLLISIONS_CTES}
SELECT year, month, count(*) AS collisions, CAST(sum(persons_injured) AS BIGINT) AS injured,
       CAST(sum(persons_killed) AS BIGINT) AS killed
FROM clean_collisions GROUP BY year, month"""

COLLISION_CORRIDORS_SQL = f"""WITH {CLEAN_COLLISIONS_CTES}
SELECT borough, on_street_name, count(*) AS collisions FROM clean_collisions
WHERE on_street_name IS NOT NULL GROUP BY borough, on_street_name HAVING count(*) >= 50
ORDER BY collisions DESC, borough ASC NULLS LAST, on_street_name ASC NULLS LAST LIMIT 20"""

CORRIDOR_RANK_BY_BOROUGH_SQL = f"""WITH {CLEAN_COLLISIONS_CTES},
streets AS (
  SELECT borough, on_street_name, count(*) AS collisions FROM clean_collisions
  WHERE on_street_name IS NOT NULL GROUP BY borough, on_street_name
)
SELECT * FROM (
  SELECT borough, on_street_name, collisions,
         CAST(rank() OVER (PARTITION BY borough ORDER BY collisions DESC) AS INTEGER) AS rank
  FROM streets) WHERE rank <= 5"""

COLLISION_RATE_SQL = f"""WITH {CLEAN_COLLISIONS_CTES}, {POPULATION_SQL},
totals AS (SELECT borough, count(*) AS total_collisions FROM clean_collisions GROUP BY borough)
SELECT t.borough, t.total_collisions, p.population,
       {round_half_up_sql('t.total_collisions * 100000', 'p.population', 2)} AS collisions_per_100k
FROM totals t JOIN population p ON t.borough = p.borough"""

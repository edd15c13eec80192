"""Cross-dataset borough profile: requests, traffic, collisions and rates.

Each dataset is aggregated to one row per canonical borough first; the three
aggregates (at most five rows each) are then joined to the five-borough list,
so no fact table is ever joined to another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.catalog import BOROUGH_POPULATION, BOROUGHS
from civicspark.functions.numeric import round_half_up_ratio, round_half_up_sql
from civicspark.plans.cleaning import (
    CLEAN_COLLISIONS_CTES,
    CLEAN_REQUESTS_CTES,
    CLEAN_TRAFFIC_CTES,
)
from civicspark.plans.collisions import cleaned_collisions_from, population_table
from civicspark.plans.requests import cleaned_requests_from
from civicspark.plans.traffic import cleaned_traffic_from


def borough_profile(
    requests: DataFrame,
    traffic: DataFrame,
    collisions: DataFrame,
    population: dict[str, int] = BOROUGH_POPULATION,
    per: int = 100_000,
) -> DataFrame:
    """One row per canonical borough with requests, traffic volume, collisions,
    injuries and collisions per ``per`` residents. A borough without rows gets
    zeros (rate 0.0); other borough values are left out."""
    spark = requests.sparkSession
    five = list(BOROUGHS)
    req = requests.where(F.col("borough").isin(five)).groupBy("borough").agg(
        F.count(F.lit(1)).alias("requests")
    )
    trf = traffic.where(F.col("borough").isin(five)).groupBy("borough").agg(
        F.sum("volume").alias("traffic_volume")
    )
    col = collisions.where(F.col("borough").isin(five)).groupBy("borough").agg(
        F.count(F.lit(1)).alias("collisions"), F.sum("persons_injured").alias("injured")
    )
    spine = population_table(spark, {b: population.get(b, 0) for b in five})
    # Each aggregate holds at most one row per listed borough.
    joined = (
        spine.join(F.broadcast(req), "borough", "left")
        .join(F.broadcast(trf), "borough", "left")
        .join(F.broadcast(col), "borough", "left")
    )
    filled = joined.select(
        "borough",
        "population",
        F.coalesce("requests", F.lit(0).cast("bigint")).alias("requests"),
        F.coalesce("traffic_volume", F.lit(0).cast("bigint")).alias("traffic_volume"),
        F.col("collisions").isNull().alias("_no_collisions"),
        F.coalesce("collisions", F.lit(0).cast("bigint")).alias("collisions"),
        F.col("injured"),
    ).withColumn("_scaled", F.col("collisions") * F.lit(per))
    return filled.select(
        "borough",
        "requests",
        "traffic_volume",
        "collisions",
        F.when(F.col("_no_collisions"), F.lit(0).cast("bigint")).otherwise(F.col("injured")).alias("injured"),
        F.coalesce(round_half_up_ratio("_scaled", "population", 2), F.lit(0.0)).alias("collisions_per_100k"),
    ).orderBy("borough")


def run_borough_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_profile(
        cleaned_requests_from(spark, data_dir),
        cleaned_traffic_from(spark, data_dir),
        cleaned_collisions_from(spark, data_dir),
    )


_FIVE_SQL = "five(borough, population) AS (VALUES " + ", ".join(
    f"('{b}', CAST({BOROUGH_POPULATION[b]} AS BIGINT))" for b in BOROUGHS
) + ")"

# Reference SQL (DuckDB) over the raw tables.
BOROUGH_PROFILE_SQL = f"""WITH {CLEAN_REQUESTS_CTES}, {CLEAN_TRAFFIC_CTES}, {CLEAN_COLLISIONS_CTES}, {_FIVE_SQL},
r AS (SELECT borough, count(*) AS requests FROM clean_requests GROUP BY borough),
t AS (SELECT borough, CAST(sum(volume) AS BIGINT) AS traffic_volume FROM clean_traffic GROUP BY borough),
c AS (SELECT borough, count(*) AS collisions, CAST(sum(persons_injured) AS BIGINT) AS injured
      FROM clean_collisions GROUP BY borough)
SELECT f.borough, coalesce(r.requests, 0) AS requests, coalesce(t.traffic_volume, 0) AS traffic_volume,
       coalesce(c.collisions, 0) AS collisions,
       CASE WHEN c.collisions IS NULL THEN CAST(0 AS BIGINT) ELSE c.injured END AS injured,
       coalesce({round_half_up_sql('coalesce(c.collisions, 0) * 100000', 'f.population', 2)}, 0.0) AS collisions_per_100k
FROM five f LEFT JOIN r ON r.borough = f.borough LEFT JOIN t ON t.borough = f.borough
LEFT JOIN c ON c.borough = f.borough"""

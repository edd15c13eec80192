"""The borough of collisions reported without one, from the requests mapped around the crash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.catalog import COLLISIONS_SPEC
from civicspark.functions.names import canonical_borough, is_known_borough
from civicspark.functions.parsing import parse_date, parse_double
from civicspark.operators.dedup import keep_one_per_key
from civicspark.plans.cleaning import (
    CleanedTable,
    canonical_borough_sql,
    double_sql,
    known_borough_sql,
    timestamp_sql,
    write_cleaned,
)
from civicspark.sources.sinks import write_table
from civicspark.storage import fresh_dir
from civicspark.tables import read_table

#: Cells per degree of latitude and longitude.
CELLS_PER_DEGREE = 100


def map_cell() -> Column:
    """The map cell of a raw row; NULL if a coordinate is missing, 0 or no number."""
    lat, lon = parse_double("latitude"), parse_double("longitude")
    cell = F.struct(F.floor(lat * CELLS_PER_DEGREE).alias("y"), F.floor(lon * CELLS_PER_DEGREE).alias("x"))
    return F.when((lat != 0) & (lon != 0), cell)


def boroughs_by_cell(mapped: DataFrame) -> DataFrame:
    """``cell, found, requests``: the borough that most requests in a map cell name, ties to the smaller name."""
    named = mapped.where(F.col("unique_key").isNotNull() & is_known_borough("borough")).select(
        map_cell().alias("cell"), canonical_borough("borough").alias("found"), "unique_key"
    )
    votes = named.where("cell IS NOT NULL").distinct().groupBy("cell", "found").agg(F.count("*").alias("requests"))
    best = F.min(F.struct((-F.col("requests")).alias("fewer"), "found", "requests")).alias("best")
    return votes.groupBy("cell").agg(best).select("cell", "best.found", "best.requests")


def names_no_borough() -> Column:
    return F.coalesce(F.trim("borough") == "", F.lit(True))


def recover_boroughs(collisions: DataFrame, cells: DataFrame) -> DataFrame:
    """``(collision_id, crash_date, borough, requests)`` of raw collisions that name no borough.

    ``borough`` is NULL and ``requests`` 0 where no request lies in the cell.
    Collisions whose date isn't valid are left out.
    """
    lost = collisions.where(names_no_borough()).select("collision_id", parse_date("crash_date").alias("crash_date"), map_cell().alias("cell"))
    once = keep_one_per_key(lost.where("crash_date IS NOT NULL").select("*", "cell.*"), "collision_id")
    return once.join(cells, "cell", "left").select(
        "collision_id", "crash_date", F.col("found").alias("borough"), F.coalesce("requests", F.lit(0)).cast("long").alias("requests")
    )


def write_recovered_collisions(spark: SparkSession, collisions: DataFrame, cells: DataFrame, table_path: str) -> CleanedTable:
    """Write the cleaned collisions, those with a recovered borough included."""
    lost = names_no_borough()
    known = collisions.where(~lost)
    found = collisions.where(lost).withColumn("cell", map_cell()).join(cells, "cell")
    filled = found.withColumn("borough", F.col("found")).select(*collisions.columns)
    return write_cleaned(known.union(filled), COLLISIONS_SPEC, table_path, overwrite=True)


def run_collision_borough_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover what the requests filed through the map allow, and write the completed collisions table."""
    collisions = read_table(spark, data_dir, "collisions")
    cells = spark.read.parquet(
        write_table(boroughs_by_cell(read_table(spark, data_dir, "mapped_requests")), fresh_dir(spark, "cell-boroughs"))
    )
    write_recovered_collisions(spark, collisions, cells, fresh_dir(spark, "recovered-collisions"))
    return recover_boroughs(collisions, cells)


def _cell_sql(c: str) -> str:
    return f"CASE WHEN {double_sql('latitude')} != 0 AND {double_sql('longitude')} != 0 THEN floor({double_sql(c)} * {CELLS_PER_DEGREE}) END"


# Reference SQL (DuckDB).
COLLISION_BOROUGH_RECOVERY_SQL = f"""
WITH votes AS (
  SELECT {_cell_sql('latitude')} AS y, {_cell_sql('longitude')} AS x, {canonical_borough_sql('borough')} AS borough,
         count(DISTINCT unique_key) AS requests
  FROM mapped_requests WHERE {known_borough_sql('borough')} AND unique_key IS NOT NULL GROUP BY 1, 2, 3
),
best AS (SELECT * FROM votes QUALIFY row_number() OVER (PARTITION BY y, x ORDER BY requests DESC, borough) = 1),
lost AS (
  SELECT DISTINCT collision_id, CAST({timestamp_sql('crash_date')} AS DATE) AS crash_date,
         {_cell_sql('latitude')} AS y, {_cell_sql('longitude')} AS x
  FROM collisions WHERE coalesce(trim(borough, ' '), '') = ''
)
SELECT collision_id, crash_date, best.borough, coalesce(requests, 0) AS requests
FROM lost LEFT JOIN best USING (y, x) WHERE crash_date IS NOT NULL"""

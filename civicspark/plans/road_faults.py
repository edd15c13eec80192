"""Collisions close to a road fault that was already reported and still open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.functions.geo import EARTH_RADIUS_M, cells_within, great_circle_m, grid_cell
from civicspark.plans.cleaning import CLEAN_COLLISIONS_CTES, CLEAN_REQUESTS_CTES, clean_collisions, clean_requests
from civicspark.tables import read_table

#: Request types, in lower case, that report a fault of the road itself.
ROAD_FAULTS = ("street condition", "pothole", "street light out", "traffic signal fault")


def is_road_fault(complaint_type: str) -> Column:
    return F.lower(F.trim(complaint_type)).isin(*ROAD_FAULTS)


def road_faults_near_collisions(collisions: DataFrame, requests: DataFrame, within_m: float = 200.0) -> DataFrame:
    """``(collision_id, crash_date, open_faults, nearest_m)`` of cleaned collisions with an open fault ``within_m`` metres.

    A fault is open from the day it was reported to the day it was closed. Rows
    without coordinates, or with a coordinate of 0, are left out. Points
    meet only in the grid cells around them. Faults at one place with equal
    days are counted first and compared once, and Spark splits the cells
    that hold very many rows.
    """
    located = "latitude != 0 AND longitude != 0"
    faults = requests.where(located).where(is_road_fault("complaint_type")).groupBy(
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        F.to_date("created_date").alias("opened"), F.to_date("closed_date").alias("closed"),
    ).agg(F.count("*").alias("faults"))
    size = 2 * within_m
    crashes = collisions.where(located).select("collision_id", "crash_date", "latitude", "longitude")
    crashes = crashes.withColumn("cell", grid_cell(F.col("latitude"), F.col("longitude"), size))
    faults = faults.withColumn("cell", F.explode(cells_within(F.col("lat"), F.col("lon"), size, within_m)))
    metres = great_circle_m(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    is_open = (F.col("opened") <= F.col("crash_date")) & (F.col("closed").isNull() | (F.col("closed") >= F.col("crash_date")))
    near = crashes.join(faults, "cell").where(is_open).withColumn("metres", metres).where(F.col("metres") <= within_m)
    return near.groupBy("collision_id", "crash_date").agg(
        F.sum("faults").alias("open_faults"), F.min("metres").alias("nearest_m")
    )


def run_road_faults_near_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return road_faults_near_collisions(
        clean_collisions(read_table(spark, data_dir, "collisions")), clean_requests(read_table(spark, data_dir, "service_requests"))
    )


# Reference SQL (DuckDB): every collision against every fault.
ROAD_FAULTS_NEAR_COLLISIONS_SQL = f"""
WITH {CLEAN_COLLISIONS_CTES}, {CLEAN_REQUESTS_CTES},
near AS (
  SELECT c.collision_id, c.crash_date, {2 * EARTH_RADIUS_M} * asin(sqrt(
           sin(radians(r.latitude - c.latitude) / 2) ** 2
           + cos(radians(c.latitude)) * cos(radians(r.latitude)) * sin(radians(r.longitude - c.longitude) / 2) ** 2)) AS metres
  FROM clean_collisions c JOIN clean_requests r
    ON CAST(r.created_date AS DATE) <= c.crash_date AND (r.closed_date IS NULL OR CAST(r.closed_date AS DATE) >= c.crash_date)
  WHERE lower(trim(r.complaint_type, ' ')) IN {ROAD_FAULTS}
    AND c.latitude != 0 AND c.longitude != 0 AND r.latitude != 0 AND r.longitude != 0
)
SELECT collision_id, crash_date, count(*) AS open_faults, min(metres) AS nearest_m
FROM near WHERE metres <= 200 GROUP BY ALL"""

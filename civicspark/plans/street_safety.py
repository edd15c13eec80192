"""Collisions, traffic and road faults of every street, to decide which to rebuild first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.functions.names import canonical_borough, plain_name, plain_name_sql
from civicspark.operators.conform import normalize_headers, require_columns
from civicspark.plans.cleaning import CLEAN_COLLISIONS_CTES, canonical_borough_sql, clean_collisions, integer_sql, known_borough_sql
from civicspark.plans.hotspots import street_of
from civicspark.plans.repeat_problems import all_requests
from civicspark.plans.road_faults import ROAD_FAULTS, is_road_fault
from civicspark.plans.street_traffic import STREET, street_counts
from civicspark.sources.sinks import read_table as read_versioned
from civicspark.sources.sinks import write_table
from civicspark.storage import fresh_dir
from civicspark.tables import read_table

REQUIRED = {
    "collisions": ("collision_id", "crash_date", "borough", "on_street_name", "number_of_persons_injured"),
    "traffic_counts": ("id", "direction", "boro", "street", "yr", "m", "d", "hh", "mm", "vol"),
    "requests": ("unique_key", "borough", "complaint_type", "incident_address"),
}


def street_safety(collisions: DataFrame, traffic: DataFrame, requests: DataFrame) -> DataFrame:
    """``(borough, street, collisions, injured, mean_volume, rate, road_faults)`` of every street with a collision.

    All three tables are raw. ``rate`` is collisions per vehicle of the street's mean traffic count;
    it and ``mean_volume`` are NULL where no traffic was counted. A road fault reported several times under
    one ``unique_key`` counts once. Each table is reduced to one row per street before the joins.
    A missing column is an error before any work starts.
    """
    collisions, traffic, requests = (normalize_headers(t) for t in (collisions, traffic, requests))
    for table, (name, columns) in zip((collisions, traffic, requests), REQUIRED.items()):
        require_columns(table, columns, name)
    crashes = clean_collisions(collisions).withColumn("street", plain_name("on_street_name")).where("street != ''")
    crashes = crashes.groupBy(*STREET).agg(F.count("*").alias("collisions"), F.sum("persons_injured").alias("injured"))
    volumes = street_counts(traffic).groupBy(*STREET).agg(F.avg("volume").alias("mean_volume"))
    faults = requests.where(is_road_fault("complaint_type")).select(
        "unique_key", canonical_borough("borough").alias("borough"), plain_name(street_of(F.col("incident_address"))).alias("street")
    )
    faults = faults.groupBy(*STREET).agg(F.count_distinct("unique_key").alias("road_faults"))
    return crashes.join(volumes, list(STREET), "left").join(faults, list(STREET), "left").select(
        *STREET, "collisions", "injured", "mean_volume",
        F.try_divide(F.col("collisions").cast("double"), F.col("mean_volume")).alias("rate"),
        F.coalesce("road_faults", F.lit(0).cast("long")).alias("road_faults"),
    )


def run_street_safety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report over both request feeds as a table and return it."""
    report = street_safety(
        read_table(spark, data_dir, "collisions"), read_table(spark, data_dir, "traffic_counts"),
        all_requests(spark, data_dir, *REQUIRED["requests"]),
    )
    path = fresh_dir(spark, "street-safety")
    write_table(report, path)
    return read_versioned(spark, path)


# Reference SQL (DuckDB): the three numbers of each street are looked up one by one.
_PARTS = ", ".join(integer_sql(c) for c in ("Yr", "M", "D", "HH", "MM"))
_REQUEST_COLUMNS = ", ".join(REQUIRED["requests"])
STREET_SAFETY_SQL = rf"""
WITH {CLEAN_COLLISIONS_CTES},
crashes AS (
  SELECT borough, {plain_name_sql('on_street_name')} AS street, count(*) AS collisions, CAST(sum(persons_injured) AS BIGINT) AS injured
  FROM clean_collisions GROUP BY ALL
),
counts AS (
  SELECT DISTINCT ID, Direction, {canonical_borough_sql('Boro')} AS borough, {plain_name_sql('street')} AS street,
         TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00', {_PARTS}) AS TIMESTAMP) AS started, {integer_sql('Vol')} AS volume
  FROM traffic_counts WHERE {known_borough_sql('Boro')} AND {integer_sql('HH')} < 24
),
faults AS (
  SELECT DISTINCT unique_key, {canonical_borough_sql('borough')} AS borough,
         {plain_name_sql(r"regexp_replace(regexp_replace(upper(trim(incident_address, ' ')), '\s+', ' ', 'g'), '^[0-9]+[A-Z]?(-[0-9]+)?\s', '')")} AS street
  FROM (SELECT {_REQUEST_COLUMNS} FROM service_requests UNION ALL SELECT {_REQUEST_COLUMNS} FROM mapped_requests)
  WHERE lower(trim(complaint_type, ' ')) IN {ROAD_FAULTS} AND borough IS NOT NULL
)
SELECT borough, street, collisions, injured, mean_volume, collisions / nullif(mean_volume, 0) AS rate,
       (SELECT count(unique_key) FROM faults f WHERE f.borough = c.borough AND f.street = c.street) AS road_faults
FROM (SELECT *, (SELECT avg(volume) FROM counts t WHERE t.borough = x.borough AND t.street = x.street AND volume >= 0 AND started IS NOT NULL)
      AS mean_volume FROM crashes x WHERE street != '') c"""

"""Street names of collisions and requests matched to the streets where traffic is counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.functions.names import plain_name, plain_name_sql
from civicspark.operators.similar_names import most_similar
from civicspark.plans.hotspots import street_of
from civicspark.tables import read_table


def street_name_matches(collisions: DataFrame, requests: DataFrame, traffic: DataFrame) -> DataFrame:
    """``(name, counted_street, distance)`` of every street name in raw collisions and requests.

    ``counted_street`` is the name in ``traffic`` with the fewest edits, at most 2 and with the same
    digits. Case and spacing don't matter.
    """
    streets = collisions.select(plain_name("on_street_name").alias("name")).union(
        requests.select(plain_name(street_of(F.col("incident_address"))))
    )
    counted = traffic.select(plain_name("street").alias("street"))
    return most_similar(streets.where("name != ''"), counted.where("street != ''")).withColumnRenamed("match", "counted_street")


def run_street_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return street_name_matches(*(read_table(spark, data_dir, t) for t in ("collisions", "service_requests", "traffic_counts")))


# Reference SQL (DuckDB): every name against every counted street.
STREET_NAME_MATCHES_SQL = rf"""
WITH raw AS (
  SELECT on_street_name AS name FROM collisions UNION
  SELECT regexp_replace(regexp_replace(upper(trim(incident_address, ' ')), '\s+', ' ', 'g'), '^[0-9]+[A-Z]?(-[0-9]+)?\s', '') FROM service_requests
),
names AS (SELECT DISTINCT {plain_name_sql('name')} AS name FROM raw),
counted AS (SELECT DISTINCT {plain_name_sql('street')} AS counted_street FROM traffic_counts),
near AS (
  SELECT name, counted_street, CAST(levenshtein(name, counted_street) AS INTEGER) AS distance
  FROM names JOIN counted ON regexp_replace(name, '[^0-9]', '', 'g') = regexp_replace(counted_street, '[^0-9]', '', 'g')
  WHERE counted_street != '' AND levenshtein(name, counted_street) <= 2
)
SELECT name, n.counted_street, n.distance
FROM names LEFT JOIN (SELECT * FROM near QUALIFY row_number() OVER (PARTITION BY name ORDER BY distance, counted_street) = 1) n USING (name)
WHERE name != ''"""

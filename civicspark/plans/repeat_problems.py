"""Problems that keep coming back: the same type of request at the same address, again within 30 days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.functions.names import canonical_borough, plain_name, plain_name_sql
from civicspark.functions.parsing import parse_timestamp
from civicspark.operators.episodes import episodes
from civicspark.plans.cleaning import canonical_borough_sql, timestamp_sql
from civicspark.tables import read_table

PROBLEM = ("borough", "address", "complaint_type")
_COLUMNS = ("unique_key", "created_date", "borough", "complaint_type", "incident_address")
FEEDS = ("service_requests", "mapped_requests")


def all_requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The columns of the general feed and of the requests filed through the map."""
    general, mapped = (read_table(spark, data_dir, table).select(*columns) for table in FEEDS)
    return general.union(mapped)


def repeat_problems(raw: DataFrame, within_hours: int = 720) -> DataFrame:
    """``(borough, address, complaint_type, first_opened, last_opened, requests)`` of every problem that came back.

    Each request of an episode was opened at most ``within_hours`` after the one before. Re-sent rows and
    later versions of a request are one request, opened at the earliest time they name.
    """
    named = raw.select(
        "unique_key", parse_timestamp("created_date").alias("opened"), canonical_borough("borough").alias("borough"),
        plain_name("incident_address").alias("address"), plain_name("complaint_type").alias("complaint_type"),
    ).dropna()
    requests = named.groupBy("unique_key", *PROBLEM).agg(F.min("opened").alias("opened"))
    return episodes(requests, PROBLEM, "opened", within_hours).where("events > 1").select(
        *PROBLEM, F.col("first").alias("first_opened"), F.col("last").alias("last_opened"), F.col("events").alias("requests")
    )


def run_repeat_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_problems(all_requests(spark, data_dir, *_COLUMNS))


# Reference SQL (DuckDB): every request is compared with the one before.
REPEAT_PROBLEMS_SQL = f"""
WITH named AS (
  SELECT unique_key, {timestamp_sql('created_date')} AS opened, {canonical_borough_sql('borough')} AS borough,
         {plain_name_sql('incident_address')} AS address, {plain_name_sql('complaint_type')} AS complaint_type
  FROM (SELECT {', '.join(_COLUMNS)} FROM service_requests UNION ALL SELECT {', '.join(_COLUMNS)} FROM mapped_requests)
  WHERE borough IS NOT NULL
),
requests AS (
  SELECT unique_key, borough, address, complaint_type, min(opened) AS opened FROM named
  WHERE unique_key IS NOT NULL AND opened IS NOT NULL AND address IS NOT NULL AND complaint_type IS NOT NULL GROUP BY ALL
),
marked AS (
  SELECT *, coalesce(opened > lag(opened) OVER problem + INTERVAL 720 HOURS, true)::INT AS begins
  FROM requests WINDOW problem AS (PARTITION BY borough, address, complaint_type ORDER BY opened, unique_key)
),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY borough, address, complaint_type ORDER BY opened, unique_key) AS episode FROM marked
)
SELECT borough, address, complaint_type, min(opened) AS first_opened, max(opened) AS last_opened, count(*) AS requests
FROM numbered GROUP BY borough, address, complaint_type, episode HAVING count(*) > 1"""

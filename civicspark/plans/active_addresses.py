"""How many different addresses sent requests, estimated from small daily summaries.

A summary is a HyperLogLog sketch of the addresses of one borough and day. Summaries
are stored once and merged for any period, so a question about a year reads
a few hundred small rows instead of its requests. With ``LG_BUCKETS`` of 14
the standard error is 0.8%.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.catalog import BOROUGH_POPULATION
from civicspark.functions.names import canonical_borough, is_known_borough, plain_name, plain_name_sql
from civicspark.functions.parsing import parse_date
from civicspark.plans.cleaning import canonical_borough_sql, known_borough_sql, timestamp_sql
from civicspark.plans.repeat_problems import all_requests
from civicspark.sources.sinks import write_table
from civicspark.storage import fresh_dir

#: Logarithm to base 2 of the buckets of a sketch.
LG_BUCKETS = 14
_COLUMNS = ("borough", "created_date", "incident_address")


def daily_addresses(raw: DataFrame) -> DataFrame:
    """``(borough, day, addresses)``: a sketch of the different addresses per borough and day of opening.

    Rows outside the five boroughs, without an address or without a valid date are left out.
    """
    named = raw.where(is_known_borough("borough")).select(
        canonical_borough("borough").alias("borough"), parse_date("created_date").alias("day"), plain_name("incident_address").alias("address")
    )
    return named.where("day IS NOT NULL AND address != ''").groupBy("borough", "day").agg(
        F.hll_sketch_agg("address", F.lit(LG_BUCKETS)).alias("addresses")
    )


def addresses_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``(borough, addresses)``: about how many different addresses sent requests from ``first`` to ``last``."""
    within = summaries.where(F.col("day").between(first, last))
    return within.groupBy("borough").agg(F.hll_sketch_estimate(F.hll_union_agg("addresses")).alias("addresses"))


def active_addresses(summaries: DataFrame, months: int = 12) -> DataFrame:
    """``(borough, month, addresses)``: the same for the ``months`` calendar months that end with each month.

    Every borough has a row for every month from the first to the last with a request; 0 if there were none.
    """
    monthly = summaries.groupBy("borough", F.trunc("day", "month").alias("month")).agg(F.hll_union_agg("addresses").alias("addresses"))
    reached = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda n: F.add_months("month", n))
    estimated = monthly.select("borough", "addresses", F.explode(reached).alias("month")).groupBy("borough", "month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("addresses")).alias("addresses")
    )
    span = summaries.agg(F.trunc(F.min("day"), "month").alias("first"), F.trunc(F.max("day"), "month").alias("last")).where("first IS NOT NULL")
    boroughs = F.explode(F.array(*map(F.lit, BOROUGH_POPULATION))).alias("borough")
    every = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")).select(boroughs, "month")
    return every.join(estimated, ["borough", "month"], "left").select(
        "borough", F.date_format("month", "yyyy-MM").alias("month"), F.coalesce("addresses", F.lit(0)).cast("long").alias("addresses")
    )


def run_active_addresses_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily summaries of both request feeds and answer from them, month by month."""
    path = write_table(daily_addresses(all_requests(spark, data_dir, *_COLUMNS)), fresh_dir(spark, "daily-addresses"))
    return active_addresses(spark.read.parquet(path))


# Exact numbers (DuckDB), which the estimates may miss by 5%.
ACTIVE_ADDRESSES_SQL = f"""
WITH active AS (
  SELECT DISTINCT {canonical_borough_sql('borough')} AS borough, {plain_name_sql('incident_address')} AS address,
         CAST(date_trunc('month', {timestamp_sql('created_date')}) AS DATE) AS month
  FROM (SELECT {', '.join(_COLUMNS)} FROM service_requests UNION ALL SELECT {', '.join(_COLUMNS)} FROM mapped_requests)
  WHERE {known_borough_sql('borough')}
),
found AS (SELECT * FROM active WHERE month IS NOT NULL AND address != ''),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM found),
boroughs AS (SELECT unnest({list(BOROUGH_POPULATION)}) AS borough)
SELECT b.borough, strftime(m.month, '%Y-%m') AS month, count(DISTINCT address) AS addresses
FROM months m CROSS JOIN boroughs b LEFT JOIN found f
  ON f.borough = b.borough AND f.month <= m.month AND f.month > m.month - INTERVAL 12 MONTH
GROUP BY ALL"""

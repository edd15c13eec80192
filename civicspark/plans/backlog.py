"""Open requests of every agency, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicspark.plans.cleaning import CLEAN_REQUESTS_CTES, clean_requests
from civicspark.tables import read_table


def open_requests_daily(clean: DataFrame) -> DataFrame:
    """``(agency, day, opened, closed, open)`` for every day from an agency's first request to the last one of any agency.

    ``open`` counts the requests opened up to that day and not closed by its end. Requests
    closed before they were opened are left out; those without an agency are a group of their own.
    Every request becomes an opening and a closing, which are counted per day before any shuffle.
    """
    valid = clean.where("closed_date IS NULL OR closed_date >= created_date")
    events = F.inline(F.array(*(
        F.struct(F.to_date(time).alias("day"), F.lit(opened).alias("opened"), F.lit(1 - opened).alias("closed"))
        for time, opened in (("created_date", 1), ("closed_date", 0))
    )))
    sums = [F.sum(c).alias(c) for c in ("opened", "closed")]
    daily = valid.select("agency", events).where("day IS NOT NULL").groupBy("agency", "day").agg(*sums)
    spans = daily.where("opened > 0").groupBy("agency").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    latest = F.max("last").over(Window.partitionBy())  # over one row per agency
    calendar = spans.select("agency", F.sequence("first", latest).alias("days")).select(
        "agency", F.explode("days").alias("day"), F.lit(0).alias("opened"), F.lit(0).alias("closed"), F.lit(True).alias("shown")
    )
    filled = calendar.unionByName(daily, allowMissingColumns=True).groupBy("agency", "day").agg(*sums, F.max("shown").alias("shown"))
    so_far = Window.partitionBy("agency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.where("shown").select("agency", "day", "opened", "closed", F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open"))


def run_open_requests_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_requests_daily(clean_requests(read_table(spark, data_dir, "service_requests")))


# Reference SQL (DuckDB): the requests of every day are counted anew.
OPEN_REQUESTS_DAILY_SQL = f"""
WITH {CLEAN_REQUESTS_CTES},
valid AS (
  SELECT agency, CAST(created_date AS DATE) AS opened, CAST(closed_date AS DATE) AS closed
  FROM clean_requests WHERE closed_date IS NULL OR closed_date >= created_date
),
days AS (
  SELECT agency, CAST(unnest(generate_series(min(opened), (SELECT max(opened) FROM valid), INTERVAL 1 DAY)) AS DATE) AS day
  FROM valid GROUP BY agency
)
SELECT d.agency, d.day, count(*) FILTER (opened = day) AS opened, count(*) FILTER (closed = day) AS closed,
       count(*) FILTER (opened <= day AND coalesce(closed > day, true)) AS open
FROM days d JOIN valid v ON d.agency IS NOT DISTINCT FROM v.agency GROUP BY ALL"""

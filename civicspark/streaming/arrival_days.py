"""Running counts per borough and opening day that forget finished days and lose no late record.

Records mostly arrive in the order of their opening. A day is finished once records opened more
than ``OPEN_DAYS`` days later have arrived; its count is then final and leaves the running
state, which holds a few days per borough however long the stream runs. A record of a finished day
is late: it goes to a table of its own, and readers add both.

The state after a micro-batch is a small table in the sink, so a restarted query
goes on from the last complete one, and a replayed micro-batch starts from the same state as before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicspark.functions.names import canonical_borough
from civicspark.functions.parsing import parse_date
from civicspark.plans.cleaning import canonical_borough_sql, timestamp_sql
from civicspark.streaming.sinks import BatchFolderSink, batch_folders

OPEN_DAYS = 7
COUNTS_SCHEMA = "borough string, day date, records bigint, finished boolean"


def _opened(raw: DataFrame) -> tuple[Column, Column]:
    return canonical_borough("borough").alias("borough"), parse_date("created_date").alias("day")


class ArrivalDays:
    """A ``foreachBatch`` sink for raw service requests: counts of open days, of finished days, and late records."""

    def __init__(self, root: str, open_days: int = OPEN_DAYS) -> None:
        self.counts, self.late = BatchFolderSink(f"{root}/counts"), BatchFolderSink(f"{root}/late")
        self.open_days = open_days

    def write(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = [path for i, path in batch_folders(spark, self.counts.root) if i < batch_id]
        running = spark.read.schema(COUNTS_SCHEMA).parquet(before[-1]) if before else spark.createDataFrame([], COUNTS_SCHEMA)
        running = running.where("NOT finished").select("borough", "day", "records")
        newest = running.agg(F.max("day")).first()[0]

        borough, day = _opened(batch)
        is_late = F.coalesce(day < F.date_sub(F.lit(newest).cast("date"), self.open_days), F.lit(False))
        valid = batch.where(F.col("borough").isNotNull() & day.isNotNull())
        self.late.write(valid.where(is_late), batch_id)
        arrived = valid.where(~is_late).groupBy(borough, day).agg(F.count("*").alias("records"))
        counts = running.union(arrived).groupBy("borough", "day").agg(F.sum("records").alias("records"))
        latest = F.max("day").over(Window.partitionBy())  # over one row per borough and day
        self.counts.write(counts.withColumn("finished", F.col("day") < F.date_sub(latest, self.open_days)), batch_id)


def late_records(spark: SparkSession, root: str, schema) -> DataFrame:
    """The records that arrived after their day was finished, as they were sent."""
    paths = [path for _, path in batch_folders(spark, f"{root}/late")]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def records_by_day(spark: SparkSession, root: str, schema) -> DataFrame:
    """``(borough, day, records)`` of all records so far, the late ones included.

    Rows without a borough or a valid opening date are left out; repeats and later versions count.
    """
    paths = [path for _, path in batch_folders(spark, f"{root}/counts")]
    if not paths:
        return spark.createDataFrame([], "borough string, day date, records bigint")
    final = spark.read.schema(COUNTS_SCHEMA).parquet(*paths).where("finished")
    still_open = spark.read.schema(COUNTS_SCHEMA).parquet(paths[-1]).where("NOT finished")
    late = late_records(spark, root, schema)
    late = late.groupBy(*_opened(late)).agg(F.count("*").alias("records"))
    known = final.union(still_open).drop("finished").union(late)
    return known.groupBy("borough", "day").agg(F.sum("records").alias("records"))


# Reference SQL (DuckDB): the whole table counted at once.
ARRIVALS_BY_DAY_SQL = f"""
SELECT {canonical_borough_sql('borough')} AS borough, CAST({timestamp_sql('created_date')} AS DATE) AS day, count(*) AS records
FROM service_requests WHERE borough IS NOT NULL AND {timestamp_sql('created_date')} IS NOT NULL GROUP BY ALL"""

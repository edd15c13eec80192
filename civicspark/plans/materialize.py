"""Writing cleaned tables: a plain columnar copy and a year-partitioned copy.

The year-partitioned layout puts each year's rows in their own folder, so a
read filtered on ``year`` lists and opens only that year's files (partition
pruning), which keeps yearly reports cheap however many years accumulate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.plans.cleaning import (
    CLEAN_COLLISIONS_SQL,
    CLEAN_REQUESTS_SQL,
    clean_collisions,
    clean_requests,
)
from civicspark.sources.sinks import write_table
from civicspark.storage import fresh_dir
from civicspark.tables import read_table

PARTITIONED_COLLISION_COLUMNS = (
    "collision_id", "crash_date", "borough", "persons_injured", "persons_killed", "year", "month",
)


def write_and_read_back(df: DataFrame, table_path: str, overwrite: bool = False) -> DataFrame:
    """Write ``df`` as a columnar table with completion marker and return the
    folder read back with the original schema."""
    path = write_table(df, table_path, overwrite=overwrite)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_by_year(df: DataFrame, table_path: str, overwrite: bool = False) -> str:
    """Write ``df`` partitioned by ``year``; returns the written version's path."""
    return write_table(df, table_path, overwrite=overwrite, partition_by=("year",))


def read_by_year(spark: SparkSession, path: str, schema, year: int | None = None) -> DataFrame:
    """Read a year-partitioned table, optionally one year (only its folder is read)."""
    df = spark.read.schema(schema).parquet(path)
    if year is not None:
        df = df.where(F.col("year") == F.lit(year))
    return df.select(*schema.fieldNames())


def run_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = clean_requests(read_table(spark, data_dir, "service_requests"))
    return write_and_read_back(cleaned, fresh_dir(spark, "requests-parquet"))


def run_partitioned_clean_write(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = clean_collisions(read_table(spark, data_dir, "collisions")).select(
        *PARTITIONED_COLLISION_COLUMNS
    )
    path = write_by_year(cleaned, fresh_dir(spark, "collisions-by-year"))
    return read_by_year(spark, path, cleaned.schema)


# Reference SQL (DuckDB) of the tables read back.
PARQUET_SINK_SQL = CLEAN_REQUESTS_SQL
PARTITIONED_CLEAN_WRITE_SQL = (
    f"SELECT {', '.join(PARTITIONED_COLLISION_COLUMNS)} FROM ({CLEAN_COLLISIONS_SQL})"
)

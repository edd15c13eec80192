"""Access to the raw tables of a data folder.

A data folder holds one Parquet table per raw dataset, named
``<table>.parquet``: ``service_requests``, ``request_refresh``,
``traffic_counts``, ``collisions`` and ``landed_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Scan one raw table; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")

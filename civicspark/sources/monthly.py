"""Tables kept by month, of which a write replaces single months.

A *store* is a folder with tables that change together. Each write adds a version:

    <store>/<table>/version=2/year=2024/month=5/...   the new rows of the months it replaces
    <store>/commits/version=2/...                     which months of which tables it replaces

The commit is written last and makes all of the version's months count at once. An interrupted
write leaves rows without a commit, which are never read. Nothing is deleted.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark import storage

_COMMIT = "table string, year int, month int"


def next_version(spark: SparkSession, store: str) -> int:
    """A version number that no write has used, finished or not."""
    used = [name for table in storage.list_dirs(spark, store) for name in storage.list_dirs(spark, f"{store}/{table}")]
    return 1 + max((int(name.removeprefix("version=")) for name in used if name.startswith("version=")), default=0)


def write_months(rows: DataFrame, store: str, table: str, version: int) -> DataFrame:
    """Write the new rows of the months that ``version`` replaces; returns them as written.

    Large months are split over several files.
    """
    path = f"{store}/{table}/version={version}"
    rows.hint("rebalance", "year", "month").write.partitionBy("year", "month").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def commit(spark: SparkSession, store: str, version: int, months: dict[str, DataFrame]) -> None:
    """Let the months ``(year, month)`` of each table in ``months`` count as ``version`` wrote them, empty ones included."""
    parts = [m.select(F.lit(table).alias("table"), "year", "month").distinct() for table, m in months.items()]
    reduce(DataFrame.union, parts).coalesce(1).write.parquet(f"{store}/commits/version={version}")


def read_months(spark: SparkSession, store: str, table: str, schema: str, only: DataFrame | None = None) -> DataFrame:
    """The current rows of a table, or of its months that ``only`` lists as ``(year, month)``.

    The driver learns the version of each month, one row per month of the calendar, and
    the scan opens no other folders.
    """
    wanted = None if only is None else {tuple(m) for m in only.select("year", "month").distinct().collect()}
    latest: dict[tuple[int, int], int] = {}
    folders = [f"{store}/commits/{name}" for name in storage.list_dirs(spark, f"{store}/commits")]
    complete = [f for f in folders if storage.is_complete(spark, f)]
    if complete:
        commits = spark.read.option("basePath", f"{store}/commits").schema(f"{_COMMIT}, version int").parquet(*complete)
        newest = commits.where(F.col("table") == table).groupBy("year", "month").agg(F.max("version"))
        latest = {(year, month): version for year, month, version in newest.collect()}
    by_version = defaultdict(list)
    for (year, month), version in latest.items():
        if wanted is None or (year, month) in wanted:
            by_version[version].append(100 * year + month)
    if not by_version:
        return spark.createDataFrame([], schema)
    month = 100 * F.col("year") + F.col("month")
    current = [(F.col("version") == version) & month.isin(months) for version, months in by_version.items()]
    rows = spark.read.schema(f"{schema}, version int").parquet(f"{store}/{table}")
    columns = spark.createDataFrame([], schema).columns
    return rows.where(reduce(lambda a, b: a | b, current)).select(*columns)

"""Columnar table sinks with completion markers.

Tables are written as versioned folders (see ``civicspark.storage``): each
write goes to a new version subfolder, and readers see the highest version
that carries Spark's ``_SUCCESS`` marker. A write into a table that already
holds a complete version fails unless ``overwrite=True``, in which case the
new version supersedes the old one; no existing file is touched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from civicspark import storage


class TableExistsError(RuntimeError):
    """The target table already holds a complete copy."""


def write_table(
    df: DataFrame,
    table_path: str,
    overwrite: bool = False,
    partition_by: Sequence[str] = (),
) -> str:
    """Write ``df`` as the next version of ``table_path``; return that version's path.

    ``partition_by`` lays rows out in one folder per value (``year=2021/``...),
    so reads filtered on those columns open only their own folders.
    """
    spark = df.sparkSession
    if not overwrite and storage.current_version(spark, table_path) is not None:
        raise TableExistsError(f"{table_path} already holds a complete table")
    path = storage.next_version(spark, table_path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current complete version of a table folder."""
    path = storage.current_version(spark, table_path)
    if path is None:
        raise FileNotFoundError(f"{table_path} holds no complete table")
    return spark.read.parquet(path)


def written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder and read back.

    Cuts the lineage: later reads survive lost executors and repeat no work.
    """
    path = storage.fresh_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def has_table(spark: SparkSession, table_path: str) -> bool:
    return storage.current_version(spark, table_path) is not None

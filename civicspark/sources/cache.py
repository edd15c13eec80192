"""Loading a catalog dataset by name through a two-tier cache.

Tiers, in order: the columnar copy (``<root>/<dataset>.parquet``), the landed
JSON lines (``<root>/<dataset>.jsonl``), and finally a fetch. A tier is a hit
only when it holds a complete version (``_SUCCESS`` present), so a folder left
by an interrupted run is never taken for a cache. Whatever tier supplies the
data, the columnar copy is written first and the rows returned are always
read back from it, conformed to the requested schema. The copy holds every
field of the records, also those that its first reader did not ask for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from civicspark import storage
from civicspark.catalog import api_dataset
from civicspark.sources import jsonl
from civicspark.sources.sinks import has_table, read_table, write_table


def columnar_folder(root: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/{dataset}.parquet"


def conform_to(df: DataFrame, schema: StructType) -> DataFrame:
    """The fields of ``schema`` in its order and types; absent ones are NULL."""
    present = jsonl.columns_by_field(df)
    return df.select(*[present.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_cached(
    spark: SparkSession,
    dataset: str,
    schema: StructType | str | None,
    root: str,
    fetch: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Rows of ``dataset`` as ``schema``, through the cache under ``root``.

    Without ``schema``, every field of the records is a text column.

    ``fetch`` returns landing lines ``(dataset, page_offset, line_no,
    fetched_at, record)`` of the dataset; it runs only when neither cache tier
    is complete. An unknown dataset name fails, listing the valid ones.
    """
    api_dataset(dataset)
    fields = schema if isinstance(schema, StructType) else spark.createDataFrame([], schema or StructType()).schema
    columnar = columnar_folder(root, dataset)
    if not has_table(spark, columnar):
        lines_folder = storage.current_version(spark, jsonl.dataset_folder(root, dataset))
        if lines_folder is None:
            if fetch is None:
                raise FileNotFoundError(f"{dataset}: no complete cache under {root} and no fetcher")
            lines_folder = jsonl.write_jsonl(fetch(), root, [dataset])[dataset]
        others = [n for n in jsonl.field_names(spark, lines_folder) if n not in fields.names]
        wanted = StructType([*fields, *(StructField(n, StringType()) for n in others)])
        if not wanted.names:  # a feed without records
            return spark.createDataFrame([], wanted)
        write_table(jsonl.read_records(spark, lines_folder, wanted), columnar)
    stored = read_table(spark, columnar)
    return stored if schema is None else conform_to(stored, fields)

"""Loading whole catalog datasets from the paged record API.

A load asks the feed for its number of records, lands the pages that no
complete landing batch holds yet, sets aside lines that are not JSON objects,
and caches the rest as a table. A load that stopped goes on after its last
complete batch, and a load from a complete cache fetches nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.catalog import CATALOG, api_dataset
from civicspark.sources import jsonl
from civicspark.sources.cache import load_cached
from civicspark.sources.landing import append_batch, read_landing
from civicspark.sources.paged import checked_page_size, plan_pages, scan_pages
from civicspark.sources.sinks import write_table


def land_missing_pages(
    spark: SparkSession, dataset: str, store: str, fetcher, page_size: int | None = None, pages_per_batch: int = 64
) -> None:
    """Fetch the pages of ``dataset`` that the landing ``store`` lacks, ``pages_per_batch`` to a batch.

    A page that was shorter when it was landed than the feed has it now is
    fetched again. One store holds pages of one size.
    """
    page_size = checked_page_size(page_size)
    landed = read_landing(spark, store).where(F.col("dataset") == dataset).groupBy("page_offset").agg(F.count("*").alias("n"))
    sizes = {r.page_offset: r.n for r in landed.collect()}  # one row for each page
    missing = [(at, n) for at, n in plan_pages(fetcher.count(dataset), page_size) if sizes.get(at) != n]
    line_no = F.col("position") % page_size
    for i in range(0, len(missing), pages_per_batch):
        records = scan_pages(spark, dataset, fetcher, missing[i : i + pages_per_batch])
        lines = records.select(
            "dataset", (F.col("position") - line_no).alias("page_offset"), line_no.alias("line_no"),
            F.localtimestamp().alias("fetched_at"), "record",
        )
        append_batch(lines, store)


def quarantine_folder(root: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/{dataset}.quarantine"


def load_dataset(
    spark: SparkSession, dataset: str, root: str, fetcher, schema=None, page_size: int | None = None, pages_per_batch: int = 64
) -> DataFrame:
    """Rows of one dataset from the cache under ``root``, filled from the API when it is incomplete.

    Without ``schema``, every field of the records is a text column.
    """

    def fetch() -> DataFrame:
        store = f"{root.rstrip('/')}/{dataset}.pages-of-{checked_page_size(page_size)}"
        land_missing_pages(spark, dataset, store, fetcher, page_size, pages_per_batch)
        landing = read_landing(spark, store)
        write_table(jsonl.quarantine(landing), quarantine_folder(root, dataset), overwrite=True)
        return landing

    return load_cached(spark, dataset, schema, root, fetch)


def load_catalog(
    spark: SparkSession, root: str, fetcher, datasets: Iterable[str] | None = None, page_size: int | None = None
) -> dict[str, DataFrame]:
    """``load_dataset`` for all chosen datasets, by default the whole catalog. Unknown names fail first."""
    chosen = [api_dataset(name).name for name in (CATALOG if datasets is None else datasets)]
    return {name: load_dataset(spark, name, root, fetcher, page_size=page_size) for name in chosen}


def field_counts(table: DataFrame, dataset: str) -> DataFrame:
    """One row per field: ``dataset, field, records, filled`` (rows, and those with a value)."""
    columns = jsonl.columns_by_field(table)
    filled = [F.struct(F.lit(field).alias("field"), F.count(column).alias("filled")) for field, column in columns.items()]
    none = F.array().cast("array<struct<field:string,filled:bigint>>")
    counted = table.agg(F.count("*").alias("records"), (F.array(*filled) if filled else none).alias("fields"))
    return counted.select("records", F.inline("fields")).select(F.lit(dataset).alias("dataset"), "field", "records", "filled")

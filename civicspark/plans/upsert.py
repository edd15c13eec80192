"""Merging a later pull of service requests into the cleaned requests table.

The survivor rule of the request cleaner picks, per ``unique_key``, the best
row under a fixed order. Taking the best of (current survivor, refreshed
rows) equals taking the best of all rows ever seen, so the merge is exactly
the cleaner applied to both pulls together, and applying the same refresh
twice changes nothing. Refresh rows are validated first, so an invalid row
can never displace a valid one.

The cleaned table is kept by month of opening, and only the months whose requests
change are written again (see ``civicspark.plans.refresh_job``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicspark.catalog import REQUESTS_SPEC
from civicspark.plans.cleaning import clean_requests_ctes, deduplicate, valid_rows
from civicspark.plans.refresh_job import REQUESTS_SCHEMA, apply_pull, start_store
from civicspark.sources.monthly import read_months
from civicspark.storage import fresh_dir
from civicspark.tables import read_table


def merge_requests(current: DataFrame, refresh_raw: DataFrame) -> DataFrame:
    """Cleaned requests updated with a raw refresh: one current row per key."""
    fresh = valid_rows(refresh_raw, REQUESTS_SPEC).select(*current.columns)
    return deduplicate(current.unionByName(fresh), REQUESTS_SPEC)


def run_requests_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ``service_requests`` into a table, merge ``request_refresh`` into
    it, and return the updated table."""
    store = fresh_dir(spark, "requests-table")
    start_store(spark, read_table(spark, data_dir, "service_requests"), store)
    apply_pull(spark, store, read_table(spark, data_dir, "request_refresh"))
    return read_months(spark, store, "requests", REQUESTS_SCHEMA)


# Reference SQL (DuckDB): the request cleaner over both pulls together.
REQUESTS_UPSERT_SQL = "WITH " + clean_requests_ctes(
    "(SELECT * FROM service_requests UNION ALL BY NAME SELECT * FROM request_refresh)"
) + " SELECT * FROM clean_requests"

"""Landing store for paged API records, with restart and completion markers.

Each landing run writes one *batch* folder under the store root holding the
lines of whole pages: ``(dataset, page_offset, line_no, fetched_at, record)``,
partitioned by dataset so that per-dataset reads skip the other datasets.
A batch counts only once Spark's ``_SUCCESS`` marker, written last at job
commit, is present; a run that stopped part-way leaves an unmarked batch that
readers never see, and its pages are fetched again by the next run.

Readers see, for each page ``(dataset, page_offset)``, only the lines of its
latest landing (largest ``fetched_at``) among complete batches, so a page
landed again after a stop replaces its earlier lines. A restart skips pages
that already sit in a complete batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicspark import storage

LANDING_SCHEMA = (
    "dataset string, page_offset bigint, line_no bigint, fetched_at timestamp_ntz, record string"
)
PAGE_KEY = ("dataset", "page_offset")
LINE_KEY = ("dataset", "page_offset", "line_no")
LANDING_COLUMNS = ("dataset", "page_offset", "line_no", "fetched_at", "record")


def latest_landing(lines: DataFrame) -> DataFrame:
    """Keep, per page, only the lines of its latest landing.

    One shuffle on the page key; a page holds at most one page size of lines
    per landing, so no task ever receives more than a few pages' lines for
    one key, however skewed the datasets are.
    """
    w = Window.partitionBy(*PAGE_KEY)
    return (
        lines.withColumn("_latest", F.max("fetched_at").over(w))
        .where(F.col("fetched_at") == F.col("_latest"))
        .drop("_latest")
        .select(*LANDING_COLUMNS)
    )


def complete_batches(spark: SparkSession, root: str) -> list[str]:
    """Paths of the complete batch folders of a landing store."""
    return [
        f"{root}/{name}"
        for name in storage.list_dirs(spark, root)
        if name.startswith("batch=") and storage.is_complete(spark, f"{root}/{name}")
    ]


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """All lines of complete batches, every landing included.

    Batches are partitioned by dataset, so a read filtered on ``dataset``
    opens only that dataset's folders.
    """
    paths = complete_batches(spark, root)
    if not paths:
        return spark.createDataFrame([], LANDING_SCHEMA)
    return spark.read.schema(LANDING_SCHEMA).option("basePath", root).parquet(*paths).select(*LANDING_COLUMNS)


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """The landing as later reads see it: latest complete landing per page."""
    return latest_landing(landed_lines(spark, root))


def landed_pages(spark: SparkSession, root: str) -> DataFrame:
    """``(dataset, page_offset)`` of every page in a complete batch."""
    return landed_lines(spark, root).select(*PAGE_KEY).distinct()


def append_batch(lines: DataFrame, root: str) -> str:
    """Write lines of whole pages as a new batch; returns its path."""
    path = f"{root.rstrip('/')}/batch={uuid.uuid4().hex}"
    lines.select(*LANDING_COLUMNS).write.mode("errorifexists").partitionBy("dataset").parquet(path)
    return path


def land(lines: DataFrame, root: str) -> str | None:
    """Land fetched page lines into the store, skipping pages already landed.

    ``lines`` holds whole pages. Returns the new batch path, or ``None`` when
    there is no new page.
    """
    spark = lines.sparkSession
    if complete_batches(spark, root):
        lines = lines.join(landed_pages(spark, root), list(PAGE_KEY), "left_anti")
    return None if lines.isEmpty() else append_batch(lines, root)

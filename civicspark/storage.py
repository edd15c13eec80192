"""Folders, completion markers and versioned table folders.

Everything goes through Hadoop's FileSystem API of the running session, so
the same code works on local disks, HDFS and object stores.

A *versioned table folder* holds one subfolder per write, ``v00000001``,
``v00000002`` ... A version is complete once Spark's ``_SUCCESS`` marker,
written last at job commit, is present. Readers see the highest complete
version; an interrupted write leaves an incomplete version that is never read
and is superseded by the next write. Nothing is ever deleted, so replacing a
table needs no delete of a caller's path.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

MARKER = "_SUCCESS"
_VERSION = re.compile(r"^v(\d{8})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds Spark's completion marker."""
    return exists(spark, f"{path.rstrip('/')}/{MARKER}")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the subfolders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_marker(spark: SparkSession, path: str, name: str = MARKER) -> None:
    """Create an empty marker file ``name`` in ``path``."""
    fs, p = _fs(spark, f"{path.rstrip('/')}/{name}")
    fs.create(p, True).close()


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder. On a
    cluster one of them must be set. A single-machine session (``local``
    master) without either gets a new temporary folder as its checkpoint
    folder, since there every task sees the same disk.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No shared work folder: set spark.checkpoint.dir or call "
                "SparkContext.setCheckpointDir before running jobs that write tables"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="civicspark-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared work folder (not created)."""
    return f"{work_root(spark)}/civicspark/{label}-{uuid.uuid4().hex}"


def versions(spark: SparkSession, table_path: str) -> list[str]:
    return [d for d in list_dirs(spark, table_path) if _VERSION.match(d)]


def current_version(spark: SparkSession, table_path: str) -> str | None:
    """Path of the highest complete version of a versioned table folder."""
    for name in reversed(versions(spark, table_path)):
        path = f"{table_path.rstrip('/')}/{name}"
        if is_complete(spark, path):
            return path
    return None


def next_version(spark: SparkSession, table_path: str) -> str:
    """Path for the next version of a versioned table folder."""
    names = versions(spark, table_path)
    n = int(_VERSION.match(names[-1]).group(1)) + 1 if names else 1
    return f"{table_path.rstrip('/')}/v{n:08d}"

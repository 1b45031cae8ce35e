"""Snapshot storage on a shared file system (HDFS, object store, NFS).

Each run writes its tables below its own folder; a table counts as written
once Spark's commit marker ``_SUCCESS`` exists, so a restarted run skips
finished tables and writes unfinished ones anew. A run becomes visible only
when a row naming it is appended to the publish log.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLISH_LOG = "_published"


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def file_states(spark: SparkSession, paths: Sequence[str]) -> list[tuple[str, int, int]]:
    """Path, size and modification time of every file below ``paths``."""
    jvm, conf, found = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration(), []
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        files = hpath.getFileSystem(conf).listFiles(hpath, True)
        while files.hasNext():
            status = files.next()
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def empty_files(spark: SparkSession, folder: str) -> list[tuple[str, dt.datetime]]:
    """Name and modification time (UTC) of the files without content in a
    folder, which Spark's readers pass over."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [(f.getPath().getName(), dt.datetime.fromtimestamp(f.getModificationTime() / 1000, dt.timezone.utc))
            for f in fs.listStatus(hpath) if f.isFile() and not f.getLen()]


def _has_data(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def _attempts(spark: SparkSession, path: str) -> list[str]:
    """Folders of the writes of a table, oldest first."""
    if not exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().toString() for status in fs.listStatus(hpath))


def _committed(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest finished write of a table, or None."""
    done = [a for a in _attempts(spark, path) if exists(spark, os.path.join(a, "_SUCCESS"))]
    return done[-1] if done else None


def stored_table(spark: SparkSession, path: str) -> DataFrame:
    """A table written by ``write_once``."""
    folder = _committed(spark, path)
    if folder is None:
        raise LookupError(f"no finished table at {path}")
    return spark.read.parquet(folder)


def gathered(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows with those of each partition together, or every task would leave
    a small file in every partition; large partitions are split."""
    return rows.hint("rebalance", *partition_by)


def write_once(spark: SparkSession, path: str, build: Callable[[], DataFrame],
               partition_by: Sequence[str] = (), gather: bool = True) -> DataFrame:
    """Write ``build()`` below ``path`` unless a finished copy is there; then
    read it back, so later steps start from the stored table.

    Every write has a folder of its own, so what a stopped run left is
    passed over and nothing is ever overwritten. ``gather=False`` is for rows
    whose partitions already lie together.
    """
    def attempt() -> str:
        return os.path.join(path, f"{len(_attempts(spark, path)):04d}-{uuid.uuid4().hex}")

    folder = _committed(spark, path)
    if folder is None:
        rows, folder = build(), attempt()
        if partition_by and gather:
            rows = gathered(rows, partition_by)
        rows.write.option("compression", "zstd").partitionBy(*partition_by).parquet(folder)
    if partition_by and not _has_data(spark, folder):
        # Without rows a partitioned write leaves no file to read the columns from.
        build().limit(0).write.parquet(attempt())
    return stored_table(spark, path)


def publish(spark: SparkSession, root: str, batch_id: str, run_dir: str) -> None:
    """Append the run to the publish log (readers pick the newest batch)."""
    row = spark.createDataFrame(
        [(batch_id, run_dir, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        "batch_id string, run_dir string, published_at timestamp_ntz")
    row.write.mode("append").parquet(os.path.join(root, PUBLISH_LOG))


def published_run(spark: SparkSession, root: str, before: str | None = None) -> str | None:
    """Folder of the newest published run, or None; with ``before``, of the
    newest one whose batch id is smaller."""
    log = os.path.join(root, PUBLISH_LOG)
    if not exists(spark, log):
        return None
    runs = spark.read.parquet(log)
    if before is not None:
        runs = runs.where(F.col("batch_id") < before)
    latest = (runs.orderBy(F.desc("batch_id"), F.desc("published_at"))
              .select("run_dir").limit(1).collect())
    return latest[0]["run_dir"] if latest else None

"""Readers for the Parquet tables the jobs consume.

Every table lives at ``<base_dir>/<name>.parquet`` (a file or a folder of
part files). Readers return lazy DataFrames so Catalyst can prune columns
and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Landed export tables, one per activity dataset.
LANDED_TABLES = {
    "findings": "finding_rows",
    "observations": "observation_rows",
    "coachings": "coaching_rows",
    "oak": "oak_rows",
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


# Inferred schemas by (path, modification time): inference reads Parquet
# footers, which costs more than planning most jobs on small inputs.
_SCHEMAS: dict[tuple[str, int], object] = {}


def _modified(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getFileStatus(hpath).getModificationTime())


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named table below ``base_dir``.

    The schema inferred from the Parquet footers is reused while the
    table's modification time is unchanged.
    """
    path = table_path(base_dir, name)
    key = (os.path.abspath(path), _modified(spark, path))
    schema = _SCHEMAS.get(key)
    if schema is None:
        schema = spark.read.parquet(path).schema
        _SCHEMAS[key] = schema
    return spark.read.schema(schema).parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream: new part files are new input.

    A table stored as one file is streamed from its parent folder with a
    file-name filter, so the same job runs on both layouts.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(read_table(spark, base_dir, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(base_dir)

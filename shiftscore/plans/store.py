"""Tables that a job writes."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shiftscore.session import output_root
from shiftscore.sources import storage
from shiftscore.sources.tables import table_path


def input_tag(spark: SparkSession, base_dir: str, tables: Sequence[str], *settings: object) -> str:
    """Short name of the tables' files as they are now, and of ``settings``."""
    files = storage.file_states(spark, [table_path(base_dir, name) for name in tables])
    return hashlib.sha1(repr((files, settings)).encode()).hexdigest()[:12]


def job_tables(spark: SparkSession, job: str) -> Callable[..., DataFrame]:
    """A function ``write(name, build, partition_by=())`` that stores a table
    of ``job`` and returns it as stored.

    Tables lie below ``<output root>/jobs/<job>``, in a new folder for each
    call of the job, so a result never stems from earlier code or inputs.
    """
    folder = os.path.join(output_root(spark), "jobs", job, uuid.uuid4().hex)

    def write(name: str, build: Callable[[], DataFrame], partition_by: Sequence[str] = ()) -> DataFrame:
        return storage.write_once(spark, os.path.join(folder, name), build, partition_by)

    return write

"""Weekly activity counts maintained from streams of landed export rows.

The four landed tables are read as file streams. Each row is cleaned as in
the batch load (observer filter, key cleaning). Each batch stores the last
row it holds of every key, and the last of these in export order counts. So
a re-sent key counts once, in the week of its newest row, however late or
out of order rows arrive.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftscore.functions.time import event_time, iso_week_key
from shiftscore.operators import facts as fx
from shiftscore.operators.activity import weekly_counts
from shiftscore.session import checkpoint_root
from shiftscore.sources.storage import file_states
from shiftscore.sources.tables import LANDED_TABLES, is_directory, stream_table, table_path
from shiftscore.streaming.stored_rows import store_stream

VALUES = ("archive", "member", "row_ord", "person_id", "mode", "source", "subcategory",
          "year", "month", "day", "hour", "minute")


def _stream_rows(spark: SparkSession, base_dir: str, dataset: str,
                 max_files: int | None) -> DataFrame:
    raw = stream_table(spark, base_dir, LANDED_TABLES[dataset], max_files)
    present = set(raw.columns)
    cols = [F.lit(dataset).alias("dataset"), "archive", "member", "row_ord",
            F.col(fx.KEY_COLUMN[dataset]).alias("raw_key")]
    for c in ("person_id", "mode", "source", "subcategory", "role"):
        cols.append(F.col(c) if c in present else F.lit(None).cast("string").alias(c))
    cols += [F.col(c).cast("int").alias(c) for c in fx.DATE_PART_COLUMNS]
    rows = fx.keyed_rows(raw.select(*cols), dataset)
    return rows.select("dataset", "record_key", *VALUES)


def work_dir(spark: SparkSession, job: str, base_dir: str, tables: Iterable[str]) -> str:
    """State folder of one streaming job over the given tables.

    A table that is a folder grows by new files and keeps its state. One
    that is a single file can only change by being rewritten, which a file
    stream would overlook, so the state starts anew with each version of it.
    """
    paths = [table_path(base_dir, name) for name in tables]
    source = [path if is_directory(spark, path) else file_states(spark, [path]) for path in paths]
    tag = hashlib.sha1(repr(source).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "streams", job, tag)


def _last_rows(rows: DataFrame) -> DataFrame:
    return fx.keep_last(rows, ["dataset", "record_key"], fx.ORDER_COLUMNS, VALUES)


def streaming_week_actuals(spark: SparkSession, base_dir: str,
                           max_files_per_trigger: int | None = None,
                           state_dir: str | None = None) -> DataFrame:
    """Run the stream over everything available, then return the counts."""
    union = None
    for ds in fx.DATASETS:
        rows = _stream_rows(spark, base_dir, ds, max_files_per_trigger)
        union = rows if union is None else union.unionByName(rows)
    root = state_dir or work_dir(spark, "week_actuals", base_dir, LANDED_TABLES.values())
    stored = store_stream(union, _last_rows, root, "week_actuals")
    facts = _last_rows(stored)
    facts = facts.withColumn("event_ts", event_time()).withColumn(
        "week_key", iso_week_key("event_ts"))
    facts = fx.with_flag(facts, fx.flag_lookup(spark, base_dir))
    return weekly_counts(facts)

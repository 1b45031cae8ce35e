"""The week configuration: row id 1 names the active scoring week."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftscore.sources.tables import read_table

WEEK_CONFIG_COLUMNS = ("week_key", "week_start", "window_start_ts",
                       "window_end_ts", "updated_at")


class MissingWeekConfig(RuntimeError):
    """The week configuration has no active row (id 1)."""


@dataclass(frozen=True)
class ActiveWeek:
    week_key: str
    week_start: dt.date


def week_config_row(config: DataFrame, active_id: int = 1) -> DataFrame:
    """The active configuration row; fails when it is missing.

    One aggregation picks the row with ``id = active_id`` and raises inside
    the query when there is none, so the result is never empty.
    """
    cols = [F.col(c).cast("timestamp_ntz").alias(c) if c.endswith(("_ts", "_at")) else F.col(c)
            for c in WEEK_CONFIG_COLUMNS]
    is_active = F.col("id") == active_id
    picked = config.agg(F.max_by(F.struct(*cols), F.when(is_active, F.lit(1))).alias("_row"),
                        F.count_if(is_active).alias("_n"))
    row_type = picked.schema["_row"].dataType.simpleString()
    missing = F.raise_error(F.lit(f"week_config has no row with id {active_id}")).cast(row_type)
    return picked.select(F.when(F.col("_n") > 0, F.col("_row")).otherwise(missing)
                         .alias("_row")).select("_row.*")


def active_week(spark: SparkSession, base_dir: str, active_id: int = 1) -> ActiveWeek:
    """Read the active week key and start (one tiny row to the driver)."""
    rows = (read_table(spark, base_dir, "week_config")
            .where(F.col("id") == active_id).select("week_key", "week_start")
            .limit(2).collect())
    if not rows:
        raise MissingWeekConfig(f"week_config has no row with id {active_id}")
    return ActiveWeek(rows[0]["week_key"], rows[0]["week_start"])

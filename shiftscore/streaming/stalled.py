"""Alerts for findings whose due date passes without an update."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftscore.functions.text import clean_key, norm_upper
from shiftscore.functions.time import archive_date, parse_due_date
from shiftscore.operators.facts import ORDER_COLUMNS, keep_last
from shiftscore.sources.tables import stream_table
from shiftscore.streaming.stored_rows import store_stream
from shiftscore.streaming.week_actuals import work_dir

VALUES = (*ORDER_COLUMNS, "due_date", "status")


def daily_updates(rows: DataFrame) -> DataFrame:
    """Each finding's last row of every day on which it was exported."""
    return keep_last(rows, ["record_key", "day"], ORDER_COLUMNS, VALUES)


def stalled_alerts(updates: DataFrame) -> DataFrame:
    """``(record_key, due_date, set_on, status)`` of due dates that passed
    without an update since the day that first set them.

    A closed finding raises no alert, nor does a date that was over when it
    was set. A date has passed once any finding was exported after it. An
    update that arrives late thus withdraws the alert it disproves.
    """
    by_day = Window.partitionBy("record_key").orderBy("day")
    followed = updates.withColumn("next_day", F.lead("day").over(by_day))
    first = followed.where("due_date is not null").groupBy("record_key", "due_date").agg(
        F.min_by(F.struct(F.col("day").alias("set_on"), "status", "next_day"), "day").alias("u")).select("record_key", "due_date", "u.*")
    today = updates.agg(F.max("day").alias("today"))
    is_open = F.coalesce(norm_upper("status") != "CLOSED", F.lit(True))
    quiet = F.coalesce(F.col("next_day") > F.col("due_date"), F.lit(True))
    return (first.join(F.broadcast(today)).where(is_open & quiet & (F.col("set_on") <= F.col("due_date")) & (F.col("today") > F.col("due_date")))
            .select("record_key", "due_date", "set_on", "status"))


def stalled_findings(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None,
                     state_dir: str | None = None) -> DataFrame:
    """Read all exports that have arrived and return the alerts that stand.

    The stream keeps one row per finding and day, so the alerts are the same
    for any order of arrival and after a restart.
    """
    rows = stream_table(spark, base_dir, "finding_rows", max_files_per_trigger).select(
        clean_key("task_id").alias("record_key"), archive_date("archive").alias("day"), *ORDER_COLUMNS,
        parse_due_date("due_text").alias("due_date"), "status").where("record_key is not null and day is not null")
    root = state_dir or work_dir(spark, "stalled_findings", base_dir, ["finding_rows"])
    return stalled_alerts(daily_updates(store_stream(rows, daily_updates, root, "stalled_findings")))

"""Continuous ingest of delivered archives into keyed facts.

Archives are read as a file stream of ``export_archives`` rows. Each batch
unpacks and decodes them and stores, per member, the last row of every key.
The facts are those rows merged in order of archive and member: each column
keeps its value from the newest member that carries it, and a fact keeps the
week of the first member that gave it a valid event time, so a corrected date
never moves it to another week. Neither arrival order nor batch sizes matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftscore.functions.time import event_time, iso_week_key
from shiftscore.operators import facts as fx
from shiftscore.operators.exports import export_change_rows
from shiftscore.operators.merge import STAGE_KEY, has, merge_changes
from shiftscore.plans.params import DEFAULT_RUN, RunParameters
from shiftscore.sources import archives as ar
from shiftscore.sources.tables import stream_table
from shiftscore.streaming.stored_rows import store_stream
from shiftscore.streaming.week_actuals import work_dir

MEMBER_KEY = (*STAGE_KEY, "archive", "member")


def last_rows_of_members(changes: DataFrame) -> DataFrame:
    """Each member's last row per key: what the member leaves behind."""
    rest = [c for c in changes.columns if c not in MEMBER_KEY]
    last = F.max_by(F.struct(*rest), "row_ord").alias("_last")
    return changes.groupBy(*MEMBER_KEY).agg(last).select(*MEMBER_KEY, "_last.*")


def first_weeks(changes: DataFrame) -> DataFrame:
    """``(dataset, record_key, week_key)``: the ISO week of the event time
    after the first member, in order, that leaves a valid one.

    ``changes`` hold one row per member and key, so however often a key is
    sent, at most one row per file meets in its window.
    """
    order = F.struct("archive", "member")
    so_far = Window.partitionBy(*STAGE_KEY).orderBy("archive", "member").rowsBetween(Window.unboundedPreceding, 0)

    def standing(part: str) -> Column:
        return F.last(F.when(F.col(has(part)), F.struct(part)), ignorenulls=True).over(so_far)[part]

    dated = changes.select(*MEMBER_KEY, *[standing(p).alias(p) for p in fx.DATE_PART_COLUMNS]).withColumn("ts", event_time())
    return dated.where("ts is not null").groupBy(*STAGE_KEY).agg(F.min_by(iso_week_key("ts"), order).alias("week_key"))


def export_stream_ingest(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None,
                         state_dir: str | None = None, run: RunParameters = DEFAULT_RUN) -> DataFrame:
    """Run the ingest over every available archive; return the facts."""
    archives = stream_table(spark, base_dir, "export_archives", max_files_per_trigger)
    root = state_dir or work_dir(spark, "export_ingest", base_dir, ["export_archives"])
    stored = store_stream(archives, lambda batch: last_rows_of_members(
        export_change_rows(ar.member_records(ar.archive_members(batch)), batch=1)), root, "export_ingest")
    # A repeated batch stores its rows twice.
    changes = last_rows_of_members(stored)
    facts = merge_changes(changes, None, run.batch_id, run.as_of).withColumn("event_ts", event_time())
    facts = facts.join(first_weeks(changes), list(STAGE_KEY), "left")
    return fx.fact_projection(fx.with_flag(facts, fx.flag_lookup(spark, base_dir)))

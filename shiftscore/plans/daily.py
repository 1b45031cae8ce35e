"""The daily job: exports and rosters in, scorecard, watchlist, reports
and the delivery outbox out, published together.

Order: check the week configuration (before any write); merge newly
delivered landed rows and archives into the standing staging table; promote
the touched keys into the facts (stored week keys stay); merge new fetches
into the roster; score the configured week from the stored facts; build the
watchlist, the department reports and the outbox. A run either starts empty
or continues from the tables an earlier run left. Every table is written
below ``<root>/runs/<batch_id>/<input tag>``; finished tables are skipped
when a stopped run is started again, and the views and the publish log are
updated only after every write has succeeded.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftscore.functions.time import archive_date, as_timestamp_ntz, event_time, iso_week_key
from shiftscore.operators import ageing, clean, report
from shiftscore.operators import facts as fx
from shiftscore.operators.activity import weekly_counts
from shiftscore.operators.exports import export_change_rows, export_rejects
from shiftscore.operators.merge import (add_changes, change_rows, evolve_schema, latest_changes,
                                        merge_latest, with_week)
from shiftscore.operators.roster import merge_rosters, roster_rows, with_layer
from shiftscore.operators.scoring import SCORECARD_COLUMNS, score
from shiftscore.plans.facts import WATCHLIST_VIEW, overdue_watchlist
from shiftscore.plans.params import DEFAULT_RUN, YEAR_END_RUN, RunParameters
from shiftscore.plans.scorecard import SCORECARD_VIEW, weekly_scorecard
from shiftscore.plans.store import input_tag
from shiftscore.policy import DEFAULT_POLICY, ScoringPolicy
from shiftscore.session import output_root
from shiftscore.sources import archives as ar
from shiftscore.sources import storage
from shiftscore.sources.config import active_week
from shiftscore.sources.roster import missing_header_columns
from shiftscore.sources.tables import LANDED_TABLES, read_table

# Tables whose files identify a run.
INPUT_TABLES = (*LANDED_TABLES.values(), "export_archives", "roster_cells", "week_config",
                "flag_subcategories", "recipients")
FACT_LAYOUT = ("dataset", "week_key")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


class _Delivery:
    """What a run takes in: deliveries within its cut-off that no earlier
    run has applied. A landed file is known by archive and member, an archive
    by its name, a roster fetch by block and time."""

    def __init__(self, spark: SparkSession, base_dir: str, run: RunParameters,
                 applied: DataFrame | None):
        self.run, self.applied, self.files = run, applied, []
        self.landed = {ds: self._new(fx.landed_rows(spark, base_dir, ds), ds, F.col("archive"),
                                     F.col("member"), archive_date("archive")) for ds in fx.DATASETS}
        self.present = {ds: read_table(spark, base_dir, LANDED_TABLES[ds]).columns
                        for ds in fx.DATASETS}
        self.archives = self._new(read_table(spark, base_dir, "export_archives"), "archives",
                                  F.col("archive"), F.lit(""), archive_date("archive"))
        self.cells = self._new(read_table(spark, base_dir, "roster_cells"), "roster", F.col("block"),
                               F.col("fetched_at").cast("string"), F.to_date("fetched_at"))

    def _new(self, rows: DataFrame, source: str, name: Column, part: Column, day: Column) -> DataFrame:
        if self.run.delivered_before:
            rows = rows.where(day < F.lit(self.run.delivered_before).cast("date"))
        if self.applied is not None:
            known = self.applied.where(F.col("source") == source).select(
                F.col("name").alias("_name"), F.col("part").alias("_part"))
            rows = rows.join(known, (name == F.col("_name")) & (part == F.col("_part")), "left_anti")
        self.files.append(rows.select(F.lit(source).alias("source"), name.alias("name"),
                                      part.alias("part")).distinct())
        return rows

    def applied_after(self) -> DataFrame:
        """Every delivery applied once this run is done."""
        return _union(self.files if self.applied is None else [self.applied, *self.files])

    def changes(self, records: DataFrame) -> DataFrame:
        """New rows for staging: landed rows come before archives in merge
        order, whichever run brings them."""
        parts = [change_rows(fx.keyed_rows(rows, ds), 1, self.present[ds])
                 for ds, rows in self.landed.items()]
        return _union([*parts, export_change_rows(records, 2)]).withColumns({
            "batch_id": F.lit(self.run.batch_id), "loaded_at": as_timestamp_ntz(self.run.as_of)})

    def rejects(self, records: DataFrame) -> DataFrame:
        return _union([*map(clean.reject_reasons, self.landed.values()), export_rejects(records)])


def _enriched(facts: DataFrame, lookup: DataFrame, as_of: str) -> DataFrame:
    """Fill the derived columns of stored facts."""
    return fx.with_flag(facts.withColumn("event_ts", event_time()), lookup).withColumns({
        "open_age": ageing.open_age(as_of), "time_to_due": ageing.time_to_due(as_of)})


def _run(spark: SparkSession, base_dir: str, run: RunParameters, policy: ScoringPolicy,
         root: str, previous: str | None) -> str:
    """One run on top of the tables in ``previous``; returns its folder."""
    week = active_week(spark, base_dir)  # fails before any write

    # A run is identified by its parameters, its input files and the run it
    # continues: restarting the same one resumes, any other starts anew.
    rebuilt = storage.published_run(spark, previous) if previous else None
    run_dir = os.path.join(root, "runs", run.batch_id,
                           input_tag(spark, base_dir, INPUT_TABLES, run, policy, previous, rebuilt))

    def write(name, build, partition_by=(), gather=True):
        return storage.write_once(spark, os.path.join(run_dir, name), build, partition_by, gather)

    def before(name):
        return storage.stored_table(spark, os.path.join(previous, name)) if previous else None

    new = _Delivery(spark, base_dir, run, before("applied_files"))
    decoded = ar.member_records(ar.archive_members(new.archives))
    if run.strict:
        bad = new.rejects(decoded).where(
            F.arrays_overlap("reasons", F.array(F.lit("bad_time"), F.lit("bad_due")))).take(1)
        if bad:
            raise ValueError(f"rows with unreadable dates, such as {bad[0].asDict()}")

    # Decode every archive once; the records feed dialects, staging and rejects.
    records = write("member_records", lambda: decoded)
    write("member_dialects", lambda: ar.dialect_summary(records))
    write("rejects", lambda: new.rejects(records))

    def staged() -> DataFrame:
        changes = new.changes(records)
        if previous:
            rows = with_week(add_changes(before("staging"), changes),
                             evolve_schema(standing_facts(spark, previous), "findings"))
        else:
            rows = with_week(latest_changes(changes), None)
        # Rows of one week and file resemble each other, so they take less room side by side.
        return rows.sortWithinPartitions("dataset", "week_key", "versions")

    staging = write("staging", staged)
    # Derived columns are filled after the rows of a week have come together.
    facts = write("facts", lambda: _enriched(evolve_schema(storage.gathered(
        merge_latest(staging, run.batch_id, run.as_of).drop("batch_id", "loaded_at"), FACT_LAYOUT), "findings"),
        fx.flag_lookup(spark, base_dir), run.as_of), FACT_LAYOUT, gather=False)

    write("roster_header_errors", lambda: missing_header_columns(new.cells))
    roster = write("roster", lambda: merge_rosters(before("roster"), roster_rows(new.cells)),
                   ["week_start"])

    def scorecard() -> DataFrame:
        scored = with_layer(roster.where(F.col("week_start") == F.lit(week.week_start)))
        scored = scored.withColumn("week_key", F.lit(week.week_key))
        counts = weekly_counts(facts.where(F.col("week_key") == week.week_key))
        return score(scored, counts, policy).select(*SCORECARD_COLUMNS)

    card = write("scorecard", scorecard)
    watch = write("watchlist", lambda: ageing.overdue_watchlist(
        facts.where(F.col("dataset") == "findings"), run.as_of, run.company))
    write("department_reports", lambda: report.department_reports(
        card, run.as_of, run.max_report_rows, run.title_prefix))
    depts = write("report_departments", lambda: report.report_departments(card))
    write("outbox", lambda: report.delivery_manifest(
        depts, read_table(spark, base_dir, "recipients"), run.as_of, run.title_prefix))
    write("applied_files", new.applied_after)

    # Everything is written: publish views and the log entry together.
    card.createOrReplaceTempView(SCORECARD_VIEW)
    watch.createOrReplaceTempView(WATCHLIST_VIEW)
    storage.publish(spark, root, run.batch_id, run_dir)
    return run_dir


def daily_run(spark: SparkSession, base_dir: str, run: RunParameters = DEFAULT_RUN,
              policy: ScoringPolicy = DEFAULT_POLICY, root: str | None = None) -> DataFrame:
    """Run the whole daily job from empty tables; return the outbox it wrote."""
    run_dir = _run(spark, base_dir, run, policy, root or output_root(spark), None)
    return storage.stored_table(spark, os.path.join(run_dir, "outbox"))


def continue_daily_run(spark: SparkSession, base_dir: str, run: RunParameters,
                       policy: ScoringPolicy = DEFAULT_POLICY, root: str | None = None) -> DataFrame:
    """Run the daily job on top of the newest run published below ``root``
    with a smaller batch id, taking in only what that run had not; the first
    run starts empty. Returns the outbox."""
    root = root or output_root(spark)
    run_dir = _run(spark, base_dir, run, policy, root, storage.published_run(spark, root, run.batch_id))
    return storage.stored_table(spark, os.path.join(run_dir, "outbox"))


def _two_runs(spark: SparkSession, base_dir: str, root: str | None) -> str:
    root = root or os.path.join(output_root(spark), "incremental")
    first = _run(spark, base_dir, YEAR_END_RUN, DEFAULT_POLICY, root, None)
    return _run(spark, base_dir, DEFAULT_RUN, DEFAULT_POLICY, root, first)


def incremental_daily_run(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The facts after two daily runs: one over what was delivered by the end
    of the year, one that merges the rest into the tables the first left.

    Values are those of a single run over everything; a fact keeps the week
    it was first counted in.
    """
    return fx.fact_projection(storage.stored_table(spark, os.path.join(
        _two_runs(spark, base_dir, root), "facts")))


def standing_facts(spark: SparkSession, run_dir: str) -> DataFrame:
    """A run's facts, with the weeks rebuilt since then in place of the old."""
    facts = storage.stored_table(spark, os.path.join(run_dir, "facts"))
    rebuilt = storage.published_run(spark, run_dir)
    if rebuilt is None:
        return facts
    weeks = _weeks(storage.stored_table(spark, os.path.join(rebuilt, "weeks_to_rescore")))
    return facts.where(~F.coalesce(F.col("week_key").isin(weeks), F.lit(False))).unionByName(
        storage.stored_table(spark, os.path.join(rebuilt, "facts")))


def _weeks(table: DataFrame) -> list[str]:
    return [r["week_key"] for r in table.select("week_key").collect()]  # one row per calendar week


def moved_weeks(facts: DataFrame, cutoff_hours: int) -> DataFrame:
    """Facts whose week differs from that of their event time when weeks
    start ``cutoff_hours`` after Monday midnight."""
    return (facts.select("dataset", "record_key", "event_ts", F.col("week_key").alias("old_week"),
                         _week_from(cutoff_hours).alias("new_week"))
            .where(~F.col("old_week").eqNullSafe(F.col("new_week"))))


def _week_from(cutoff_hours: int) -> Column:
    shifted = F.col("event_ts") - F.make_dt_interval(hours=F.lit(cutoff_hours))
    return F.coalesce(iso_week_key(shifted), F.col("week_key"))


def rebuild_week_keys(spark: SparkSession, base_dir: str, cutoff_hours: int = 6,
                      root: str | None = None) -> DataFrame:
    """Recompute every stored fact's week and return the facts that move.

    Only weeks that gain or lose a fact are written anew, with the list of
    weeks to rescore; ``standing_facts`` and later runs read them from then on.
    """
    run_dir = _two_runs(spark, base_dir, root)
    out = os.path.join(run_dir, "week_rebuilds", f"{cutoff_hours}h")
    facts = storage.stored_table(spark, os.path.join(run_dir, "facts"))
    moves = storage.write_once(spark, os.path.join(out, "moves"), lambda: moved_weeks(facts, cutoff_hours))
    weeks = storage.write_once(spark, os.path.join(out, "weeks_to_rescore"), lambda: moves.select(
        F.explode(F.array("old_week", "new_week")).alias("week_key")).where("week_key IS NOT NULL").distinct())
    # Stored files hold one week each, and its facts stay or move to one of the next to it.
    storage.write_once(spark, os.path.join(out, "facts"), lambda: facts.where(
        F.col("week_key").isin(_weeks(weeks))).withColumn("week_key", _week_from(cutoff_hours)),
        FACT_LAYOUT, gather=False)
    storage.publish(spark, run_dir, "weeks", out)
    return moves


def publish_views(spark: SparkSession, base_dir: str, run: RunParameters = DEFAULT_RUN,
                  root: str | None = None) -> DataFrame:
    """Replace the scorecard and watchlist views with this data's results.

    Both results are written before either view changes, so readers never
    meet a failing or half-new pair. Returns each view with its row count.
    """
    folder = os.path.join(root or output_root(spark), "views", uuid.uuid4().hex)
    results = {
        SCORECARD_VIEW: lambda: weekly_scorecard(spark, base_dir, publish=False),
        WATCHLIST_VIEW: lambda: overdue_watchlist(spark, base_dir, run, publish=False)}
    tables = {view: storage.write_once(spark, os.path.join(folder, view), build)
              for view, build in results.items()}
    for view, table in tables.items():
        table.createOrReplaceTempView(view)
    return _union([table.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(view).alias("view"), "n_rows")
                   for view, table in tables.items()])


def published_table(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """A table of the newest published daily run (never a run still being
    written), such as ``scorecard``, ``watchlist`` or ``outbox``."""
    root = root or output_root(spark)
    run_dir = storage.published_run(spark, root)
    if run_dir is None:
        raise LookupError(f"no published run below {root}")
    return storage.stored_table(spark, os.path.join(run_dir, name))

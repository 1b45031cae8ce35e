"""Data-quality and operations audits over the landed rows and facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftscore.functions.text import clean_key, name_key, norm_upper, trim_spaces
from shiftscore.functions.time import (archive_date, event_time, iso_week_key,
                                       iso_week_key_of_date, monday_of)
from shiftscore.operators.facts import DATASETS, KEY_COLUMN, ORDER_COLUMNS
from shiftscore.sources.tables import LANDED_TABLES, read_table


def _landed_with_dataset(spark: SparkSession, base_dir: str, ds: str) -> DataFrame:
    raw = read_table(spark, base_dir, LANDED_TABLES[ds])
    return raw.withColumn("dataset", F.lit(ds)).withColumn(
        "record_key", clean_key(KEY_COLUMN[ds]))


def duplicate_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys sent more than once: rows, files, most rows in one file, and
    distinct versions (row contents other than the position columns)."""
    out = None
    for ds in DATASETS:
        rows = _landed_with_dataset(spark, base_dir, ds).where(F.col("record_key").isNotNull())
        content = [c for c in read_table(spark, base_dir, LANDED_TABLES[ds]).columns
                   if c not in ORDER_COLUMNS]
        per_member = rows.groupBy("dataset", "record_key", "archive", "member").agg(
            F.count(F.lit(1)).alias("_n"))
        stats = per_member.groupBy("dataset", "record_key").agg(
            F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_members"),
            F.max("_n").alias("max_in_member"))
        versions = (rows.select("dataset", "record_key", F.struct(*content).alias("_v"))
                    .distinct().groupBy("dataset", "record_key")
                    .agg(F.count(F.lit(1)).alias("n_versions")))
        part = (stats.where(F.col("n_rows") > 1).join(versions, ["dataset", "record_key"])
                .select("dataset", "record_key", "n_rows", "n_members", "max_in_member",
                        "n_versions"))
        out = part if out is None else out.unionByName(part)
    return out


def late_row_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with a valid event time per dataset and week: how many, how
    many arrived after the week's Sunday, and the largest lag in days."""
    out = None
    for ds in DATASETS:
        rows = read_table(spark, base_dir, LANDED_TABLES[ds]).select(
            "archive", *[F.col(c).cast("int").alias(c)
                         for c in ("year", "month", "day", "hour", "minute")])
        ts = event_time()
        rows = rows.select(F.lit(ds).alias("dataset"), ts.alias("event_ts"),
                           archive_date("archive").alias("_arch")).where(
            F.col("event_ts").isNotNull())
        sunday = F.date_add(monday_of("event_ts"), 6)
        part = rows.groupBy("dataset", iso_week_key("event_ts").alias("week_key")).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("_arch") > sunday).alias("n_late"),
            F.max(F.datediff("_arch", F.to_date("event_ts"))).cast("int").alias("max_lag_days"))
        out = part if out is None else out.unionByName(part)
    return out


def finding_status_history(findings_rows: DataFrame) -> DataFrame:
    """Status periods of each finding key, rebuilt from its re-exports.

    Rows are taken in (archive, member, line) order with copies removed; a
    period starts where the normalised status differs from the previous
    row's (NULL is a value of its own). The scan is range-partitioned, so a
    key re-sent any number of times is spread over many tasks.
    """
    from shiftscore.operators.sequence import change_points
    rows = (findings_rows.select(clean_key("task_id").alias("record_key"), *ORDER_COLUMNS,
                                 norm_upper("status").alias("status"),
                                 archive_date("archive").alias("valid_from"))
            .where(F.col("record_key").isNotNull())
            .dropDuplicates(["record_key", *ORDER_COLUMNS]))
    changes = change_points(rows, "record_key", ORDER_COLUMNS, "status", "valid_from")
    return changes.select("record_key", "seq", "status", "valid_from",
                          F.col("next_carry").alias("valid_to"))


def overdue_daily_trend(findings_rows: DataFrame, first_day: dt.date,
                        last_day: dt.date) -> DataFrame:
    """Per day and owner company: keys known by that day and how many of
    them have OVERDUE as their latest known status.

    A key's latest row only changes on days a newer row arrives, so each
    change emits +1 for the new state and -1 for the old one; a running
    sum of those deltas per company gives the daily counts without
    expanding every key over every day.
    """
    start, end = F.lit(first_day), F.lit(last_day)
    rows = (findings_rows.select(
        clean_key("task_id").alias("record_key"), archive_date("archive").alias("_day"),
        F.struct(*ORDER_COLUMNS).alias("_ord"),
        trim_spaces("owner_company").alias("company"),
        F.coalesce(norm_upper("status") == "OVERDUE", F.lit(False)).alias("overdue"))
        .where(F.col("record_key").isNotNull() & F.col("_day").isNotNull()))
    daily = rows.groupBy("record_key", "_day").agg(
        F.max_by(F.struct("company", "overdue"), "_ord").alias("_s"), F.max("_ord").alias("_ord"))
    w = Window.partitionBy("record_key").orderBy("_day")
    running = daily.withColumn(
        "_state", F.max_by("_s", "_ord").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    running = running.withColumn("_next_day", F.lead("_day").over(w))
    plus = running.select(F.greatest("_day", start).alias("day"),
                          F.col("_state.company").alias("owner_company"),
                          F.lit(1).alias("_dk"),
                          F.col("_state.overdue").cast("int").alias("_do"))
    minus = running.where(F.col("_next_day").isNotNull()).select(
        F.greatest("_next_day", start).alias("day"),
        F.col("_state.company").alias("owner_company"),
        F.lit(-1).alias("_dk"), (-F.col("_state.overdue").cast("int")).alias("_do"))
    deltas = (plus.unionByName(minus).where(F.col("day") <= end)
              .groupBy("day", "owner_company").agg(F.sum("_dk").alias("_dk"),
                                                   F.sum("_do").alias("_do")))
    wc = Window.partitionBy("owner_company").orderBy("day")
    levels = deltas.select(
        "day", "owner_company",
        F.sum("_dk").over(wc.rowsBetween(Window.unboundedPreceding, 0)).alias("n_known"),
        F.sum("_do").over(wc.rowsBetween(Window.unboundedPreceding, 0)).alias("n_overdue"),
        F.coalesce(F.date_sub(F.lead("day").over(wc), 1), end).alias("_until"))
    days = levels.select(F.explode(F.sequence("day", "_until")).alias("day"),
                         "owner_company", "n_known", "n_overdue")
    return (days.where(F.col("n_known") > 0)
            .select("day", "owner_company", F.col("n_known").cast("bigint"),
                    F.col("n_overdue").cast("bigint")))


def roster_coverage(roster: DataFrame, counts: DataFrame, max_layer: int = 4,
                    gate_max_present_days: int = 4) -> DataFrame:
    """Per roster week and block: people, scored, gated, idle (scored but
    without any fact that week) and people also listed on another block."""
    from shiftscore.operators.roster import layer_number
    r = roster.withColumn("week_key", iso_week_key_of_date("week_start")).withColumn(
        "layer_num", layer_number("layer"))
    active = counts.select("week_key", "person_id", F.lit(True).alias("_active"))
    blocks = (roster.groupBy("week_start", "person_id")
              .agg(F.count_distinct("block").alias("_n_blocks")))
    r = (r.join(active, ["week_key", "person_id"], "left")
         .join(blocks, ["week_start", "person_id"], "left"))
    scored = F.col("layer_num").between(1, max_layer)
    return r.groupBy("week_start", "block").agg(
        F.count(F.lit(1)).alias("n_people"),
        F.count_if(scored).alias("n_scored"),
        F.count_if(scored & (F.col("present_days") <= gate_max_present_days)).alias("n_gated"),
        F.count_if(scored & F.col("_active").isNull()).alias("n_idle"),
        F.count_if(F.col("_n_blocks") > 1).alias("n_multi_block"))


def unrostered_activity(facts: DataFrame, roster: DataFrame) -> DataFrame:
    """Facts of people on no roster that week, for weeks that have one."""
    people = roster.select(iso_week_key_of_date("week_start").alias("week_key"),
                           "person_id").distinct()
    weeks = people.select("week_key").distinct()
    f = (facts.withColumn("person_id", trim_spaces("person_id"))
         .where(F.col("week_key").isNotNull() & F.col("person_id").isNotNull()
                & (F.col("person_id") != "")))
    ds = F.col("dataset")
    # Counting first leaves one row per person and week to join, however
    # much one person reports.
    counts = f.groupBy("week_key", "person_id").agg(
        F.count_if(ds == "findings").alias("n_findings"),
        F.count_if(ds == "observations").alias("n_observations"),
        F.count_if(ds == "coachings").alias("n_coachings"),
        F.count_if(ds == "oak").alias("n_oak"))
    return (counts.join(weeks, "week_key", "left_semi")
            .join(people, ["week_key", "person_id"], "left_anti"))


def uncredited_findings(findings: DataFrame, roster: DataFrame) -> DataFrame:
    """Findings that credit nobody on that week's roster, with a suggestion.

    Kept are findings of rostered weeks whose trimmed ``person_id`` is
    missing or on no roster row of the week. ``suggested_id`` is the one
    rostered person of the reporter's name; none or several give NULL.
    """
    people = roster.select(iso_week_key_of_date("week_start").alias("week_key"),
                           "person_id", name_key("name").alias("_name")).distinct()
    listed = people.select("week_key", F.col("person_id").alias("_listed")).distinct()
    names = (people.where(F.col("_name") != "").groupBy("week_key", "_name")
             .agg(F.count_distinct("person_id").alias("_n"), F.min("person_id").alias("_id")))
    kept = (findings.join(people.select("week_key").distinct(), "week_key", "left_semi")
            .withColumns({"_listed": trim_spaces("person_id"), "_name": name_key("reporter")})
            .join(listed, ["week_key", "_listed"], "left_anti"))
    return kept.join(names, ["week_key", "_name"], "left").select(
        "record_key", "week_key", "person_id", "reporter",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_candidates"),
        F.when(F.col("_n") == 1, F.col("_id")).alias("suggested_id"))


def facts_known_by_week_end(rows: DataFrame) -> DataFrame:
    """Facts as they stood on the Sunday ending the week they count in.

    ``rows`` are keyed landed rows of any dataset. A row is known from the
    week its archive was exported in (always, if the archive name has no
    date). Per key, the newest known row changes only in weeks that bring
    one, so rows are first reduced to one per key and week of export; a
    running maximum over those gives each version and the weeks it stood.
    A version counts if its event week is one of them.
    """
    place = F.struct("archive", "member", "row_ord")
    values = F.struct("archive", "member", "row_ord", *[c for c in rows.columns if c not in (
        "dataset", "record_key", "archive", "member", "row_ord", "raw_key")])
    known = F.coalesce(monday_of(archive_date("archive")), F.lit("0001-01-01").cast("date"))
    weekly = rows.withColumn("_known", known).groupBy("dataset", "record_key", "_known").agg(
        F.max_by(values, place).alias("_row"))
    key = Window.partitionBy("dataset", "record_key").orderBy("_known")
    latest = F.max_by("_row", F.struct("_row.archive", "_row.member", "_row.row_ord")).over(
        key.rowsBetween(Window.unboundedPreceding, 0))
    versions = weekly.select("dataset", "record_key", "_known", latest.alias("_row"),
                             F.lead("_known").over(key).alias("_until"))
    facts = versions.select("dataset", "record_key", "_known", "_until", "_row.*").withColumn(
        "event_ts", event_time())
    week = monday_of("event_ts")
    return (facts.where((week >= F.col("_known")) & (F.col("_until").isNull() | (week < F.col("_until"))))
            .withColumn("week_key", iso_week_key("event_ts")).drop("_known", "_until"))

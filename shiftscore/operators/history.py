"""Activities in the light of the roster as it stood at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftscore.functions.text import trim_spaces
from shiftscore.functions.time import monday_of
from shiftscore.operators.roster import DAY_COLUMNS, roster_lines

STANDING = ("block", "department", "layer", "fetched_at")
ROLLUP = ("week_key", "block", "department", "layer")
# The distinct-count sketches hold 2 to this power of buckets; the standard
# error is about 0.6 %.
SKETCH_SIZE = 14


def roster_periods(cells: DataFrame) -> DataFrame:
    """``(person_id, block, department, layer, fetched_at, until)``: what each
    fetch said of a person, and when the next one that lists them came
    (NULL for the last). Of blocks fetched at the same time the smallest
    counts, of lines in one tab the last."""
    lines = roster_lines(cells).where(F.col("nik").isNotNull()).select(
        F.col("nik").alias("person_id"), F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "block", "row_ord",
        F.col("departemen").alias("department"), "layer")
    one = lines.groupBy("person_id", "fetched_at", "block").agg(F.max_by(F.struct("department", "layer"), "row_ord").alias("r"))
    one = one.groupBy("person_id", "fetched_at").agg(F.min_by(F.struct("block", "r.department", "r.layer"), "block").alias("r"))
    following = F.lead("fetched_at").over(Window.partitionBy("person_id").orderBy("fetched_at"))
    return one.select("person_id", "r.*", "fetched_at", following.alias("until"))


def roster_as_of(facts: DataFrame, cells: DataFrame) -> DataFrame:
    """``facts`` with the block, department and layer of the latest fetch that
    lists the person at or before ``event_ts``; NULL if there is none.

    Each period is matched by the weeks it covers. The activities of a busy
    person are thus spread over their weeks, and each meets only the fetches
    that may apply to it.
    """
    facts = facts.withColumn("person_id", trim_spaces("person_id")).withColumn("_week", monday_of("event_ts"))
    last = facts.agg(F.max("event_ts").alias("last_event"))
    periods = roster_periods(cells).join(F.broadcast(last)).where("fetched_at <= last_event")
    weeks = F.sequence(monday_of("fetched_at"), monday_of(F.least("until", "last_event")), F.expr("interval 7 days"))
    periods = periods.select(F.col("person_id").alias("_person"), F.explode(weeks).alias("_in"), *STANDING, "until")
    applies = ((F.col("person_id") == F.col("_person")) & (F.col("_week") == F.col("_in"))
               & (F.col("event_ts") >= F.col("fetched_at")) & F.coalesce(F.col("event_ts") < F.col("until"), F.lit(True)))
    return facts.join(periods, applies, "left").drop("_week", "_person", "_in", "until")


def weekly_summaries(activities: DataFrame) -> DataFrame:
    """Activities and a sketch of the people behind them per week, block,
    department and layer. Summaries of any weeks can be added up."""
    person = F.when(F.col("person_id") != "", F.col("person_id"))
    return (activities.where(F.col("week_key").isNotNull()).groupBy(*ROLLUP)
            .agg(F.count("*").alias("n_activities"), F.hll_sketch_agg(person, F.lit(SKETCH_SIZE)).alias("people")))


def activity_rollup(summaries: DataFrame) -> DataFrame:
    """All subtotals of weekly summaries over week, block, department and
    layer. ``grouped_by`` names the columns a row is for; the others are NULL.
    ``approx_people`` estimates the number of distinct people."""
    kept = [F.when(F.grouping(c) == 0, c) for c in ROLLUP]
    return (summaries.cube(*ROLLUP)
            .agg(F.concat_ws("+", *kept).alias("grouped_by"), F.sum("n_activities").alias("n_activities"),
                 F.hll_sketch_estimate(F.hll_union_agg("people")).cast("double").alias("approx_people"))
            .select("grouped_by", *ROLLUP, "n_activities", "approx_people"))


def absences(roster: DataFrame) -> DataFrame:
    """``(person_id, days)``: the dates each person was absent, on all of the
    blocks that list them. Any mark in a day's cell is an absence."""
    days = F.array(*[F.struct(F.date_add("week_start", i).alias("day"), F.col(c).isNotNull().alias("absent"))
                     for i, c in enumerate(DAY_COLUMNS)])
    return (roster.select("person_id", F.inline(days)).groupBy("person_id", "day").agg(F.bool_and("absent").alias("absent"))
            .where("absent").groupBy("person_id").agg(F.sort_array(F.collect_list("day")).alias("days")))


def open_while_absent(findings: DataFrame, periods: DataFrame, roster: DataFrame) -> DataFrame:
    """Findings that stood open on days their reporter was absent: how many
    such days, and the first and last of them.

    ``periods`` are the findings' status periods; one without a start doesn't
    count and one without an end runs on. A person's absences travel as one
    list of dates, so each period meets its reporter's list once, and only
    days that count become rows.
    """
    waiting = periods.where("status in ('OPEN', 'SUBMITTED') and valid_from is not null")
    reported = findings.select("record_key", trim_spaces("person_id").alias("person_id"))
    inside = F.filter("days", lambda d: (d >= F.col("valid_from")) & F.coalesce(d < F.col("valid_to"), F.lit(True)))
    return (waiting.join(reported, "record_key").join(absences(roster), "person_id")
            .select("record_key", "person_id", F.explode(inside).alias("day")).distinct()
            .groupBy("record_key", "person_id").agg(F.count("*").alias("n_days"), F.min("day").alias("first_day"), F.max("day").alias("last_day")))

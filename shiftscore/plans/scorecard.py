"""Scorecard jobs: the active week, every rostered week, and summaries."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftscore.functions.time import iso_week_key_of_date
from shiftscore.operators.anonymous import anonymous_scores
from shiftscore.operators import facts as fx
from shiftscore.operators.activity import COUNT_INPUT_COLUMNS, weekly_counts
from shiftscore.operators.roster import roster_rows, with_layer
from shiftscore.operators.scoring import SCORECARD_COLUMNS, score, with_cohort, with_targets
from shiftscore.policy import DEFAULT_POLICY, ScoringPolicy
from shiftscore.session import output_root
from shiftscore.sources.config import ActiveWeek, active_week
from shiftscore.sources.tables import read_table

SCORECARD_VIEW = "scorecard"


def all_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed facts of all four datasets, with the columns the counts read."""
    return fx.load_facts(spark, base_dir, text_columns=COUNT_INPUT_COLUMNS)


def roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weekly roster."""
    return roster_rows(read_table(spark, base_dir, "roster_cells"))


def scored_roster(spark: SparkSession, base_dir: str,
                  week: ActiveWeek | None = None) -> DataFrame:
    """Roster rows of tiers 1-4 with their week key; one week if given."""
    r = roster(spark, base_dir)
    if week is not None:
        r = r.where(F.col("week_start") == F.lit(week.week_start))
    return with_layer(r).withColumn("week_key", iso_week_key_of_date("week_start"))


def scored_rows(spark: SparkSession, base_dir: str, week: ActiveWeek | None = None,
                facts: DataFrame | None = None,
                policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Fully scored rows, with helper columns, for one week or all weeks."""
    facts = all_facts(spark, base_dir) if facts is None else facts
    counts = weekly_counts(facts)
    r = scored_roster(spark, base_dir, week)
    if week is not None:
        counts = counts.where(F.col("week_key") == week.week_key)
        r = r.withColumn("week_key", F.lit(week.week_key))
    return score(r, counts, policy)


def weekly_scorecard(spark: SparkSession, base_dir: str,
                     policy: ScoringPolicy = DEFAULT_POLICY,
                     publish: bool = True) -> DataFrame:
    """Score every rostered supervisor of the configured week.

    Fails when the configuration has no active row. Publishes the result
    as the ``scorecard`` temporary view.
    """
    week = active_week(spark, base_dir)
    out = scored_rows(spark, base_dir, week, policy=policy).select(*SCORECARD_COLUMNS)
    if publish:
        out.createOrReplaceTempView(SCORECARD_VIEW)
    return out


def scorecard_all_weeks(spark: SparkSession, base_dir: str,
                        policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Score every rostered week against that week's facts, for trends and
    backfills after late rows."""
    scored = scored_rows(spark, base_dir, None, policy=policy)
    cols = ["week_key", "block", "person_id"] + [
        c for c in SCORECARD_COLUMNS if c not in ("week_key", "block", "person_id")]
    return scored.select(*cols)


def _scored_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return scored_rows(spark, base_dir, active_week(spark, base_dir))


def active_week_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts of the configured week and roster rows of its start."""
    week = active_week(spark, base_dir)
    facts = all_facts(spark, base_dir).where(F.col("week_key") == week.week_key).select(
        F.col("dataset").alias("scope"), "record_key", "person_id")
    rows = roster(spark, base_dir).where(F.col("week_start") == F.lit(week.week_start)).select(
        F.lit("roster").alias("scope"),
        F.concat_ws("|", "block", "person_id").alias("record_key"), "person_id")
    return facts.unionByName(rows)


def roster_actuals_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """The configured week's eight counts on each scored roster row."""
    return _scored_week(spark, base_dir).select(
        "person_id", "block", *[f"{c}_actual" for c in (
            "inspection", "hazard", "flagged", "oak", "observation", "coaching",
            "post_event", "real_time")])


def attendance_gate(spark: SparkSession, base_dir: str,
                    policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Present days and whether low attendance zeroes the targets."""
    week = active_week(spark, base_dir)
    return scored_roster(spark, base_dir, week).select(
        "person_id", "block", "present_days",
        (F.col("present_days") <= policy.gate_max_present_days).alias("gated"))


def proportional_target_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inspection and hazard targets of each scored row."""
    return _scored_week(spark, base_dir).select(
        "person_id", "block", "is_special", "inspection_plan", "hazard_plan")


def _tier_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The configured week's roster with targets that depend on tier and
    attendance only, so no fact is read."""
    rows = with_cohort(scored_roster(spark, base_dir, active_week(spark, base_dir)))
    return with_targets(rows.withColumns({"inspection_actual": F.lit(0), "hazard_actual": F.lit(0)}))


def layer_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Oak, observation and coaching targets of each scored row."""
    return _tier_targets(spark, base_dir).select(
        "person_id", "block", "layer_num", "oak_plan", "observation_plan", "coaching_plan")


def mode_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post-event and real-time targets of each scored row."""
    return _tier_targets(spark, base_dir).select(
        "person_id", "block", "layer_num", "post_event_plan", "real_time_plan")


def flagged_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged-finding target of each scored row."""
    return _scored_week(spark, base_dir).select("person_id", "block", "flagged_plan")


def capped_achievement(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per scorecard row and indicator: plan, actual and score."""
    from shiftscore.policy import INDICATORS
    card = weekly_scorecard(spark, base_dir, publish=False)
    cells = F.inline(F.array(*[F.struct(
        F.lit(i).alias("indicator"), F.col(f"{i}_plan").alias("plan"),
        F.col(f"{i}_actual").alias("actual"), F.col(f"{i}_ach").alias("ach"))
        for i in INDICATORS]))
    return card.select("person_id", "block", cells)


def composite_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active core indicators and the composite total of each scored row."""
    return _scored_week(spark, base_dir).select("person_id", "block", "n_active", "total_ach")


def score_week_over_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each scored week's total next to the same person's and block's
    total of the week starting seven days earlier."""
    seven_days_before = (Window.partitionBy("block", "person_id").orderBy(F.unix_date("week_start"))
                         .rangeBetween(-7, -7))
    out = scored_rows(spark, base_dir).withColumn("prev_total", F.max("total_ach").over(seven_days_before))
    return out.select("week_key", "block", "person_id", "total_ach", "prev_total",
                      (F.col("total_ach") - F.col("prev_total")).cast("int").alias("delta"))


def department_week_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Head count, scored count, mean total and bands per department and week."""
    card = scorecard_all_weeks(spark, base_dir)
    t = F.col("total_ach")
    return card.groupBy("week_key", "department").agg(
        F.count(F.lit(1)).alias("n_people"), F.count(t).alias("n_scored"),
        F.avg(t).alias("mean_total"), F.count_if(t >= 100).alias("n_green"),
        F.count_if(t < 75).alias("n_red"))


def weekly_shortfall(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each scored supervisor still has to do this week: every
    indicator whose actual is below its plan, with the remaining count."""
    from shiftscore.operators.scoring import shortfalls
    return shortfalls(_scored_week(spark, base_dir)).select(
        "week_key", "person_id", "block", "department", "indicator", "plan", "actual",
        "remaining")


def score_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whose weekly total changed after the week closed, because exports
    arrived late or were corrected: the total as reported on the week's
    Sunday next to the current one, with the activities behind each."""
    from shiftscore.operators.audit import facts_known_by_week_end
    rows = None
    for ds in fx.DATASETS:
        part = fx.keyed_rows(fx.landed_rows(spark, base_dir, ds, [*COUNT_INPUT_COLUMNS, "role"]), ds)
        rows = part if rows is None else rows.unionByName(part)
    reported = fx.with_flag(facts_known_by_week_end(rows), fx.flag_lookup(spark, base_dir))
    activities = F.expr("CAST(inspection_actual + hazard_actual + oak_actual + observation_actual"
                        " + coaching_actual AS BIGINT)")
    key = ["week_key", "block", "person_id"]
    now = scored_rows(spark, base_dir).select(
        *key, "name", "department", F.col("total_ach").alias("current_total"),
        activities.alias("current_activities"))
    then = scored_rows(spark, base_dir, facts=reported).select(
        *key, F.col("total_ach").alias("reported_total"), activities.alias("reported_activities"))
    return now.join(then, key).where("reported_total <> current_total").select(
        *key, "name", "department", "reported_total", "current_total",
        "reported_activities", "current_activities")


def anonymous_scorecard(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    """All weeks' scores for outsiders, with pseudonyms instead of people.

    The secret behind the pseudonyms comes from ``spark.shiftscore.secret``;
    without one a random secret is drawn, and no later run can match its
    pseudonyms. The table is written to the folder ``public`` of its own.
    """
    secret = secret or spark.conf.get("spark.shiftscore.secret", None) or uuid.uuid4().hex
    path = os.path.join(output_root(spark), "public", "scores", uuid.uuid4().hex)
    anonymous_scores(scorecard_all_weeks(spark, base_dir), secret.encode()).write.parquet(path)
    return spark.read.parquet(path)

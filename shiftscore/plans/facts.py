"""Fact-level jobs: the load itself and the expressions it derives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftscore.functions.time import as_timestamp_ntz, event_time, iso_week_key
from shiftscore.operators import ageing, clean
from shiftscore.operators import facts as fx
from shiftscore.operators.activity import activity_union as _activity_union
from shiftscore.operators.activity import COUNT_INPUT_COLUMNS, weekly_counts
from shiftscore.plans.params import DEFAULT_RUN, RunParameters
from shiftscore.plans.store import job_tables
from shiftscore.sources.tables import LANDED_TABLES, read_table

FINDING_DETAIL_COLUMNS = (*fx.CORE_TEXT_COLUMNS, "owner", "created_text", "reporter",
                          "reporter_company", "description", "photo")


def landed_rows_load(spark: SparkSession, base_dir: str, run: RunParameters = DEFAULT_RUN) -> DataFrame:
    """Keyed, enriched facts of the four landed tables (one load).

    Writes staging by dataset with its lineage, the facts by dataset and
    week, and the rejects.
    """
    write = job_tables(spark, "landed_load")
    staged = write("staging", lambda: fx.load_facts(spark, base_dir, text_columns=fx.TEXT_COLUMNS, flag=False)
                   .drop("flagged").withColumns({"batch_id": F.lit(run.batch_id),
                                                 "loaded_at": as_timestamp_ntz(run.as_of)}), ["dataset"])
    facts = write("facts", lambda: fx.fact_projection(fx.with_flag(staged, fx.flag_lookup(spark, base_dir))),
                  ["dataset", "week_key"])
    write("rejects", lambda: clean.load_rejects(spark, base_dir))
    return facts.select(*fx.FACT_COLUMNS)


def findings(spark: SparkSession, base_dir: str, detail: bool = False) -> DataFrame:
    """Findings facts with the core columns, or every column when ``detail``."""
    cols = FINDING_DETAIL_COLUMNS if detail else fx.CORE_TEXT_COLUMNS
    return fx.load_facts(spark, base_dir, ["findings"], cols)


def iso_week_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct date-part tuples of the landed tables, with event time and
    ISO week key."""
    parts = ["year", "month", "day", "hour", "minute"]
    union = None
    for table in LANDED_TABLES.values():
        df = read_table(spark, base_dir, table).select(*[F.col(c).cast("int") for c in parts])
        union = df if union is None else union.unionByName(df)
    return (union.distinct().withColumn("event_ts", event_time())
            .withColumn("week_key", iso_week_key("event_ts")))


def lookup_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each finding's sub-category and whether it is on the flag list."""
    return findings(spark, base_dir).select("record_key", "subcategory", "flagged")


def open_age(spark: SparkSession, base_dir: str, run: RunParameters = DEFAULT_RUN) -> DataFrame:
    """Time since each open or submitted finding was raised, at ``as_of``."""
    return findings(spark, base_dir).select(
        "record_key", "status", "event_ts", ageing.open_age(run.as_of).alias("open_age"))


def time_to_due(spark: SparkSession, base_dir: str, run: RunParameters = DEFAULT_RUN) -> DataFrame:
    """Due date and time left for each finding in progress, at ``as_of``."""
    return findings(spark, base_dir).select(
        "record_key", "status", ageing.due_date().alias("due_date"),
        ageing.time_to_due(run.as_of).alias("time_to_due"))


WATCHLIST_VIEW = "watchlist"


def overdue_watchlist(spark: SparkSession, base_dir: str, run: RunParameters = DEFAULT_RUN,
                      publish: bool = True) -> DataFrame:
    """The company's overdue and soon-due findings, ranked; published as a view."""
    out = ageing.overdue_watchlist(findings(spark, base_dir, detail=True), run.as_of, run.company)
    if publish:
        out.createOrReplaceTempView(WATCHLIST_VIEW)
    return out


def watchlist_order(spark: SparkSession, base_dir: str, run: RunParameters = DEFAULT_RUN) -> DataFrame:
    """The watchlist's ranking: time left ascending, overdue items last."""
    return overdue_watchlist(spark, base_dir, run, publish=False).select(
        "task_id", "time_to_due", "rank")


def watchlist_by_reporter(spark: SparkSession, base_dir: str,
                          run: RunParameters = DEFAULT_RUN) -> DataFrame:
    """Watchlist findings per ISO week and reporter, overdue and due soon."""
    return ageing.watchlist_by_reporter(findings(spark, base_dir), run.as_of, run.company)


def company_overdue_summary(spark: SparkSession, base_dir: str,
                            run: RunParameters = DEFAULT_RUN) -> DataFrame:
    """Open, in-progress, due-soon, past-due and overdue counts per company."""
    return ageing.company_overdue_summary(findings(spark, base_dir), run.as_of)


def activity_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings, observations and oak facts as one activity list."""
    facts = fx.load_facts(spark, base_dir, ["findings", "observations", "oak"])
    return _activity_union(facts)


def _counts(spark: SparkSession, base_dir: str, datasets, flag: bool = True) -> DataFrame:
    return weekly_counts(fx.load_facts(spark, base_dir, datasets, COUNT_INPUT_COLUMNS, flag))


def finding_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inspection, hazard and flagged findings per reporter and week."""
    return _counts(spark, base_dir, ["findings"]).select(
        "week_key", "person_id", "inspection", "hazard", "flagged")


def observation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations per reporter and week."""
    return _counts(spark, base_dir, ["observations"], False).select(
        "week_key", "person_id", F.col("observation").alias("n"))


def coaching_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coaching sessions per coach and week."""
    return _counts(spark, base_dir, ["coachings"], False).select(
        "week_key", "person_id", F.col("coaching").alias("n"))


def oak_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Oak observation records per observer and week."""
    return _counts(spark, base_dir, ["oak"], False).select(
        "week_key", "person_id", F.col("oak").alias("n"))


def mode_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post-event and real-time activities per person and week."""
    return _counts(spark, base_dir, ["findings", "observations", "oak"], False).select(
        "week_key", "person_id", "post_event", "real_time")


def key_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw key text per dataset and the key it cleans to."""
    return clean.key_cleaning(spark, base_dir)


def role_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Oak rows recorded by an observer."""
    return clean.role_filter(read_table(spark, base_dir, "oak_rows"))


def blank_key_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coaching rows whose key is present and not blank."""
    return clean.blank_key_filter(read_table(spark, base_dir, "coaching_rows"))


def dedup_keep_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last line and line count of each key within each export file."""
    return clean.dedup_keep_last(spark, base_dir)


def lineage_stamp(spark: SparkSession, base_dir: str, run: RunParameters = DEFAULT_RUN) -> DataFrame:
    """Batch id, source file and load time of each staged findings row."""
    rows = fx.keyed_rows(fx.landed_rows(spark, base_dir, "findings", []), "findings")
    return clean.lineage_stamp(rows, run.batch_id, run.as_of)


def load_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rows with a bad key, impossible time or unreadable due date."""
    write = job_tables(spark, "load_rejects")
    return write("rejects", lambda: clean.load_rejects(spark, base_dir))

"""Jobs about people: who reaches whom, and where they stood at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftscore.operators import facts as fx
from shiftscore.operators import history, network
from shiftscore.operators.audit import finding_status_history
from shiftscore.operators.roster import roster_rows
from shiftscore.plans.store import job_tables
from shiftscore.sources.tables import read_table


def _links(spark: SparkSession, base_dir: str) -> DataFrame:
    """All links between people who observe or coach one another."""
    observed = fx.load_facts(spark, base_dir, ["oak"], ["observee_id"], flag=False)
    coached = fx.load_facts(spark, base_dir, ["coachings"], ["coachee_id"], flag=False)
    return network.activity_links(observed, "observee_id").unionByName(network.activity_links(coached, "coachee_id"))


def observer_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each person's observing and coaching reaches."""
    return network.observer_influence(_links(spark, base_dir))


def credit_rings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Small circles of people who credit one another in the same week."""
    return network.credit_rings(_links(spark, base_dir))


def _placed(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.roster_as_of(fx.load_facts(spark, base_dir, text_columns=["person_id"], flag=False),
                                read_table(spark, base_dir, "roster_cells"))


def roster_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each activity with its person's block, department and layer as the
    roster stood at that moment."""
    return _placed(spark, base_dir).select("dataset", "record_key", "person_id", "event_ts", *history.STANDING)


def activity_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activities and people with all subtotals, from stored weekly summaries."""
    write = job_tables(spark, "activity_rollup")
    return history.activity_rollup(write("weekly_summaries", lambda: history.weekly_summaries(_placed(spark, base_dir))))


def open_while_absent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings that stood open while their reporter was absent."""
    return history.open_while_absent(
        fx.load_facts(spark, base_dir, ["findings"], ["person_id"], flag=False),
        finding_status_history(read_table(spark, base_dir, "finding_rows")),
        roster_rows(read_table(spark, base_dir, "roster_cells")))

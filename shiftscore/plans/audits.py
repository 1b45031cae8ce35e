"""Audit and analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftscore.operators import audit
from shiftscore.operators import facts as fx
from shiftscore.operators.activity import weekly_counts
from shiftscore.plans.params import DEFAULT_RUN, RunParameters
from shiftscore.plans.scorecard import roster
from shiftscore.sources.tables import read_table


def duplicate_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys sent more than once: rows, files, most in one file, versions."""
    return audit.duplicate_key_audit(spark, base_dir)


def late_row_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per dataset and week that arrived after the week ended."""
    return audit.late_row_audit(spark, base_dir)


def finding_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status periods of each finding from its re-exports."""
    return audit.finding_status_history(read_table(spark, base_dir, "finding_rows"))


def overdue_daily_trend(spark: SparkSession, base_dir: str,
                        run: RunParameters = DEFAULT_RUN) -> DataFrame:
    """Known and overdue findings per company and day."""
    return audit.overdue_daily_trend(read_table(spark, base_dir, "finding_rows"),
                                     run.trend_first_day, run.trend_last_day)


def roster_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Head count, scored, gated, idle and multi-block people per roster week."""
    counts = weekly_counts(fx.load_facts(spark, base_dir, flag=False))
    return audit.roster_coverage(roster(spark, base_dir), counts)


def unrostered_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity of people on no roster that week, per dataset."""
    return audit.unrostered_activity(fx.load_facts(spark, base_dir, flag=False),
                                     roster(spark, base_dir))


def uncredited_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings whose reporter is on no roster that week, with the rostered
    person of the same name where there is exactly one."""
    findings = fx.load_facts(spark, base_dir, ["findings"], ["reporter"], flag=False)
    return audit.uncredited_findings(findings, roster(spark, base_dir))

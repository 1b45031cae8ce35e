"""Report jobs over the active week's scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftscore.operators import report as rp
from shiftscore.plans.params import DEFAULT_RUN, RunParameters
from shiftscore.plans.scorecard import weekly_scorecard
from shiftscore.plans.store import job_tables
from shiftscore.sources.tables import LANDED_TABLES, read_table

# Tables the scorecard is computed from.
CARD_TABLES = (*LANDED_TABLES.values(), "flag_subcategories", "roster_cells", "week_config")


def _card(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_scorecard(spark, base_dir, publish=False)


def report_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scorecard rows with an inspection target, in report columns."""
    return rp.report_rows(_card(spark, base_dir)).select(*rp.REPORT_COLUMNS)


def report_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-report rank by tier, total and name."""
    return rp.report_order(_card(spark, base_dir)).select(
        "person_id", "block", "layer_num", "total_ach", "name", "rank")


def department_top_n(spark: SparkSession, base_dir: str,
                     run: RunParameters = DEFAULT_RUN) -> DataFrame:
    """The first report rows of each department in report order."""
    return rp.department_top_n(_card(spark, base_dir), run.max_report_rows).select(
        "department", "dept_rank", "person_id", "block", "total_ach")


def report_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departments that get a report, numbered in name order."""
    return rp.report_departments(_card(spark, base_dir))


def localized_caption(spark: SparkSession, base_dir: str,
                      run: RunParameters = DEFAULT_RUN) -> DataFrame:
    """Indonesian date stamp, title and chat caption per department."""
    depts = rp.report_departments(_card(spark, base_dir)).select("department")
    return rp.captions(depts, run.as_of, run.title_prefix).select(
        "department", "stamp", "title", "caption")


def department_reports(spark: SparkSession, base_dir: str,
                       run: RunParameters = DEFAULT_RUN) -> DataFrame:
    """Every department's report rows with rank, title and caption, written
    as one table beside the ordered department list."""
    write = job_tables(spark, "reports")
    card = write("scorecard", lambda: _card(spark, base_dir))
    write("departments", lambda: rp.report_departments(card))
    return write("reports", lambda: rp.department_reports(card, run.as_of, run.max_report_rows, run.title_prefix))


def achievement_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Colour band of each score of each scorecard row."""
    return rp.achievement_bands(_card(spark, base_dir))


def _report(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.report_rows(_card(spark, base_dir))


def percent_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent text of each score of each report row."""
    return rp.percent_format(_report(spark, base_dir))


def percent_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent texts of the report scores parsed back to numbers."""
    return rp.percent_parse(_report(spark, base_dir))


def report_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight indicator cells per report row: plan, actual, score, text, band."""
    return rp.report_cells(_report(spark, base_dir))


def delivery_manifest(spark: SparkSession, base_dir: str,
                      run: RunParameters = DEFAULT_RUN) -> DataFrame:
    """The outbox: every recipient paired with every report, in file order.
    It is written as a table; nothing is sent."""
    write = job_tables(spark, "outbox")
    return write("outbox", lambda: rp.delivery_manifest(
        rp.report_departments(_card(spark, base_dir)), read_table(spark, base_dir, "recipients"),
        run.as_of, run.title_prefix))

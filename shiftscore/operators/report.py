"""Department report tables built from the scorecard.

Report rows are scorecard rows with an inspection target. Within a
department they are ordered by tier, total (descending, NULLs last), name,
person and block; each department keeps its first ``max_rows``. The window
partitions by department, and the rank filter lets Spark apply its
window group limit so each task keeps only the top rows it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftscore.functions.display import band, id_stamp, parse_percent, percent_text
from shiftscore.functions.time import as_timestamp_ntz
from shiftscore.operators.ranking import global_rank
from shiftscore.operators.roster import layer_number
from shiftscore.operators.scoring import SCORECARD_COLUMNS
from shiftscore.policy import INDICATORS

MAX_ROWS = 30
TITLE_PREFIX = "SAFETY"
SCORE_COLUMNS = (*[f"{i}_ach" for i in INDICATORS], "total_ach")
REPORT_COLUMNS = tuple(c for c in SCORECARD_COLUMNS
                       if c not in ("job_title", "week_key", "block"))


def report_rows(scorecard: DataFrame) -> DataFrame:
    """Scorecard rows whose inspection plan is not 0 (NULL counts as 0)."""
    return scorecard.where(F.coalesce(F.col("inspection_plan"), F.lit(0)) != 0)


def report_sort_keys() -> list[Column]:
    return [F.asc("layer_num"), F.desc_nulls_last("total_ach"),
            F.asc_nulls_last("name"), F.asc("person_id"), F.asc("block")]


def with_layer_num(df: DataFrame) -> DataFrame:
    return df.withColumn("layer_num", layer_number("layer"))


def report_order(scorecard: DataFrame) -> DataFrame:
    """Whole-report rank by tier, total and name."""
    rows = with_layer_num(report_rows(scorecard))
    return global_rank(rows, report_sort_keys())


def department_top_n(scorecard: DataFrame, max_rows: int | None = MAX_ROWS) -> DataFrame:
    """Per department (NULL left out), rows in report order with
    ``dept_rank``; only the first ``max_rows`` are kept (0/None keeps all)."""
    rows = with_layer_num(report_rows(scorecard)).where(F.col("department").isNotNull())
    ranked = rows.withColumn("dept_rank", F.row_number().over(
        Window.partitionBy("department").orderBy(*report_sort_keys())).cast("int"))
    if max_rows:
        ranked = ranked.where(F.col("dept_rank") <= max_rows)
    return ranked


def report_departments(scorecard: DataFrame) -> DataFrame:
    """Distinct non-NULL departments with report rows, numbered in binary
    order. The list is at most one row per department."""
    depts = report_rows(scorecard).where(F.col("department").isNotNull()) \
        .select("department").distinct()
    return depts.withColumn("ord", F.row_number().over(Window.orderBy("department")).cast("int"))


def with_captions(df: DataFrame, as_of: str, prefix: str = TITLE_PREFIX) -> DataFrame:
    """Add stamp, title and caption, which depend only on the department
    and the run time, so they are computed in place on any rows."""
    stamp = id_stamp(as_timestamp_ntz(as_of))
    head = F.concat(F.lit(prefix + " "), F.upper("department"))
    return (df.withColumn("stamp", stamp)
            .withColumn("title", F.concat(head, F.lit("\nUPDATE : "), F.col("stamp")))
            .withColumn("caption", F.concat(F.lit("*"), head, F.lit("*\n*UPDATE : "),
                                            F.col("stamp"), F.lit("*"))))


def captions(departments: DataFrame, as_of: str, prefix: str = TITLE_PREFIX) -> DataFrame:
    """Stamp, title and caption of each department of a department list."""
    return with_captions(departments, as_of, prefix)


def department_reports(scorecard: DataFrame, as_of: str, max_rows: int | None = MAX_ROWS,
                       prefix: str = TITLE_PREFIX) -> DataFrame:
    """Report table of every department with rank, title and caption."""
    top = department_top_n(scorecard, max_rows).withColumnRenamed("dept_rank", "rank")
    cols = ["department", "rank", "person_id", "block", "name", "layer",
            *[c for c in REPORT_COLUMNS if c not in ("person_id", "name", "department", "layer")],
            "title", "caption"]
    return with_captions(top, as_of, prefix).select(*cols)


def score_cells(df: DataFrame, keys: tuple[str, ...] = ("person_id", "block")) -> DataFrame:
    """One row per input row and score column: column_name and score."""
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(c).cast("int").alias("score"))
                               for c in SCORE_COLUMNS]))
    return df.select(*keys, cells)


def achievement_bands(scorecard: DataFrame) -> DataFrame:
    return score_cells(scorecard).withColumn("band", band("score"))


def percent_format(report: DataFrame) -> DataFrame:
    return score_cells(report).select("person_id", "block", "column_name",
                                      percent_text("score").alias("text"))


def percent_parse(report: DataFrame) -> DataFrame:
    """Stand-in percent texts of the scores, parsed back to numbers."""
    cells = score_cells(report).withColumn(
        "text", F.when(F.col("score").isNotNull(),
                       F.concat(F.col("score").cast("string"), F.lit("%"))))
    return cells.select("person_id", "block", "column_name", "text",
                        parse_percent("text").alias("value"))


def report_cells(report: DataFrame) -> DataFrame:
    """Eight indicator cells per report row: plan, actual, score, score
    text and band."""
    cells = F.inline(F.array(*[F.struct(
        F.lit(ind).alias("indicator"), F.lit(n).alias("indicator_ord"),
        F.col(f"{ind}_plan").cast("int").alias("plan"),
        F.col(f"{ind}_actual").cast("bigint").alias("actual"),
        F.col(f"{ind}_ach").cast("int").alias("ach"))
        for n, ind in enumerate(INDICATORS, start=1)]))
    out = report.select("person_id", "block", cells)
    return out.withColumn("ach_text", percent_text("ach")).withColumn("band", band("ach"))


def delivery_manifest(departments: DataFrame, recipients: DataFrame, as_of: str,
                      prefix: str = TITLE_PREFIX) -> DataFrame:
    """Outbox: every distinct trimmed recipient paired with every report
    department, numbered per recipient in file-name order.

    The pairing is an equi-join on a constant key between two lists that
    are each at most one row per recipient group or department.
    """
    from shiftscore.functions.text import strip_ws
    targets = recipients.select(strip_ws("target").alias("recipient")).distinct()
    files = captions(departments.select("department"), as_of, prefix).withColumn(
        "file_name", F.concat(F.lit(prefix + "_"),
                              F.regexp_replace("department", " ", "_"), F.lit(".png")))
    # Every recipient receives every report: the product of the two
    # de-duplicated lists is the required output, not an intermediate.
    pairs = targets.crossJoin(files)
    seq = F.row_number().over(Window.partitionBy("recipient").orderBy("file_name", "department"))
    return pairs.select("recipient", seq.cast("int").alias("seq"), "department",
                        "file_name", "caption")

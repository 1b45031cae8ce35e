"""Row-level cleaning steps of the load, each exposed on its own.

These are the steps ``facts.load_facts`` chains; the functions here make
each one inspectable (what a key cleans to, which rows a filter keeps,
which row wins inside a file, what gets quarantined).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftscore.functions.text import clean_key, strip_ws
from shiftscore.functions.time import as_timestamp_ntz, event_time
from shiftscore.operators.ageing import bad_due_text
from shiftscore.operators.facts import DATASETS, KEY_COLUMN, keyed_rows, landed_rows
from shiftscore.sources.tables import LANDED_TABLES, read_table

REJECT_REASONS = ("bad_key", "bad_time", "bad_due")


def key_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw key texts per dataset (NULL included) and their clean key."""
    parts = []
    for ds in DATASETS:
        raw = read_table(spark, base_dir, LANDED_TABLES[ds])
        parts.append(raw.select(F.lit(ds).alias("dataset"),
                                F.col(KEY_COLUMN[ds]).alias("raw_key")).distinct())
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.withColumn("clean_key", clean_key("raw_key"))


def role_filter(oak: DataFrame) -> DataFrame:
    """Oak rows recorded by an observer (upper-cased role, no trimming)."""
    return (oak.where(F.upper(F.col("role")) == "OBSERVER")
            .select("archive", "member", "row_ord", "record_id", "person_id", "role"))


def blank_key_filter(coachings: DataFrame) -> DataFrame:
    """Coaching rows whose key is present and not blank."""
    key = strip_ws("record_id")
    return (coachings.where(F.col("record_id").isNotNull() & (key != ""))
            .select("archive", "member", "row_ord", "record_id"))


def keep_last_in_member(rows: DataFrame) -> DataFrame:
    """Per (dataset, archive, member, key): the last line and the number of
    lines with that key, copies counted."""
    return (rows.groupBy("dataset", "archive", "member", "record_key")
            .agg(F.max("row_ord").alias("row_ord"), F.count(F.lit(1)).alias("n_rows")))


def dedup_keep_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-file keep-last summary of all four datasets."""
    parts = [keep_last_in_member(keyed_rows(landed_rows(spark, base_dir, ds, ["role"]), ds))
             for ds in DATASETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lineage_stamp(rows: DataFrame, batch_id: str, loaded_at: str) -> DataFrame:
    """Stamp the surviving staged rows (last line of each key in its file)
    with batch id, ``archive::member`` and load time."""
    kept = keep_last_in_member(rows)
    return kept.select(
        "archive", "member", "row_ord", F.lit(batch_id).alias("batch_id"),
        F.concat_ws("::", "archive", "member").alias("source_file"),
        as_timestamp_ntz(loaded_at).alias("loaded_at"))


def reject_reasons(rows: DataFrame) -> DataFrame:
    """Landed rows with at least one defect and the list of reasons, in the
    order bad_key, bad_time, bad_due. Copies of a row appear once."""
    is_findings = F.col("dataset") == "findings"
    reasons = F.array_compact(F.array(
        F.when(clean_key("raw_key").isNull(), F.lit("bad_key")),
        F.when(event_time().isNull(), F.lit("bad_time")),
        F.when(is_findings & bad_due_text(), F.lit("bad_due"))))
    return (rows.select("dataset", "archive", "member", "row_ord", reasons.alias("reasons"))
            .where(F.size("reasons") > 0)
            .dropDuplicates(["dataset", "archive", "member", "row_ord"]))


def load_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected landed rows of all four datasets."""
    parts = [reject_reasons(landed_rows(spark, base_dir, ds, ["due_text"])) for ds in DATASETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

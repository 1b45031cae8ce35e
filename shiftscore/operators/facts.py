"""Landed export rows to keyed, enriched fact rows.

Each activity dataset arrives as text rows tagged with the archive, member
(CSV file) and line they came from. Loading one dataset means:

1. oak only: keep rows whose upper-cased role is exactly ``OBSERVER``
   (no trimming), before any de-duplication;
2. clean the business key and drop rows whose key cleans to NULL;
3. keep, per key, every value of its last row in (archive, member,
   row_ord) order -- re-sent keys carry status updates and corrections;
4. derive the event time, its ISO week, the lookup flag (findings) and the
   lineage column ``source_file``.

Step 3 is one aggregation with ``max_by`` over a struct, which Spark
computes partially on the map side: a key sent a million times costs one
row per map task in the shuffle, so hot keys never pile up in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftscore.functions.text import clean_key_sql, norm_upper
from shiftscore.functions.time import event_time, iso_week_key
from shiftscore.sources.tables import LANDED_TABLES, read_table

DATASETS = ("findings", "observations", "coachings", "oak")

# Business-key column of each landed table.
KEY_COLUMN = {
    "findings": "task_id",
    "observations": "record_id",
    "coachings": "record_id",
    "oak": "record_id",
}

# Text columns a fact may carry; a dataset lacking one gets NULL.
TEXT_COLUMNS = (
    "person_id", "mode", "source", "subcategory", "status", "due_text",
    "owner_company", "owner", "created_text", "reporter", "reporter_company",
    "description", "photo", "role", "area", "note", "coachee_id", "topic", "observee_id",
)
DATE_PART_COLUMNS = ("year", "month", "day", "hour", "minute")
ORDER_COLUMNS = ("archive", "member", "row_ord")

# Columns of the published fact rows.
FACT_COLUMNS = (
    "dataset", "record_key", "person_id", "event_ts", "week_key", "mode",
    "source", "subcategory", "status", "due_text", "owner_company", "flagged",
    "source_file",
)

# Value columns most fact consumers need; callers may ask for more.
CORE_TEXT_COLUMNS = ("person_id", "mode", "source", "subcategory", "status",
                     "due_text", "owner_company")


def landed_rows(spark: SparkSession, base_dir: str, dataset: str,
                text_columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """One dataset's landed rows projected to the common row layout.

    Columns: dataset, archive, member, row_ord, raw_key, the requested text
    columns (NULL where the dataset has none) and the five date parts.
    """
    raw = read_table(spark, base_dir, LANDED_TABLES[dataset])
    present = set(raw.columns)
    exprs = [f"'{dataset}' AS dataset", *ORDER_COLUMNS, f"{KEY_COLUMN[dataset]} AS raw_key"]
    exprs += [c if c in present else f"CAST(NULL AS STRING) AS {c}" for c in text_columns]
    exprs += [f"CAST({c} AS INT) AS {c}" for c in DATE_PART_COLUMNS]
    return raw.selectExpr(*exprs)


def observer_rows(rows: DataFrame) -> DataFrame:
    """Keep rows whose role, upper-cased and not trimmed, is OBSERVER."""
    return rows.where(F.upper(F.col("role")) == "OBSERVER")


def keyed_rows(rows: DataFrame, dataset: str) -> DataFrame:
    """Apply the dataset's row filter and attach the cleaned key.

    Rows whose key cleans to NULL are dropped; for coachings this is the
    blank-key filter, for oak the observer filter runs first.
    """
    if dataset == "oak":
        rows = observer_rows(rows)
    return (rows.withColumn("record_key", F.expr(clean_key_sql("raw_key")))
            .where(F.col("record_key").isNotNull()))


def keep_last(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
              values: Sequence[str]) -> DataFrame:
    """One row per ``keys`` carrying the ``values`` of the row with the
    greatest ``order`` (lexicographic). Exact copies tie harmlessly."""
    latest = F.max_by(F.struct(*[F.col(c) for c in values]),
                      F.struct(*[F.col(c) for c in order])).alias("_last")
    return rows.groupBy(*keys).agg(latest).select(*keys, "_last.*")


def flag_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct normalised sub-category names of the hand-kept flag list."""
    lookup = read_table(spark, base_dir, "flag_subcategories")
    return (lookup.select(norm_upper("subcategory").alias("_flag_key"))
            .where(F.col("_flag_key").isNotNull()).distinct())


def with_flag(facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``flagged``: the trimmed, upper-cased sub-category is listed.

    An existence join against the distinct lookup, so repeated or
    case-variant entries never repeat fact rows; non-findings get NULL.
    """
    keyed = facts.withColumn("_sub_key", norm_upper("subcategory"))
    joined = keyed.join(lookup,
                        keyed["_sub_key"] == lookup["_flag_key"], "left")
    flagged = F.when(F.col("dataset") == "findings",
                     F.col("_flag_key").isNotNull())
    return joined.withColumn("flagged", flagged).drop("_sub_key", "_flag_key")


def enrich(facts: DataFrame) -> DataFrame:
    """Add event_ts, week_key and source_file."""
    out = facts.withColumn("event_ts", event_time())
    return out.withColumns({"week_key": iso_week_key("event_ts"),
                            "source_file": F.expr("concat_ws('::', archive, member)")})


def load_facts(spark: SparkSession, base_dir: str,
               datasets: Iterable[str] = DATASETS,
               text_columns: Sequence[str] = CORE_TEXT_COLUMNS,
               flag: bool = True) -> DataFrame:
    """Keyed, enriched facts of the given datasets, from the landed tables.

    Returns the published fact columns plus any extra text columns asked
    for, and ``archive``, ``member``, ``row_ord`` of the kept row.
    """
    datasets = list(datasets)
    text_columns = list(dict.fromkeys(["person_id", *text_columns]))
    values = [*ORDER_COLUMNS, *text_columns, *DATE_PART_COLUMNS]
    union = None
    for ds in datasets:
        wanted = text_columns if "role" in text_columns or ds != "oak" \
            else [*text_columns, "role"]
        rows = keyed_rows(landed_rows(spark, base_dir, ds, wanted), ds)
        rows = rows.select("dataset", "record_key", *values)
        union = rows if union is None else union.unionByName(rows)
    facts = enrich(keep_last(union, ["dataset", "record_key"], ORDER_COLUMNS, values))
    if flag and "findings" in datasets:
        facts = with_flag(facts, flag_lookup(spark, base_dir))
    else:
        facts = facts.withColumn("flagged", F.lit(None).cast("boolean"))
    return facts


def fact_projection(facts: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The published fact columns, in order, then any ``extra`` columns."""
    cols = []
    for c in FACT_COLUMNS:
        cols.append(F.col(c) if c in facts.columns else F.lit(None).cast("string").alias(c))
    return facts.select(*cols, *extra)

"""Keyed upserts on plain Parquet snapshots.

A change row carries a key, an ordering ``(batch, archive, member,
row_ord)``, its values and, per value column, whether its file carried
that column (``has_<column>``). Merging takes, per key and per column, the
value of the greatest-ordered row whose file had the column -- NULLs
included -- so a file overwrites only the columns it has. Stored rows
enter as the oldest change with every column present.

Staging holds one row per key with its ``versions``: the last change row of
each set of columns, newest first. Rows are shuffled by key once to build it;
merging and promoting a staged key then needs that key's row only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftscore.functions.time import as_timestamp_ntz, event_time, iso_week_key
from shiftscore.operators.facts import DATE_PART_COLUMNS, TEXT_COLUMNS

STAGE_VALUES = (*TEXT_COLUMNS, *DATE_PART_COLUMNS)
STAGE_KEY = ("dataset", "record_key")
ORDER = ("batch", "archive", "member", "row_ord")
LINEAGE = ("batch_id", "source_file", "loaded_at")


def has(column: str) -> str:
    return f"has_{column}"


def change_rows(rows: DataFrame, batch: int, present: Sequence[str] | None = None) -> DataFrame:
    """Landed-style rows (every file carries the same columns) as change
    rows; ``present`` lists the columns the source has (default: all)."""
    present = set(STAGE_VALUES if present is None else present)
    cols = [F.col("dataset"), F.col("record_key"), F.lit(batch).alias("batch"),
            F.col("archive"), F.col("member"), F.col("row_ord").cast("bigint").alias("row_ord")]
    for c in STAGE_VALUES:
        if c in rows.columns:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast("int" if c in DATE_PART_COLUMNS else "string").alias(c))
        cols.append(F.lit(c in present).alias(has(c)))
    return rows.select(*cols)


def _flat(changes: DataFrame) -> DataFrame:
    """Change rows with the columns their file had as bits of ``layout``,
    which takes a tenth of the room of a flag per column."""
    bits = " + ".join(f"IF({has(c)}, {1 << i}L, 0L)" for i, c in enumerate(STAGE_VALUES))
    return changes.withColumn("layout", F.expr(bits)).drop(*map(has, STAGE_VALUES))


def _staged(flat: DataFrame) -> DataFrame:
    """One row per key with its ``versions``. Both groupings use the one
    shuffle by key; the first keeps a single row at a time, however often a
    key was sent, so only a row per set of columns is ever collected."""
    rest = [c for c in flat.columns if c not in (*STAGE_KEY, *ORDER, "layout")]
    last = flat.repartition(*STAGE_KEY).groupBy(*STAGE_KEY, "layout").agg(
        F.max(F.struct(*ORDER, *rest)).alias("_last"))
    version = F.struct(*[F.col(f"_last.{c}").alias(c) for c in (*ORDER, *rest)], "layout")
    return last.groupBy(*STAGE_KEY).agg(F.sort_array(F.collect_list(version), asc=False).alias("versions"))


def latest_changes(changes: DataFrame) -> DataFrame:
    """Change rows as staging: per key, the last one of each set of columns.

    Rows of files with the same columns overwrite each other wholesale, so
    only the last of them can still matter. The result merges to the same
    values as all of ``changes``, and merges again with rows that arrive
    later but belong earlier, which makes it the standing staging table.
    """
    return _staged(_flat(changes))


def add_changes(standing: DataFrame, changes: DataFrame) -> DataFrame:
    """The standing staging table after adding new change rows."""
    if "versions" in standing.columns:
        rows = standing.select(*STAGE_KEY, F.inline("versions"))
    else:  # stored before staging held versions: one row per key and set of columns
        rows = _flat(standing.drop("source_file"))
    return _staged(rows.unionByName(_flat(changes)))


def with_week(staged: DataFrame, stored_facts: DataFrame | None) -> DataFrame:
    """Staging with each key's ``week_key``: that of the stored fact or, where
    it has none yet, of the merged event time. Of the facts only keys and
    weeks are read."""
    dated = staged.withColumns({c: _newest(c) for c in DATE_PART_COLUMNS})
    weeks = dated.withColumn("week_key", iso_week_key(event_time())).select(*staged.columns, "week_key")
    if stored_facts is None:
        return weeks
    old = stored_facts.select(*STAGE_KEY, F.col("week_key").alias("_stored_week"))
    return weeks.join(old, list(STAGE_KEY), "left").withColumn(
        "week_key", F.coalesce("_stored_week", "week_key")).drop("_stored_week")


def stored_as_changes(stored: DataFrame) -> DataFrame:
    """Merged rows as the oldest changes, every column present. Their source
    file stands in for the archive."""
    cols = [F.col("dataset"), F.col("record_key"), F.lit(0).alias("batch"),
            F.col("source_file").alias("archive"), F.lit(None).cast("string").alias("member"),
            F.lit(0).cast("bigint").alias("row_ord")]
    for c in STAGE_VALUES:
        cols += [F.col(c), F.lit(True).alias(has(c))]
    return stored.select(*cols)


def merge_changes(changes: DataFrame, stored: DataFrame | None, batch_id: str,
                  loaded_at: str) -> DataFrame:
    """The merged snapshot after applying ``changes`` to ``stored``.

    Keys untouched by the batch keep their stored row and lineage; touched
    keys get the batch id, the source file of their latest row and the
    load time. Stored rows are split by the batch's keys (broadcast when
    the key list is small enough), so only touched keys are shuffled and
    aggregated; untouched rows pass through without a shuffle.
    """
    if stored is None:
        return merge_latest(latest_changes(changes), batch_id, loaded_at)
    keys = changes.select(*STAGE_KEY).distinct()
    touched = stored.join(keys, list(STAGE_KEY), "left_semi")
    untouched = stored.join(keys, list(STAGE_KEY), "left_anti")
    merged = merge_latest(latest_changes(changes.unionByName(stored_as_changes(touched))), batch_id, loaded_at)
    return untouched.select(*merged.columns).unionByName(merged)


def merge_latest(staged: DataFrame, batch_id: str, loaded_at: str) -> DataFrame:
    """The merged values of staged keys, each from its own row alone."""
    last = F.get("versions", F.lit(0))
    return staged.select(
        *STAGE_KEY, *[_newest(c).alias(c) for c in STAGE_VALUES], F.lit(batch_id).alias("batch_id"),
        F.concat_ws("::", last["archive"], last["member"]).alias("source_file"),
        as_timestamp_ntz(loaded_at).alias("loaded_at"),
        *[c for c in staged.columns if c not in (*STAGE_KEY, "versions")])


def _newest(column: str) -> Column:
    """The column's value in the newest version whose file had it."""
    bit = 1 << STAGE_VALUES.index(column)
    return F.get(F.filter("versions", lambda v: v["layout"].bitwiseAND(F.lit(bit)) != 0), F.lit(0))[column]


def batch_keys(staged: DataFrame, batch_id: str) -> DataFrame:
    return staged.where(F.col("batch_id") == batch_id)


def upsert_facts(stored_facts: DataFrame | None, staged_batch: DataFrame) -> DataFrame:
    """Promote the current batch's staging rows into the facts.

    Plain columns take the staged values; ``week_key`` is computed from the
    staged event time only where the stored fact has none (new keys, or a
    stored NULL), so a corrected date never moves a fact to another week.
    Keys outside the batch are left as they are.
    """
    new = staged_batch.select(*STAGE_KEY, *STAGE_VALUES, "source_file").withColumn(
        "_computed_week", iso_week_key(event_time()))
    if stored_facts is None:
        return new.withColumn("week_key", F.col("_computed_week")).drop("_computed_week")
    keys = new.select(*STAGE_KEY)
    old = stored_facts.select(*STAGE_KEY, F.col("week_key").alias("_stored_week"))
    touched = (new.join(old, list(STAGE_KEY), "left")
               .withColumn("week_key", F.coalesce("_stored_week", "_computed_week"))
               .drop("_computed_week", "_stored_week"))
    untouched = stored_facts.join(keys, list(STAGE_KEY), "left_anti")
    return untouched.unionByName(touched, allowMissingColumns=True)


# Columns the enrichment derives on every fact table, and their types.
DERIVED_COLUMNS = {
    "week_key": "string",
}
FINDING_DERIVED_COLUMNS = {
    "flagged": "boolean",
    "open_age": "interval day to second",
    "time_to_due": "interval day to second",
}


def derived_columns(dataset: str) -> dict[str, str]:
    out = dict(DERIVED_COLUMNS)
    if dataset == "findings":
        out.update(FINDING_DERIVED_COLUMNS)
    return out


def evolve_schema(facts: DataFrame, dataset: str) -> DataFrame:
    """Add the derived columns ``facts`` lacks, as NULLs of their type.

    Existing columns keep their names, types and values; evolving twice
    gives the same schema.
    """
    missing = {c: t for c, t in derived_columns(dataset).items() if c not in facts.columns}
    return facts.withColumns({c: F.lit(None).cast(t) for c, t in missing.items()})

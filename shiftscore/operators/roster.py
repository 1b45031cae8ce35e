"""Weekly roster: attendance rows keyed by week, block and person.

Fetches are applied in time order; a person's row in the latest fetch of a
week that lists them wins wholesale, and within one tab the later line
wins. Both rules are one ``max_by`` over ``(fetched_at, row_ord)`` per key,
a partial aggregation that needs a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftscore.functions.time import iso_week_key_of_date, monday_of
from shiftscore.sources.roster import (DAY_HEADERS, NAMED_COLUMNS,
                                       clean_grid, grid_table)

ROSTER_KEY = ("week_start", "block", "person_id")
DAY_COLUMNS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
ROSTER_COLUMNS = (
    "week_start", "block", "person_id", "sid", "name", "job_title", "department",
    "layer", *DAY_COLUMNS, "absent_days", "present_days", "eligible_target",
    "target_reduction", "source_tab", "updated_at",
)


def roster_lines(cells: DataFrame) -> DataFrame:
    """Cleaned data lines of every fetch whose header is complete."""
    return clean_grid(grid_table(cells)).where(F.col("complete"))


def roster_rows(cells: DataFrame) -> DataFrame:
    """The weekly roster table (one row per week_start, block, person_id)."""
    lines = (roster_lines(cells).where(F.col("nik").isNotNull())
             .withColumn("week_start", monday_of("fetched_at")))
    values = ["fetched_at", "tab", *NAMED_COLUMNS]
    latest = F.max_by(F.struct(*values), F.struct("fetched_at", "row_ord"))
    kept = (lines.groupBy("week_start", "block", F.col("nik").alias("person_id"))
            .agg(latest.alias("_r")))
    days = {d: F.col(f"_r.{h.lower()}") for d, h in zip(DAY_COLUMNS, DAY_HEADERS)}
    absent = F.size(F.filter(F.array(*days.values()), lambda x: x.isNotNull()))
    return kept.select(
        "week_start", "block", "person_id",
        F.col("_r.sid").alias("sid"), F.col("_r.nama").alias("name"),
        F.col("_r.jabatan").alias("job_title"),
        F.col("_r.departemen").alias("department"), F.col("_r.layer").alias("layer"),
        *[c.alias(d) for d, c in days.items()],
        absent.cast("int").alias("absent_days"),
        (F.lit(7) - absent).cast("int").alias("present_days"),
        (absent == 0).alias("eligible_target"),
        absent.cast("double").alias("target_reduction"),
        F.col("_r.tab").alias("source_tab"),
        F.col("_r.fetched_at").cast("timestamp_ntz").alias("updated_at"))


def merge_rosters(standing: DataFrame | None, new: DataFrame) -> DataFrame:
    """The standing weekly roster after adding newer fetches: per week, block
    and person, the row of the latest fetch."""
    if standing is None:
        return new
    rest = [c for c in ROSTER_COLUMNS if c not in ROSTER_KEY]
    return (standing.unionByName(new).groupBy(*ROSTER_KEY)
            .agg(F.max_by(F.struct(*rest), "updated_at").alias("_r")).select(*ROSTER_KEY, "_r.*"))


def layer_number(layer: Column | str) -> Column:
    """Integer of all ASCII digits of the layer label; NULL without digits.

    'Layer 1' gives 1, 'L1/2' gives 12 and 'Staff' gives NULL.
    """
    layer = F.col(layer) if isinstance(layer, str) else layer
    digits = F.regexp_replace(layer, "[^0-9]", "")
    return F.when(digits != "", digits).try_cast("int")


def with_layer(roster: DataFrame, min_layer: int = 1, max_layer: int = 4) -> DataFrame:
    """Add ``layer_num`` and keep the scored tiers."""
    return roster.withColumn("layer_num", layer_number("layer")).where(
        F.col("layer_num").between(min_layer, max_layer))


def with_week_key(roster: DataFrame) -> DataFrame:
    """Add the ISO week key of the roster week."""
    return roster.withColumn("week_key", iso_week_key_of_date("week_start"))


def roster_rejects(cells: DataFrame, min_layer: int = 1, max_layer: int = 4) -> DataFrame:
    """Roster rows left out of scoring, with the reasons in ``reasons``.

    ``bad_id``: no ID; ``no_layer``: the layer label holds no number;
    ``unscored_layer``: its number is outside the scored tiers. Only faults
    that still stand are listed: a person's row must be the one the weekly
    roster keeps, and a row without an ID must be from the block's latest
    fetch of the week. Blank rows are no faults.
    """
    lines = roster_lines(cells).withColumn("week_start", monday_of("fetched_at"))
    block = Window.partitionBy("week_start", "block")
    person = Window.partitionBy("week_start", "block", "nik")
    place = F.struct("fetched_at", "row_ord")
    standing = F.when(F.col("nik").isNull(), F.col("fetched_at") == F.max("fetched_at").over(block)).otherwise(
        place == F.max(place).over(person))
    layer = layer_number("layer")
    reasons = F.array_compact(F.array(
        F.when(F.col("nik").isNull(), "bad_id"), F.when(layer.isNull(), "no_layer"),
        F.when(~layer.between(min_layer, max_layer), "unscored_layer")))
    filled = F.coalesce(*[F.col(c.lower()) for c in NAMED_COLUMNS]).isNotNull()
    return (lines.withColumn("standing", standing).where(F.col("standing") & filled)
            .select("week_start", "block", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "tab",
                    F.col("row_ord").cast("int").alias("row_ord"), F.col("nik").alias("person_id"),
                    F.col("nama").alias("name"), "layer", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))

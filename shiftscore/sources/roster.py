"""Attendance workbooks, held as a grid table, to named roster rows.

A workbook fetch is identified by ``(block, fetched_at)`` and holds ordered
tabs; each tab is a ragged grid stored one row per line with a
``cells: array<string>`` column. The jobs here pick the tab to read, find
its header row and turn the lines below it into named columns. Every step
is a grouped aggregation or join over the grid table, so many blocks and
fetches are processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftscore.functions.text import null_tokens_to_null, strip_ws_sql

FETCH_KEY = ("block", "fetched_at")

# Header cells a roster tab must carry: ID, staff ID, name, job title,
# department, layer, then the seven days Monday to Sunday.
REQUIRED_HEADER = ("NIK", "SID", "NAMA", "JABATAN", "DEPARTEMEN", "LAYER",
                   "SENIN", "SELASA", "RABU", "KAMIS", "JUMAT", "SABTU", "MINGGU")
DAY_HEADERS = REQUIRED_HEADER[6:]
# Only the first 17 cells of a line are read (columns A to Q).
MAX_CELLS = 17
# The header row is the first line with an ID cell reading NIK.
ID_HEADER = "NIK"


def select_tabs(cells: DataFrame) -> DataFrame:
    """Per fetch, the right-most visible tab, else the right-most tab.

    Columns: block, fetched_at, tab, tab_ord, all_hidden. One partial
    aggregation over the grid lines, so no per-tab list is shuffled.
    """
    pick = F.max_by(F.struct("tab", "tab_ord", "hidden"),
                    F.struct((~F.col("hidden")).alias("visible"), F.col("tab_ord")))
    return (cells.groupBy(*FETCH_KEY).agg(pick.alias("_t"))
            .select(*FETCH_KEY, "_t.tab", "_t.tab_ord",
                    F.col("_t.hidden").alias("all_hidden")))


def _clean_header_cells(cells: str = "cells") -> F.Column:
    return F.expr(f"transform(slice({cells}, 1, {MAX_CELLS}), "
                  f"c -> upper({strip_ws_sql('c')}))")


def _missing(names: str) -> F.Column:
    required = ", ".join(f"'{n}'" for n in REQUIRED_HEADER)
    return F.expr(f"filter(array({required}), "
                  f"r -> NOT coalesce(array_contains({names}, r), false))")


def selected_grids(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines of each fetch's selected tab, and per readable tab (two lines
    or more) its header line (``row_ord`` and cleaned ``names``, NULL when
    no line has a NIK cell) and ``missing``, the required names it lacks.

    Grid lines are unique per (block, fetched_at, tab, row_ord).
    """
    chosen = select_tabs(cells).drop("all_hidden")
    lines = cells.join(chosen, [*FETCH_KEY, "tab", "tab_ord"], "left_semi")
    is_header = F.expr(f"exists(transform(slice(cells, 1, {MAX_CELLS}), "
                       f"c -> upper({strip_ws_sql('c')})), c -> c = '{ID_HEADER}')")
    header = F.min(F.when(is_header, F.struct(
        F.col("row_ord"), _clean_header_cells().alias("names"))))
    summary = (lines.groupBy(*FETCH_KEY, "tab")
               .agg(F.count(F.lit(1)).alias("n_lines"), header.alias("header"))
               .where(F.col("n_lines") >= 2)
               .withColumn("missing", _missing("header.names")))
    return lines, summary


def header_summary(cells: DataFrame) -> DataFrame:
    return selected_grids(cells)[1]


def missing_header_columns(cells: DataFrame) -> DataFrame:
    """Fetches whose header lacks required names; they load nothing."""
    return (header_summary(cells).where(F.col("header").isNotNull())
            .where(F.size("missing") > 0)
            .select(*FETCH_KEY, "tab", "missing"))


def grid_table(cells: DataFrame, fail_without_header: bool = True) -> DataFrame:
    """Lines below the header of each readable selected tab, as named cells.

    One row per later line (empty lines included), holding the raw cell
    under each of the 13 required names (the left-most header cell of that
    name); short lines and names missing from the header give NULL. A tab
    without a header row raises an error naming the fetch. Also carries
    ``tab`` and ``complete`` (the header holds all required names).
    """
    lines, summary = selected_grids(cells)
    if fail_without_header:
        header = F.when(F.col("header").isNotNull(), F.col("header")).otherwise(
            F.raise_error(F.concat(F.lit("roster tab without a NIK header row: "),
                                   F.col("block"), F.lit(" "),
                                   F.col("fetched_at").cast("string"), F.lit(" "),
                                   F.col("tab"))).cast(
                "struct<row_ord:int,names:array<string>>"))
        summary = summary.withColumn("header", header)
    else:
        summary = summary.where(F.col("header").isNotNull())
    positions = [F.expr(f"array_position(header.names, '{n}')").alias(f"_pos_{n}")
                 for n in REQUIRED_HEADER]
    summary = summary.select(*FETCH_KEY, "tab", F.col("header.row_ord").alias("_header_ord"),
                             (F.size("missing") == 0).alias("complete"), *positions)
    joined = lines.join(summary, [*FETCH_KEY, "tab"], "inner").where(
        F.col("row_ord") > F.col("_header_ord"))
    named = [F.expr(f"CASE WHEN _pos_{n} > 0 THEN get(cells, _pos_{n} - 1) END").alias(n.lower())
             for n in REQUIRED_HEADER]
    return joined.select(*FETCH_KEY, "tab", "row_ord", "complete", *named)


NAMED_COLUMNS = tuple(n.lower() for n in REQUIRED_HEADER)


def clean_grid(grid: DataFrame) -> DataFrame:
    """Strip every named cell and turn '', 'nan' and 'None' into NULL."""
    return grid.select(*[c for c in grid.columns if c not in NAMED_COLUMNS],
                       *[null_tokens_to_null(c).alias(c) for c in NAMED_COLUMNS])

"""Roster rows that scoring leaves out, on an invented attendance sheet."""

import datetime as dt

from shiftscore.operators.roster import roster_rejects
from shiftscore.sources.roster import NAMED_COLUMNS


def test_rejects_are_rows_whose_fault_still_stands(spark):
    early, late = dt.datetime(2025, 1, 6, 8), dt.datetime(2025, 1, 8, 8)
    people = {
        early: [("1", "Layer 9"), ("2", "Staff"), ("", "Layer 1")],
        late: [("1", "Layer 1"), ("3", "L1/2"), ("", "Layer 2"), ("4", "Layer 5"), ("4", "Layer 4"), ("", "")]}
    rows = []
    for fetched, lines in people.items():
        grid = [list(NAMED_COLUMNS)] + [
            [nik, "S" if nik or layer else "", "", "", "", layer] for nik, layer in lines]
        rows += [("A", fetched, "W1", 1, False, n, cells) for n, cells in enumerate(grid, 1)]
    cells = spark.createDataFrame(
        rows, "block string, fetched_at timestamp, tab string, tab_ord int, hidden boolean, row_ord int, cells array<string>")
    got = {(r.person_id, r.layer, tuple(r.reasons)) for r in roster_rejects(cells).collect()}
    assert got == {("2", "Staff", ("no_layer",)), ("3", "L1/2", ("unscored_layer",)), (None, "Layer 2", ("bad_id",))}

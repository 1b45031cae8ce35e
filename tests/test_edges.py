"""Edge cases on small hand-built inputs (all names and values made up)."""

import datetime as dt
from shiftscore.operators.facts import with_flag
from shiftscore.operators.roster import roster_rows
from shiftscore.sources.roster import missing_header_columns, select_tabs

T0 = dt.datetime(2025, 1, 8, 6, 0)
T1 = dt.datetime(2025, 1, 9, 6, 0)
HEADER = [" nik ", "SID", "NAMA", "JABATAN", "DEPARTEMEN", "LAYER", "SENIN", "SELASA",
          "RABU", "KAMIS", "JUMAT", "SABTU", "MINGGU", "KETERANGAN"]


def _cells(spark, rows):
    return spark.createDataFrame(
        rows, "block string, fetched_at timestamp_ntz, tab string, tab_ord int, "
              "hidden boolean, row_ord int, cells array<string>")


def test_tab_choice(spark):
    rows = [("B", T0, t, o, h, 1, ["x"]) for t, o, h in
            [("W1", 1, False), ("W2", 2, False), ("TEMPLATE", 3, True)]]
    rows += [("B", T1, t, o, True, 1, ["x"]) for t, o in [("W1", 1), ("W2", 2)]]
    got = {r.fetched_at: (r.tab, r.all_hidden) for r in select_tabs(_cells(spark, rows)).collect()}
    assert got == {T0: ("W2", False), T1: ("W2", True)}


def test_grid_header_padding_and_keep_last(spark):
    rows = [("B", T0, "W2", 1, False, 1, ["ABSENSI"]),
            ("B", T0, "W2", 1, False, 2, []),
            ("B", T0, "W2", 1, False, 3, HEADER),
            ("B", T0, "W2", 1, False, 4, ["1", "S1", "Ana", "Foreman", "HSE", "Layer 3", "OFF"]),
            ("B", T0, "W2", 1, False, 5, [" 1 ", "S1", "Ana", "Foreman", "HSE", "Layer 3",
                                          "", " ", "None", "nan", "S", "", ""]),
            ("B", T0, "W2", 1, False, 6, ["", "S9"])]
    roster = {r.person_id: r for r in roster_rows(_cells(spark, rows)).collect()}
    assert set(roster) == {"1"}
    row = roster["1"]
    assert (row.mon, row.fri, row.absent_days, row.present_days) == (None, "S", 1, 6)
    assert row.week_start == dt.date(2025, 1, 6)


def test_missing_required_column(spark):
    header = [h for h in HEADER if h != "SID"]
    rows = [("B", T0, "W2", 1, False, 1, header),
            ("B", T0, "W2", 1, False, 2, ["1", "Ana"])]
    cells = _cells(spark, rows)
    missing = missing_header_columns(cells).collect()
    assert [r.missing for r in missing] == [["SID"]]
    assert roster_rows(cells).count() == 0


def test_flag_lookup_never_repeats_rows(spark):
    lookup = spark.createDataFrame([("A",)], "_flag_key string")
    facts = spark.createDataFrame([("findings", "1", "a "), ("findings", "2", None)],
                                  "dataset string, record_key string, subcategory string")
    got = {r.record_key: r.flagged for r in with_flag(facts, lookup).collect()}
    assert got == {"1": True, "2": False}

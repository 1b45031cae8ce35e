"""Archive jobs against a brute-force Python loader and hand-built ZIPs."""

import csv
import datetime as dt
import io
import os
import zipfile

import pyarrow.parquet as pq
import pytest

from shiftscore.operators.exports import export_change_rows, export_rejects, key_alias_summary
from shiftscore.operators.merge import add_changes, latest_changes, merge_changes, merge_latest
from shiftscore.plans import exports
from shiftscore.sources import archives as ar

from .conftest import as_bag

LABELS = {
    "NPK Pelapor": "person_id", "NPK Coach": "person_id", "NPK Karyawan Observer": "person_id",
    "Sumber Data": "source", "Sub Ketidaksesuaian": "subcategory", "Jenis TP": "mode",
    "Status": "status", "Due Date Penyelesaian": "due_text", "Perusahaan PIC": "owner_company",
    "Tipe Observer": "role", "Tahun": "year", "Bulan": "month", "Tanggal": "day", "Jam": "hour",
    "Menit": "minute",
}
KEYS = {"findings": "#Task", "observations": "No ID", "coachings": "No ID", "oak": "No Id"}


def route(name):
    n = name.lower()
    if "oak" in n:
        return "oak"
    if "coaching" in n:
        return "coachings"
    if "observasi" in n or "observation" in n:
        return "observations"
    return "findings"


def clean_key(v):
    if v is None:
        return None
    s = v.strip()
    if s.endswith(".0"):
        s = s[:-2]
    return None if s in ("", "nan") else s


def as_int(v):
    try:
        f = float(v.strip())
    except (ValueError, AttributeError):
        return None
    return int(f) if f == int(f) else None


def brute_force_load(archive_rows):
    """Plain-Python reading of the merge rules: last row per key and
    column, over members in (archive, member, line) order."""
    state = {}
    members = []
    for name, blob in archive_rows:
        with zipfile.ZipFile(io.BytesIO(blob)) as zf:
            for info in zf.infolist():
                if not info.is_dir() and info.filename.lower().endswith(".csv"):
                    members.append((name, info.filename, zf.read(info)))
    for name, member, data in sorted(members, key=lambda m: (m[0], m[1])):
        ds = route(name)
        delim, enc, text, header = ar.detect_dialect(data)
        if text is None:
            continue
        names = [h.replace("\ufeff", "").strip() for h in header]
        if ds == "findings" and "#Task" not in names:
            names = ["#Task" if n == "Task" else n for n in names]
        rows = list(csv.reader(io.StringIO(text, newline=""), delimiter=delim))[1:]
        for rec in rows:
            if not rec:
                continue
            get = {n: (rec[i] if i < len(rec) and rec[i] != "" else None)
                   for i, n in reversed(list(enumerate(names)))}
            key = clean_key(get.get(KEYS[ds]))
            if key is None:
                continue
            if ds == "oak" and "Tipe Observer" in names and (
                    get.get("Tipe Observer") or "").upper() != "OBSERVER":
                continue
            row = state.setdefault((ds, key), {})
            present = {}
            for label, col in LABELS.items():
                if label in names and col not in present:
                    v = get[label]
                    present[col] = as_int(v) if col in ("year", "month", "day", "hour", "minute") \
                        and v is not None else v
            row.update(present)
            row["source_file"] = f"{name}::{member}"
    return state


@pytest.fixture(scope="module")
def archive_rows(sf001):
    table = pq.read_table(os.path.join(sf001, "export_archives.parquet"))
    return list(zip(table.column("archive").to_pylist(), table.column("content").to_pylist()))


def test_daily_export_load_matches_brute_force(spark, sf001, archive_rows):
    expected = brute_force_load(archive_rows)
    got = {(r.dataset, r.record_key): r for r in exports.daily_export_load(spark, sf001).collect()}
    assert set(got) == set(expected)
    for key, want in expected.items():
        row = got[key]
        for col in ("person_id", "mode", "source", "status", "due_text", "owner_company",
                    "source_file"):
            assert row[col] == want.get(col), (key, col)
        parts = [want.get(c) for c in ("year", "month", "day", "hour", "minute")]
        try:
            ts = dt.datetime(*parts) if None not in parts else None
        except ValueError:
            ts = None
        assert row.event_ts == ts, key


def test_member_listing_and_dialects(spark, sf001, archive_rows):
    members = exports.archive_scan(spark, sf001).collect()
    want = []
    for name, blob in archive_rows:
        with zipfile.ZipFile(io.BytesIO(blob)) as zf:
            for i, info in enumerate(zf.infolist(), start=1):
                if not info.is_dir() and info.filename.lower().endswith(".csv"):
                    want.append((name, info.filename, i, info.file_size))
    assert as_bag([(m.archive, m.member, m.member_ord, m.n_bytes) for m in members]) == as_bag(want)


def _zip(files):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in files:
            zf.writestr(name, data)
    return buf.getvalue()


def test_odd_members(spark):
    # Made-up export files covering the dialect and header edge cases.
    semicolon_cp1252 = "Task;NPK Pelapor;Status;Tahun;Bulan;Tanggal;Jam;Menit\r\n" \
                       "7;  100;Open é;2025;1;6;8;0\r\n7.0;101;Closed;2025;1;6;9;0\r\n"
    bom_tab = "\ufeffNo ID\tNPK Pelapor\tJenis TP\tTahun\tBulan\tTanggal\tJam\tMenit\n" \
              "1\t200\t\"REAL\nTIME\"\t2025\t1\t7\t10\t0\n"
    oak_no_role = "No Id,NPK Karyawan Observer,Jenis TP\n5,300,POST EVENT\n"
    archives = spark.createDataFrame([
        ("X_CAR_20250106.zip", _zip([("a/x.CSV", semicolon_cp1252.encode("cp1252")),
                                     ("notes.txt", b"not a csv")])),
        ("X_Observasi_20250107.zip", _zip([("obs.csv", bom_tab.encode("utf-8"))])),
        ("X_soak_20250108.zip", _zip([("o.csv", oak_no_role.encode())])),
    ], "archive string, content binary")
    records = ar.member_records(ar.archive_members(archives))
    dialects = {r.member: r for r in ar.dialect_summary(records).collect()}
    assert set(dialects) == {"a/x.CSV", "obs.csv", "o.csv"}
    assert (dialects["a/x.CSV"].delimiter, dialects["a/x.CSV"].encoding) == (";", "cp1252")
    assert (dialects["obs.csv"].delimiter, dialects["obs.csv"].encoding) == ("\t", "utf-8")
    assert dialects["obs.csv"].n_rows == 1
    names = {(r.member, r.col_ord): (r.raw_name, r.name)
             for r in ar.header_fields(records).collect()}
    assert names[("obs.csv", 1)] == ("\ufeffNo ID", "No ID")
    staged = merge_changes(export_change_rows(records, 1), None, "b", "2025-01-15 12:00:00")
    got = {(r.dataset, r.record_key): r for r in staged.collect()}
    assert got[("findings", "7")].person_id == "101"
    assert got[("findings", "7")].status == "Closed"
    assert got[("observations", "1")].mode == "REAL\nTIME"
    assert got[("oak", "5")].person_id == "300"


def test_merge_overwrites_only_present_columns(spark):
    stored = merge_changes(_changes(spark, [("k", 1, "a", "b", True, True)]), None,
                           "b1", "2025-01-01 00:00:00")
    update = _changes(spark, [("k", 2, None, None, True, False)])
    row = merge_changes(update, stored, "b2", "2025-01-02 00:00:00").collect()[0]
    assert row.person_id is None          # a NULL in a carried column overwrites
    assert row.status == "b"              # a column the file lacks keeps its value
    assert row.batch_id == "b2"


def _changes(spark, rows):
    from pyspark.sql import functions as F

    from shiftscore.operators.merge import STAGE_VALUES, has
    out = None
    for key, batch, person, status, has_person, has_status in rows:
        df = spark.createDataFrame([("findings", key, batch, "z.zip", "m.csv", 1, person, status)],
                                   "dataset string, record_key string, batch int, archive string, "
                                   "member string, row_ord bigint, person_id string, status string")
        cols = [F.col(c) for c in ("dataset", "record_key", "batch", "archive", "member", "row_ord")]
        for c in STAGE_VALUES:
            if c == "person_id":
                cols += [F.col(c), F.lit(has_person).alias(has(c))]
            elif c == "status":
                cols += [F.col(c), F.lit(has_status).alias(has(c))]
            else:
                typ = "int" if c in ("year", "month", "day", "hour", "minute") else "string"
                cols += [F.lit(None).cast(typ).alias(c), F.lit(False).alias(has(c))]
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def test_dialect_override(spark):
    # Made-up member whose comma header would win detection; the override
    # forces semicolons.
    data = "a,b;c\n1,2;3\n".encode()
    archives = spark.createDataFrame([("Y_CAR_20250106.zip", _zip([("f.csv", data)]))],
                                     "archive string, content binary")
    members = ar.archive_members(archives)
    detected = ar.dialect_summary(ar.member_records(members)).first()
    assert detected.delimiter == ","
    overrides = spark.createDataFrame([("Y_CAR_20250106.zip", "f.csv", ";", None)],
                                      "archive string, member string, delimiter string, "
                                      "encoding string")
    forced = ar.dialect_summary(ar.member_records(members, overrides)).first()
    assert (forced.delimiter, forced.encoding, forced.n_columns) == (";", "utf-8", 2)


def test_no_member_or_row_is_lost(spark):
    """Made-up members: a very long field, a blank first line, a byte-order
    mark before a quoted header, and one without a dialect."""
    content = _zip([
        ("long.csv", "#Task,Deskripsi\n1," + "x" * 200_000 + "\n2,y\n"), ("blank.csv", "\n#Task,Status\n3,OPEN\n"),
        ("mark.csv", "\ufeff\"#Task\",Status\n4,OPEN\n"), ("none.csv", "just text\n")])
    archives = spark.createDataFrame([("CAR.zip", content)], "archive string, content binary")
    records = ar.member_records(ar.archive_members(archives))
    summary = {r.member: (r.n_columns, r.n_rows) for r in ar.dialect_summary(records).collect()}
    assert summary == {"long.csv": (2, 2), "blank.csv": (2, 1), "mark.csv": (2, 1), "none.csv": (0, 0)}
    names = {(r.member, r.name) for r in ar.header_fields(records).collect() if r.col_ord == 1}
    assert names == {(m, "#Task") for m in ("long.csv", "blank.csv", "mark.csv")}
    keys = {r.member: (r.key_column, r.renamed) for r in key_alias_summary(records).collect()}
    assert keys == {"long.csv": ("#Task", False), "blank.csv": ("#Task", False), "mark.csv": ("#Task", False),
                    "none.csv": (None, False)}
    assert {r.record_key for r in export_change_rows(records, 1).collect()} == {"1", "2", "3", "4"}


def test_only_the_dataset_s_own_key_label_counts(spark):
    """Made-up members: another dataset's key label is no key, also beside
    the right one."""
    archives = spark.createDataFrame([
        ("OAK.zip", _zip([("both.csv", "No ID,No Id\n1,2\n"), ("other.csv", "No ID,Jenis TP\n3,x\n")])),
        ("Coaching.zip", _zip([("both.csv", "No Id,No ID\n4,5\n"), ("other.csv", "No Id,NPK Coach\n6,7\n")])),
    ], "archive string, content binary")
    records = ar.member_records(ar.archive_members(archives))
    assert {(r.dataset, r.record_key) for r in export_change_rows(records, 1).collect()} == {
        ("oak", "2"), ("coachings", "5")}
    assert {(r.dataset, r.member, tuple(r.reasons)[0]) for r in export_rejects(records).collect()
            if "bad_key" in r.reasons} == {("oak", "other.csv", "bad_key"), ("coachings", "other.csv", "bad_key")}


def test_merging_shuffles_the_order_of_a_row_once(spark):
    changes = _changes(spark, [("k", 1, "a", "b", True, True), ("k", 2, None, "c", True, False), ("l", 1, "d", "e", True, True)])
    merged = merge_latest(latest_changes(changes), "b", "2025-01-15 12:00:00")
    assert "max_by" not in merged._jdf.queryExecution().executedPlan().toString()  # one per column, each with the order
    assert {r.record_key: (r.person_id, r.status) for r in merged.collect()} == {"k": (None, "b"), "l": ("d", "e")}


def test_staged_keys_merge_without_a_shuffle(spark, tmp_path):
    changes = _changes(spark, [("k", 2, None, "c", True, False), ("l", 1, "d", "e", True, True)])
    latest_changes(changes).write.parquet(str(tmp_path / "staging"))
    standing = spark.read.parquet(str(tmp_path / "staging"))
    added = add_changes(standing, _changes(spark, [("k", 1, "a", "b", True, True)]))  # late, but older than k's other row
    merged = merge_latest(standing, "b", "2025-01-15 12:00:00")
    assert [df._jdf.queryExecution().executedPlan().toString().count("Exchange ") for df in (added, merged)] == [1, 0]
    assert {r.record_key: (r.person_id, r.status) for r in merge_latest(added, "b", "2025-01-15 12:00:00").collect()} == {
        "k": (None, "b"), "l": ("d", "e")}

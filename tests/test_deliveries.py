"""Folders of ZIP files, some damaged; all records are made up."""

import io
import uuid
import zipfile
from dataclasses import replace

from shiftscore.functions.time import parse_due_date
from shiftscore.operators.exports import export_change_rows
from shiftscore.operators.merge import merge_changes
from shiftscore.plans.exports import load_delivery_folder
from shiftscore.plans.params import DEFAULT_RUN
from shiftscore.session import output_root
from shiftscore.sources import archives as ar


def packed(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return out.getvalue()


def test_damaged_files_do_not_stop_the_others(spark, tmp_path):
    good = packed({"one.csv": "#Task,Status\n1,OPEN\n1,CLOSED\n2.0,OPEN\n,OPEN\n", "two.CSV": "Other,Status\n1,OPEN\n",
                   "plain.csv": "just a line\n", "notes.txt": "x"})
    broken = bytearray(packed({"bad.csv": "#Task,Status\n5,OPEN\n", "fine.csv": "#Task,Status\n6,OPEN\n"}))
    broken[broken.index(b"5,OPEN")] = ord("7")
    files = {"A CAR+1%.zip": good, "B.ZIP": bytes(broken), "C.zip": good[:60], "D.zip": b"", "E.zip": packed({"notes.txt": "x"}),
             "F_OAK.zip": packed({"oak.csv": "No Id,Tipe Observer\n1,Observer\n2,Observee\n"}), "readme.md": b"no archive"}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    run = replace(DEFAULT_RUN, batch_id=uuid.uuid4().hex)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in load_delivery_folder(spark, str(tmp_path), run).collect()}
    assert found == {
        ("A CAR+1%.zip", "one.csv"): ("findings", "loaded", 4, 2), ("A CAR+1%.zip", "two.CSV"): ("findings", "no_key", 1, 0),
        ("A CAR+1%.zip", "plain.csv"): ("findings", "no_dialect", 0, 0), ("B.ZIP", "bad.csv"): ("findings", "bad_member", 0, 0),
        ("B.ZIP", "fine.csv"): ("findings", "loaded", 1, 1), ("C.zip", None): ("findings", "bad_archive", 0, 0),
        ("D.zip", None): ("findings", "bad_archive", 0, 0), ("E.zip", None): ("findings", "no_csv", 0, 0),
        ("F_OAK.zip", "oak.csv"): ("oak", "loaded", 2, 1)}
    staged = spark.read.parquet(f"{output_root(spark)}/deliveries/{run.batch_id}/*/staging").where("dataset = 'findings'")
    assert sorted((r["record_key"], r["status"]) for r in staged.collect()) == [("1", "CLOSED"), ("2", "OPEN"), ("6", "OPEN")]


def staged_rows(spark, name, text):
    archives = spark.createDataFrame([(name, bytearray(packed({"m.csv": text})))], "archive string, content binary")
    records = ar.member_records(ar.archive_members(archives))
    return merge_changes(export_change_rows(records, 1), None, "b", "2025-01-01 00:00:00").collect()


def test_person_comes_from_the_datasets_own_label(spark):
    people = "NPK Pelapor,NPK Coach,NPK Karyawan Observer,NPK Observee,NPK Coachee,Lokasi,Topik"
    for name, key, person in (("oak.zip", "No Id", "o"), ("Coaching.zip", "No ID", "c"), ("Observasi.zip", "No ID", "r"), ("CAR.zip", "#Task", "r")):
        row, = staged_rows(spark, name, f"{key},{people}\n1,r,c,o,seen,coached,pit,belts\n")
        assert (row["person_id"], row["observee_id"], row["coachee_id"], row["area"], row["topic"]) == (person, "seen", "coached", "pit", "belts")
    row, = staged_rows(spark, "oak.zip", "No Id,NPK Pelapor\n1,r\n")
    assert row["person_id"] is None


def test_date_parts_are_digits(spark):
    texts = ["5", " 5.0 ", "5d", "5f", "1e1", "5.5", "0x5", "", "99999999999"]
    rows = staged_rows(spark, "CAR.zip", "#Task,Tanggal\n" + "".join(f"{i},{t}\n" for i, t in enumerate(texts)))
    assert [r["day"] for r in sorted(rows, key=lambda r: int(r["record_key"]))] == [5, 5] + [None] * 7


def test_due_days_have_one_or_two_digits(spark):
    texts = ["5-Jan-2025", " 05-jan-2025 ", "005-Jan-2025", "5-Jan-25", "31-Feb-2025", "5-Jan-2025x", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_due_date("t").alias("d")).collect()
    assert [r["d"] is not None for r in rows] == [True, True] + [False] * 5

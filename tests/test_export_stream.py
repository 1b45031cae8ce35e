"""Archives that arrive in any order; all records are made up."""

import datetime as dt
import itertools

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shiftscore.plans import exports
from shiftscore.streaming.export_ingest import export_stream_ingest

from .conftest import as_bag
from .test_deliveries import packed

DATED = "#Task,Status,Tahun,Bulan,Tanggal,Jam,Menit\n"
ARCHIVES = [
    # The first line of key 1 is replaced within its member, so it sets no week.
    ("a_CAR_20250101.zip", DATED + "1,OPEN,2024,12,2,8,0\n1,OPEN,,,,,\n2,OPEN,2025,1,6,8,0\n3,OPEN,2025,2,30,8,0\n"),
    ("b_CAR_20250108.zip", DATED + "1,PROGRESS,2025,1,14,8,0\n2,PROGRESS,2025,1,20,9,0\n"),
    # Without date columns the stored event time stays.
    ("c_CAR_20250115.zip", "#Task,Status\n1,CLOSED\n3,CLOSED\n"),
    ("d_CAR_20250122.zip", DATED + "1,CLOSED,2025,1,27,8,0\n3,CLOSED,2025,2,3,8,0\n"),
]


def deliver(folder, number, archives):
    rows = {"archive": [a for a, _ in archives], "modified_at": [dt.datetime(2025, 1, 1)] * len(archives),
            "content": [packed({"m.csv": text}) for _, text in archives]}
    pq.write_table(pa.table(rows), folder / "export_archives.parquet" / f"part-{number}.parquet")


@pytest.fixture()
def folder(tmp_path):
    (tmp_path / "export_archives.parquet").mkdir()
    pq.write_table(pa.table({"subcategory": ["x"], "added_at": [dt.datetime(2025, 1, 1)]}), tmp_path / "flag_subcategories.parquet")
    return tmp_path


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0), (1, 3, 0, 2)])
def test_corrected_dates_keep_their_week_in_any_order(spark, folder, order):
    for number, place in enumerate(order):
        deliver(folder, number, [ARCHIVES[place]])
        if number == 1:
            # A run in between; the next one goes on from its checkpoint.
            export_stream_ingest(spark, str(folder)).count()
    found = export_stream_ingest(spark, str(folder), max_files_per_trigger=1)
    assert {(r["record_key"], r["week_key"], str(r["event_ts"]), r["status"]) for r in found.collect()} == {
        ("1", "2025-W03", "2025-01-27 08:00:00", "CLOSED"), ("2", "2025-W02", "2025-01-20 09:00:00", "PROGRESS"),
        ("3", "2025-W06", "2025-02-03 08:00:00", "CLOSED")}
    want = exports.daily_export_load(spark, str(folder))
    assert as_bag(found.drop("week_key").collect()) == as_bag(want.drop("week_key").collect())


def test_repeated_batches_change_nothing(spark, folder):
    for number, archives in enumerate(itertools.batched(ARCHIVES, 2)):
        deliver(folder, number, archives)
    state = str(folder / "state")
    first = as_bag(export_stream_ingest(spark, str(folder), state_dir=state).collect())
    # As after a crash between a batch's write and its commit.
    rows = spark.read.parquet(state + "/rows")
    rows.unionByName(rows).write.parquet(str(folder / "again" / "rows"))
    again = export_stream_ingest(spark, str(folder), state_dir=str(folder / "again"))
    assert as_bag(again.collect()) == first

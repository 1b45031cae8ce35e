"""Edge cases of the column expressions."""

import datetime as dt

from pyspark.sql import functions as F

from shiftscore.functions.display import band, id_stamp, parse_percent, percent_text
from shiftscore.functions.text import clean_key, null_tokens_to_null
from shiftscore.functions.time import as_timestamp_ntz, event_time, iso_week_key, parse_due_date
from shiftscore.operators.roster import layer_number


def _col(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_key(spark):
    got = _col(spark, ["123", " 123 ", "123.0", "123.00", "", "nan", None, "\t7.0 ", "a.0.0"],
               clean_key)
    assert got == ["123", "123", "123", "123.00", None, None, None, "7", "a.0"]


def test_null_tokens(spark):
    got = _col(spark, [" OFF ", "", "  ", "nan", "None", "none", None], null_tokens_to_null)
    assert got == ["OFF", None, None, None, None, "none", None]


def test_iso_week_and_event_time(spark):
    df = spark.createDataFrame(
        [(2024, 12, 30, 0, 0), (2021, 1, 3, 23, 59), (2024, 11, 4, 6, 0),
         (2025, 2, 31, 1, 1), (2025, 1, 1, 24, 0), (None, 1, 1, 1, 1)],
        "year int, month int, day int, hour int, minute int")
    got = [r[0] for r in df.select(iso_week_key(event_time())).collect()]
    assert got == ["2025-W01", "2020-W53", "2024-W45", None, None, None]


def test_due_date(spark):
    got = _col(spark, ["05-Jan-2025", " 5-jan-2025 ", "31-Feb-2025", "5-Jan-25", "2025-01-05",
                       "TBA", "", None], parse_due_date)
    assert got == [dt.date(2025, 1, 5), dt.date(2025, 1, 5), None, None, None, None, None, None]


def test_layer_number(spark):
    got = _col(spark, ["Layer 1", " layer 2 ", "L1/2", "Staff", "Layer 5", "", None], layer_number)
    assert got == [1, 2, 12, None, 5, None, None]


def test_bands_and_percent(spark):
    assert _col(spark, [100, 99, 75, 74, 0, None], band, "v int") == [
        "#4CAF50", "#FFC107", "#FFC107", "#F44336", "#F44336", None]
    assert _col(spark, [83.0, 0.0, 12.25, 12.35, None], percent_text, "v double") == [
        "83%", "0%", "12.2%", "12.4%", ""]
    assert _col(spark, [" 83 % ", "83", "", "abc", None], parse_percent) == [
        83.0, 83.0, None, None, None]


def test_indonesian_stamp(spark):
    row = spark.range(1).select(id_stamp(as_timestamp_ntz("2024-01-14 07:05:00"))).first()
    assert row[0] == "MINGGU, 14 JANUARI 2024 07:05"

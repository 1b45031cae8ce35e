"""Display expressions for report tables: percent text, colour bands and
the Indonesian date stamp used in titles and captions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftscore.functions.text import strip_ws

# Colour bands of a score: green from 100, amber from 75, red below.
BAND_GREEN = "#4CAF50"
BAND_AMBER = "#FFC107"
BAND_RED = "#F44336"
GREEN_FROM = 100
AMBER_FROM = 75

# Indonesian weekday names, Monday first.
WEEKDAYS_ID = ("SENIN", "SELASA", "RABU", "KAMIS", "JUMAT", "SABTU", "MINGGU")
# Indonesian month names, January first.
MONTHS_ID = ("JANUARI", "FEBRUARI", "MARET", "APRIL", "MEI", "JUNI", "JULI",
             "AGUSTUS", "SEPTEMBER", "OKTOBER", "NOVEMBER", "DESEMBER")


def band(score: Column | str) -> Column:
    score = F.col(score) if isinstance(score, str) else score
    return (F.when(score >= GREEN_FROM, BAND_GREEN)
            .when(score >= AMBER_FROM, BAND_AMBER)
            .when(score.isNotNull(), BAND_RED))


def percent_text(value: Column | str) -> Column:
    """``83%`` for whole numbers, one decimal (half to even) otherwise,
    and an empty text for NULL."""
    value = F.col(value) if isinstance(value, str) else value
    v = value.cast("double")
    whole = F.format_string("%d%%", v.cast("bigint"))
    decimal = F.format_string("%.1f%%", F.bround(v, 1))
    return (F.when(value.isNull(), F.lit(""))
            .when(v == F.floor(v), whole)
            .otherwise(decimal))


def parse_percent(text: Column | str) -> Column:
    """Percentage text back to a number; blank or invalid gives NULL."""
    cleaned = F.regexp_replace(strip_ws(text), "%", "")
    return F.when(cleaned != "", cleaned).try_cast("double")


def id_stamp(ts: Column) -> Column:
    """``RABU, 15 JANUARI 2025 12:00`` for a zone-less timestamp."""
    weekday = F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS_ID]),
                           F.weekday(ts) + 1)
    month = F.element_at(F.array(*[F.lit(m) for m in MONTHS_ID]), F.month(ts))
    return F.concat(weekday, F.lit(", "), F.date_format(ts, "dd"), F.lit(" "), month,
                    F.lit(" "), F.date_format(ts, "yyyy HH:mm"))

"""Date and time expressions: event times, ISO weeks, due dates, ageing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Due dates are exported as day-monthname-year, such as 05-Jan-2024.
DUE_DATE_FORMAT = "d-MMM-yyyy"
DUE_DATE_SHAPE = "^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$"


def as_timestamp_ntz(value: str | dt.datetime) -> Column:
    """A zone-less timestamp literal, used for the run's ``as_of``."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp_ntz")


def event_time(year: str = "year", month: str = "month", day: str = "day",
               hour: str = "hour", minute: str = "minute") -> Column:
    """Local event time from five parts with zero seconds.

    NULL when a part is NULL or the value does not exist (day 31 of a
    30-day month, hour 24, ...), instead of failing the load.
    """
    return F.try_make_timestamp_ntz(
        F.col(year), F.col(month), F.col(day), F.col(hour), F.col(minute),
        F.lit(0))


def iso_week_key(ts: Column | str) -> Column:
    """ISO-8601 week label such as ``2025-W01``; NULL for a NULL time."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.concat(
        F.extract(F.lit("YEAROFWEEK"), ts).cast("string"),
        F.lit("-W"),
        F.lpad(F.weekofyear(ts).cast("string"), 2, "0"))


def iso_week_key_of_date(d: Column | str) -> Column:
    d = F.col(d) if isinstance(d, str) else d
    return iso_week_key(d.cast("timestamp_ntz"))


def monday_of(ts: Column | str) -> Column:
    """The Monday (as a date) of the week holding ``ts``."""
    d = F.to_date(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def parse_due_date(text: Column | str) -> Column:
    """Parse a due-date text such as ``5-Jan-2025`` after trimming.

    One- or two-digit day, English three-letter month in any case, four-
    digit year. Anything else, including impossible dates, gives NULL.
    """
    from shiftscore.functions.text import strip_ws
    text = strip_ws(text)
    # The format alone would also read days of more than two digits.
    return F.try_to_date(F.when(text.rlike(DUE_DATE_SHAPE), text), DUE_DATE_FORMAT)


def archive_date(archive: Column | str) -> Column:
    """The export date an archive name carries as its last ``_yyyymmdd``."""
    archive = F.col(archive) if isinstance(archive, str) else archive
    digits = F.regexp_extract(archive, r"_(\d{8})(?:\.[A-Za-z0-9]+)?$", 1)
    return F.try_to_date(F.when(digits != "", digits), "yyyyMMdd")

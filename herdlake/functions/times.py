"""Reading dates and times that the sources keep as text.

All results are independent of the session time zone: event times are read
as UTC instants and calendar days are taken from epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alarm times: ISO local time, optional fraction of up to six digits,
# optional trailing Z, and either 'T' or one space between date and time.
_EVENT_TIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?Z?$"
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reading_day(c) -> Column:
    """DATE of a reading day written ``yyyyMMdd`` or ``yyyy-MM-dd``; NULL otherwise."""
    c = _col(c)
    return (
        F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))
        .when(c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
    )


def compact_day(c) -> Column:
    """DATE of a day written exactly as eight digits ``yyyyMMdd``; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def dmy_date(c, trim: bool = True) -> Column:
    """DATE written ``dd/MM/yyyy`` (two-digit day and month, real date); NULL otherwise."""
    c = _col(c)
    if trim:
        c = F.btrim(c, F.lit(" "))
    return F.when(c.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(c, "dd/MM/yyyy"))


def event_time(c) -> Column:
    """UTC TIMESTAMP of an alarm time text; NULL for empty, malformed or impossible times."""
    c = _col(c)
    utc_text = F.concat(F.regexp_replace(c, "Z$", ""), F.lit("Z"))
    return F.when(c.rlike(_EVENT_TIME), F.try_to_timestamp(utc_text))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))

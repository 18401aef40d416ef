"""Date parsing and calendar expressions."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd from year 1 on, optionally followed by a space and a time of day (with optional fraction).
DAY_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?$"


def parse_day(c: Column) -> Column:
    """Date of an ISO day, or an ISO date-time whose time is dropped.

    Anything else - day-first forms, impossible days such as 2024-02-30,
    markers and junk - gives NULL rather than an error, so one bad value
    never stops a large scan.
    """
    return F.when(F.regexp_like(c, F.lit(DAY_TEXT)), F.substring(c, 1, 10).try_cast("date"))


def utc_date(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def check_day(day: str | _dt.date) -> _dt.date:
    """Validate a batch day given as a date or eight digits yyyyMMdd.

    Raises ValueError before any data is read, so a malformed day never
    silently matches nothing.
    """
    if isinstance(day, _dt.datetime):
        return day.date()
    if isinstance(day, _dt.date):
        return day
    if isinstance(day, str) and re.fullmatch(r"[0-9]{8}", day):
        return _dt.datetime.strptime(day, "%Y%m%d").date()
    raise ValueError(f"day must be a date or eight digits yyyyMMdd, got {day!r}")


def padded_name(d: Column, pattern: str, width: int = 9) -> Column:
    """English month or day name, blank-padded on the right to a fixed width."""
    return F.rpad(F.date_format(d, pattern), width, " ")

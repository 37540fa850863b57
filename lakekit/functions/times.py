"""Time parsing for tracker exports and client events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tracker times are zoneless text such as "3:07 PM 11-4-2022": hour 1-12, minute
# with or without a leading zero, AM/PM, then month-day-year without padding.
TRACKER_TIME_FORMAT = "h:m a M-d-yyyy"


def parse_tracker_time(col: Column | str, fmt: str = TRACKER_TIME_FORMAT, strict: bool = False) -> Column:
    """Parse tracker text to a timestamp; text that does not match (including
    'NULL' and '') gives NULL.  ``strict=True`` raises on bad text instead."""
    c = F.col(col) if isinstance(col, str) else col
    if strict:
        return F.to_timestamp(c, F.lit(fmt))
    return F.try_to_timestamp(c, F.lit(fmt))


def days_between(end: Column, start: Column) -> Column:
    """Signed difference in calendar days (23:59 to 00:01 next day is 1)."""
    return F.datediff(F.to_date(end), F.to_date(start))


def hours_between(end: Column, start: Column) -> Column:
    """Signed difference in hours as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000.0)


def utc_day_of_millis(col: Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(col / F.lit(86_400_000)).cast("int"))

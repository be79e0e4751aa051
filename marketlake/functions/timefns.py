"""Calendar and duration functions with the semantics the metrics need."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_day_diff(later: Column, earlier: Column) -> Column:
    """Calendar days from ``earlier`` to ``later``: 23:59 to 00:00 the next day is 1.

    Both dates are truncated to the day first, so the time of day never
    matters; NULL when either side is NULL.
    """
    return F.datediff(F.to_date(later), F.to_date(earlier))


def second_boundaries(start: Column, end: Column) -> Column:
    """Whole-second boundaries crossed from ``start`` to ``end``.

    Both instants are truncated to the second before subtracting, so 0.9 s to
    1.1 s counts as 1. Zone-free timestamps are read as UTC.
    """
    def seconds(c: Column) -> Column:
        return F.unix_seconds(c.cast("timestamp"))
    return (seconds(end) - seconds(start)).cast("bigint")


def month_start(d: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(d), "month")


def as_instant(value: dt.datetime | str) -> Column:
    """A literal instant. Naive datetimes and strings are taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def same_time_on_day(ts: Column, day: dt.date) -> Column:
    """``ts`` moved to ``day`` at the same time of day (zone-free)."""
    midnight = F.to_date(ts).cast("timestamp_ntz")
    offset = ts - midnight
    return F.lit(day).cast("timestamp_ntz") + offset

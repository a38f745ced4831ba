"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned tumbling window."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(to_microseconds(duration))))


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / timedelta(days=1).total_seconds())
    utc_date = F.date_from_unix_date(epoch_days.cast("int"))
    return F.date_sub(utc_date, F.weekday(utc_date))


def gap_exceeds(
    timestamp: Column | str, previous: Column | str, max_gap: timedelta
) -> Column:
    """Return whether ``timestamp`` is more than ``max_gap`` after ``previous``."""
    return F.unix_micros(timestamp) - F.unix_micros(previous) > to_microseconds(max_gap)

"""UTC day and second-of-day arithmetic on timestamps.

Everything is computed from epoch seconds, so results do not depend on the
session time zone. Realtime feeds report whole UTC seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_day(ts: Column | str) -> Column:
    """Calendar day (UTC) of a timestamp, as a date."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / DAY_SECONDS).cast("int"))


def second_of_day(ts: Column | str) -> Column:
    """Seconds since UTC midnight, as a long."""
    return F.pmod(F.unix_seconds(_c(ts)), F.lit(DAY_SECONDS))


def day_start_seconds(ts: Column | str) -> Column:
    """Epoch seconds of the UTC midnight starting the timestamp's day."""
    s = F.unix_seconds(_c(ts))
    return s - F.pmod(s, F.lit(DAY_SECONDS))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (negative if reversed)."""
    return F.unix_seconds(_c(later)) - F.unix_seconds(_c(earlier))


def utc_timestamp(text: Column | str, pattern: str) -> Column:
    """Parse wall-clock text as UTC regardless of the session zone; NULL if invalid."""
    return F.try_to_timestamp(F.concat(_c(text), F.lit(" +0000")), F.lit(pattern + " Z"))

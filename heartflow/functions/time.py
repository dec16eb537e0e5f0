"""Calendar buckets of a timestamp, always in UTC.

They work on epoch microseconds, so the result does not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _floor_micros(ts: Column, unit: int) -> Column:
    us = F.unix_micros(ts)
    return us - F.pmod(us, F.lit(unit))


def utc_minute(ts: Column) -> Column:
    """``ts`` truncated to its UTC minute, as a timestamp."""
    return F.timestamp_micros(_floor_micros(ts, MICROS_PER_MINUTE))


def utc_hour(ts: Column) -> Column:
    """``ts`` truncated to its UTC hour, as a timestamp."""
    return F.timestamp_micros(_floor_micros(ts, MICROS_PER_HOUR))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    days = (_floor_micros(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def micros_between(later: Column, earlier: Column) -> Column:
    """Whole microseconds from ``earlier`` to ``later``."""
    return F.unix_micros(later) - F.unix_micros(earlier)

"""Time-bucket expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

_UNITS = {
    "microsecond": 1, "microseconds": 1,
    "millisecond": 1_000, "milliseconds": 1_000,
    "second": MICROS_PER_SECOND, "seconds": MICROS_PER_SECOND,
    "minute": 60 * MICROS_PER_SECOND, "minutes": 60 * MICROS_PER_SECOND,
    "hour": 3600 * MICROS_PER_SECOND, "hours": 3600 * MICROS_PER_SECOND,
    "day": 86400 * MICROS_PER_SECOND, "days": 86400 * MICROS_PER_SECOND,
}


def duration_micros(text: str) -> int:
    """Parse a duration such as ``"1 hour"`` or ``"10 minutes"`` into microseconds."""
    total = 0
    parts = text.split()
    if len(parts) % 2:
        raise ValueError(f"bad duration: {text!r}")
    for amount, unit in zip(parts[::2], parts[1::2]):
        if unit.lower() not in _UNITS:
            raise ValueError(f"bad duration unit in {text!r}")
        total += int(amount) * _UNITS[unit.lower()]
    if total <= 0:
        raise ValueError(f"duration must be positive: {text!r}")
    return total


def floor_time(ts: Column, duration: str) -> Column:
    """Start of the epoch-aligned bucket holding ``ts`` (UTC hours, minutes, days)."""
    step = duration_micros(duration)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400 * MICROS_PER_SECOND)).cast("int"))


def micros_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in microseconds, as a long."""
    return F.unix_micros(later) - F.unix_micros(earlier)

"""Time helpers: lookback cutoffs, UTC dates and window bounds."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def as_utc(instant: datetime | str) -> datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text (naive means UTC)."""
    if isinstance(instant, str):
        instant = datetime.fromisoformat(instant.replace("Z", "+00:00"))
    if instant.tzinfo is None:
        return instant.replace(tzinfo=timezone.utc)
    return instant.astimezone(timezone.utc)


def lookback_cutoff(as_of: datetime | str, minutes: int) -> datetime:
    """``as_of`` minus ``minutes``, cut down to the whole second, in UTC.

    The dashboard offers lookbacks of 1 to 60 minutes.
    """
    if not 1 <= int(minutes) <= 60:
        raise ValueError(f"lookback must be 1 to 60 minutes, got {minutes}")
    cutoff = as_utc(as_of) - timedelta(minutes=int(minutes))
    return cutoff.replace(microsecond=0)


def ts_literal(instant: datetime | str) -> Column:
    """A TIMESTAMP literal for a UTC instant."""
    return F.lit(as_utc(instant))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session zone; NULL stays NULL."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)

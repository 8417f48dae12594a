"""The reporting instant and UTC calendar boundaries.

Every report takes an explicit ``as_of`` instead of reading the clock, so a
run can be replayed and checked.  All calendar arithmetic is in UTC.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The default reporting instant of every job.
DEFAULT_AS_OF = datetime(2024, 1, 30, 18, 0, 0, tzinfo=timezone.utc)


def to_utc(as_of: datetime | str | None) -> datetime:
    """Return ``as_of`` as a zone-aware UTC datetime.

    Naive datetimes and ISO strings without an offset are read as UTC.
    """
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if isinstance(as_of, date) and not isinstance(as_of, datetime):
        as_of = datetime(as_of.year, as_of.month, as_of.day)
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def utc_midnight(as_of: datetime | str | None) -> datetime:
    """Midnight UTC at the start of ``as_of``'s day ("today")."""
    t = to_utc(as_of)
    return t.replace(hour=0, minute=0, second=0, microsecond=0)


def ts(value: datetime) -> Column:
    """A timestamp literal for a zone-aware datetime."""
    return F.lit(to_utc(value)).cast("timestamp")


def day_of(col: Column | str) -> Column:
    """Midnight UTC of a timestamp's day (needs a UTC session time zone)."""
    return F.date_trunc("day", F.col(col) if isinstance(col, str) else col)


def month_of(col: Column | str) -> Column:
    """First instant (00:00 UTC) of a timestamp's calendar month."""
    return F.date_trunc("month", F.col(col) if isinstance(col, str) else col)


def hours(n: float) -> timedelta:
    return timedelta(hours=n)


def days(n: float) -> timedelta:
    return timedelta(days=n)

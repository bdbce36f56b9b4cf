"""Calendar arithmetic on instants, independent of the session time zone.

``F.to_date`` on a TIMESTAMP follows ``spark.sql.session.timeZone``; the
pipeline defines its days in UTC, so it derives them from epoch seconds
instead.  Everything here is a built-in expression and stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of an instant (NULL stays NULL)."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """The first day of the UTC calendar month of an instant."""
    return F.trunc(utc_day(ts), "month")


def epoch_instant(epoch_seconds: int) -> Column:
    """A constant instant from epoch seconds (folded by the optimizer)."""
    return F.timestamp_seconds(F.lit(int(epoch_seconds)))


def run_instant(epoch_seconds: int | None = None) -> Column:
    """One whole-second instant for every row of a load.

    The clock is read once, here on the driver, and enters the plan as a
    literal, so all rows of the load carry the same value (unlike
    ``current_timestamp()``, which each query evaluates afresh).
    """
    import time as _clock
    at = int(_clock.time()) if epoch_seconds is None else int(epoch_seconds)
    return F.timestamp_seconds(F.lit(at))


def day_number(day: str | Column) -> Column:
    """Days since 1970-01-01 of a DATE."""
    return F.unix_date(_col(day))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (both DATE)."""
    return F.datediff(_col(later), _col(earlier))

"""Incremental tables: extend a stored extract with rows newer than it holds.

The stored extract is partitioned by the UTC month of its timestamp (the
``period`` column, dropped again by ``stored_rows``).  The mark lookup reads
only the newest partition, and time-bounded reads skip older months.  Month
folders keep files large even for a narrow extract; a day grain is available
for extracts large enough to fill a day folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from adoptlens.functions.time import utc_day, utc_month
from adoptlens.operators.filters import newer_than


def _period(ts: str | Column, grain: str) -> Column:
    return utc_day(ts) if grain == "day" else utc_month(ts)


def latest_instant(stored: DataFrame, ts: str, period: str | None = "period") -> int | None:
    """The largest ``ts`` of a stored table in microseconds since 1970, or None when it is empty.

    Whole microseconds name one instant whatever the time zone of the session or the
    machine, which a date and time without a zone does not in the hour that clocks
    repeat.  For a partitioned table the newest partition is found first from partition
    values alone, and only that partition's files are read for the exact instant.
    """
    if period and period in stored.columns:
        top = stored.agg(F.max(F.unix_date(period)).alias("p")).first()["p"]
        if top is None:
            return None
        stored = stored.filter(F.col(period) == F.date_from_unix_date(F.lit(top)))
    return stored.agg(F.unix_micros(F.max(ts)).alias("m")).first()["m"]


def append_new(warehouse, table: str, extract: DataFrame | Callable[[int | None], DataFrame], ts: str = "timestamp",
               grain: str = "month", period: str = "period") -> int | None:
    """Create ``table`` from ``extract`` on the first run; later runs append
    only rows strictly newer than the table's latest ``ts``.

    The mark is one value shared by all rows, so rows at or before it (late
    or tied rows) are not loaded; ``full_refresh`` recovers them.  An empty
    existing table counts as a first load.  There is no key: identical rows
    are all kept.  ``extract`` may be a function of the mark, to read no more
    than it needs.  Returns the mark used (see ``latest_instant``; None on a
    first load).
    """
    mark = latest_instant(warehouse.read(table), ts, period) if warehouse.exists(table) else None
    rows = extract(mark) if callable(extract) else extract
    staged = rows.withColumn(period, _period(ts, grain))
    if mark is None:
        warehouse.replace(table, staged, partition_by=period)
        return None
    instant = F.timestamp_micros(F.lit(mark))
    newer = newer_than(staged, ts, instant).filter(F.col(period) >= _period(instant, grain))
    warehouse.append(table, newer)
    return mark


def full_refresh(warehouse, table: str, extract: DataFrame, ts: str = "timestamp",
                 grain: str = "month", period: str = "period") -> None:
    """Replace ``table`` with the whole extract, recovering skipped rows."""
    warehouse.replace(table, extract.withColumn(period, _period(ts, grain)), partition_by=period)


def stored_rows(warehouse, table: str, period: str = "period") -> DataFrame:
    """The stored extract without its partition column."""
    return warehouse.read(table).drop(period)

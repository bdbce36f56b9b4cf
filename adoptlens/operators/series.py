"""Per-entity time series: previous values, gaps and carried levels.

Windows here are partitioned by entity.  Their input is always reduced first
to one row per entity and instant (or day), so a window partition holds at
most one row per loader run or calendar day of that entity, a size bounded by
time rather than by data volume, even when one entity owns most raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from adoptlens.operators.joins import join_keys


def readings_per_instant(df: DataFrame, entity: str, ts: str, value: str) -> DataFrame:
    """One reading per (entity, instant): the largest non-NULL value there.
    Rows with NULL entity, instant or value are ignored, so repeated rows
    and ties collapse."""
    return (df.filter(F.col(entity).isNotNull() & F.col(ts).isNotNull()
                      & F.col(value).isNotNull())
              .groupBy(entity, ts).agg(F.max(value).alias(value)))


def previous_value(df: DataFrame, keys: Sequence[str], order: str, value: str,
                   prev_order: str, prev_value: str) -> DataFrame:
    """Add the previous row's ``order`` and ``value`` within each key."""
    w = Window.partitionBy(*keys).orderBy(order)
    return (df.withColumn(prev_order, F.lag(order).over(w))
              .withColumn(prev_value, F.lag(value).over(w)))


def fill_levels(daily: DataFrame, keys: Sequence[str], day: str, level: str) -> DataFrame:
    """Carry the last known level over days without one.

    ``daily`` has one row per (keys, day).  For every key with a non-NULL
    level, emit every calendar day from its first to its last non-NULL day;
    ``level`` is that day's value or the latest earlier non-NULL one, and
    ``carried`` tells which.
    """
    known = daily.filter(F.col(level).isNotNull() & F.col(day).isNotNull())
    span = known.groupBy(*keys).agg(F.min(day).alias("_first"), F.max(day).alias("_last"))
    calendar = span.select(*keys, F.explode(F.sequence("_first", "_last")).alias(day))
    joined = join_keys(calendar, known.select(*keys, day, F.col(level).alias("_own")),
                       [*keys, day], how="left")
    w = (Window.partitionBy(*keys).orderBy(day)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return joined.select(
        *keys, day,
        F.last("_own", ignorenulls=True).over(w).alias(level),
        F.col("_own").isNull().alias("carried"),
    )


def zero_filled(daily: DataFrame, keys: Sequence[str], day: str, value: str,
                until: int | None = None) -> DataFrame:
    """A daily flow with explicit zeros on the days without rows.

    For every key, each calendar day from its first to its last day with a
    row gets a row; days without one get ``value`` 0.  With ``until`` (days since
    1970) every key runs up to that day, so that an outage still going on shows.
    The generated calendar is one row per key and day, bounded by the calendar.
    """
    rows = daily.filter(F.col(day).isNotNull())
    if until is not None:
        rows = rows.filter(F.unix_date(day) <= until)
    span = rows.groupBy(*keys).agg(F.min(day).alias("_first"), F.max(day).alias("_last"))
    if until is not None:
        span = span.withColumn("_last", F.date_from_unix_date(F.lit(until).cast("int")))
    calendar = span.select(*keys, F.explode(F.sequence("_first", "_last")).alias(day))
    joined = join_keys(calendar, rows.select(*keys, day, value), [*keys, day], how="left")
    return joined.select(*keys, day, F.coalesce(F.col(value), F.lit(0)).alias(value))


def missing_days(reading_days: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """Days strictly between an entity's first and last reading day on which
    it has no reading.  ``reading_days`` holds one row per (keys, day)."""
    rd = reading_days.filter(F.col(day).isNotNull()).select(*keys, day).distinct()
    span = rd.groupBy(*keys).agg(F.min(day).alias("_first"), F.max(day).alias("_last"))
    inside = (span.filter(F.datediff("_last", "_first") >= 2)
                  .select(*keys, F.explode(F.sequence(F.date_add("_first", 1),
                                                      F.date_sub("_last", 1))).alias(day)))
    return join_keys(inside, rd, [*keys, day], how="left_anti")


def last_complete_day(df: DataFrame, ts: str) -> int | None:
    """The latest UTC day, in days since 1970, that rows reach the last hour of or go beyond."""
    hours = df.agg(F.floor(F.max(F.unix_seconds(ts)) / 3600).alias("h")).first()["h"]
    return None if hours is None else int(hours + 1) // 24 - 1

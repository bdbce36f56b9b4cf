"""Daily aggregations.

All are ``groupBy`` aggregates with a partial (map-side) phase before the
shuffle, so a hot key such as one package with a third of all rows is reduced
to one partial row per task before it is exchanged; no salting is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from adoptlens.functions.time import utc_day


def daily_count(df: DataFrame, ts: str, keys: Sequence[str], out: str,
                day: str = "day") -> DataFrame:
    """Rows per (UTC day of ``ts``, *keys*); a NULL key is its own group."""
    return (df.groupBy(utc_day(ts).alias(day), *keys)
              .agg(F.count(F.lit(1)).alias(out)))


def daily_max(df: DataFrame, ts: str, keys: Sequence[str], value: str, out: str,
              day: str = "day") -> DataFrame:
    """Largest ``value`` per (UTC day of ``ts``, *keys*).  NULLs are ignored;
    an all-NULL group gives NULL.  The maximum, not the last reading."""
    return (df.groupBy(utc_day(ts).alias(day), *keys)
              .agg(F.max(value).alias(out)))


def daily_total(df: DataFrame, value: str, out: str, day: str = "day") -> DataFrame:
    """Sum of ``value`` per day (NULL when all summed values are NULL)."""
    return df.groupBy(day).agg(F.sum(value).cast("bigint").alias(out))


def high_water(df: DataFrame, ts: str):
    """The largest ``ts`` of a table as a Python value (None when empty).

    The aggregate returns one row, so bringing it to the driver is bounded.
    """
    return df.agg(F.max(ts).alias("m")).first()["m"]

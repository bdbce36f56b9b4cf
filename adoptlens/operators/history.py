"""Combining live aggregates with recorded daily history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def merge_history(live: DataFrame, history: DataFrame, keys: Sequence[str],
                  value: str) -> DataFrame:
    """Union live rows and history *before* aggregating; on an overlapping
    key the larger value wins, whichever side it comes from."""
    cols = [*keys, value]
    both = live.select(*cols).unionByName(history.select(*cols))
    return both.groupBy(*keys).agg(F.max(value).alias(value))


def append_history(summary: DataFrame, history: DataFrame) -> DataFrame:
    """Union a live summary and history *after* aggregating; an overlapping
    key keeps both rows."""
    return summary.unionByName(history.select(*summary.columns))

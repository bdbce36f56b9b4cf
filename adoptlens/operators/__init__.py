"""Reusable DataFrame -> DataFrame operators.

They take column names as arguments, so they apply to any event log (a
table of occurrences whose daily measure is a row count) or counter table
(periodic readings of a running total whose daily measure is a maximum).
"""

from adoptlens.operators.filters import keep_values, drop_accounts, after_instant, newer_than
from adoptlens.operators.aggregates import daily_count, daily_max, daily_total, high_water
from adoptlens.operators.history import merge_history, append_history
from adoptlens.operators.align import spine_left_join, outer_align
from adoptlens.operators.series import (
    previous_value, readings_per_instant, fill_levels, missing_days, zero_filled,
)
from adoptlens.operators.joins import join_keys
from adoptlens.operators.ranking import top_k_per_group
from adoptlens.operators.stats import linear_trend, pairwise_correlation

__all__ = [
    "keep_values", "drop_accounts", "after_instant", "newer_than",
    "daily_count", "daily_max", "daily_total", "high_water",
    "merge_history", "append_history", "spine_left_join", "outer_align",
    "previous_value", "readings_per_instant", "fill_levels", "missing_days", "zero_filled",
    "join_keys",
    "top_k_per_group", "linear_trend", "pairwise_correlation",
]

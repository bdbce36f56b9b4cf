"""Joins whose keys may be NULL."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, functions as F


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
              how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (``<=>``).

    A NULL workspace or entity forms its own group in every aggregate, so
    joining such aggregates back together must match NULL keys too.  Key
    columns appear once, taken from the left side (``how`` is ``inner``,
    ``left``, ``left_semi`` or ``left_anti``).  Spark still plans this as a
    hash or sort-merge equi-join on the keys.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_rk_{k}")
    cond = reduce(lambda a, b: a & b,
                  [F.col(k).eqNullSafe(F.col(f"_rk_{k}")) for k in keys])
    out = left.join(renamed, on=cond, how=how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"_rk_{k}" for k in keys])

"""Row filters.  All are plain predicates, so Catalyst pushes them into the
Parquet scan (nested fields included) and they prune row groups."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F

from adoptlens.functions.time import epoch_instant


def keep_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Rows whose ``col`` (may be nested, e.g. ``file.project``) equals one of
    ``values`` exactly.  NULL never matches."""
    return df.filter(F.col(col).isin(list(values)))


def drop_accounts(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Rows whose ``col`` is not NULL and not exactly one of ``values``.

    The NULL test is explicit: ``~isin`` alone keeps NULLs out only by
    three-valued logic, and ``~isin([])`` would keep them.
    """
    c = F.col(col)
    return df.filter(c.isNotNull() & ~c.isin(list(values)))


def removed_accounts(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """The complement of ``drop_accounts``: NULL or excluded rows."""
    c = F.col(col)
    return df.filter(c.isNull() | c.isin(list(values)))


def after_instant(df: DataFrame, ts: str, epoch_seconds: int) -> DataFrame:
    """Rows strictly after a constant instant; NULL instants are dropped."""
    return df.filter(F.col(ts) > epoch_instant(epoch_seconds))


def newer_than(df: DataFrame, ts: str, mark: Column) -> DataFrame:
    """Rows strictly after the instant ``mark``; a NULL on either side keeps nothing."""
    return df.filter(F.col(ts) > mark)

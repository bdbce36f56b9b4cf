"""Exact top-k per group without funnelling a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under a total ``order``.

    Spark plans ``row_number() <= k`` as a window group limit: every task keeps only
    its own first ``k`` rows of a group before the shuffle, so the final ranking of a
    very large group sees at most ``k`` rows from each task.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(F.col(rank_col) <= k)

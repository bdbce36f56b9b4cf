"""Putting several per-day measures side by side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def spine_left_join(spine: DataFrame, others: Sequence[DataFrame],
                    on: str = "day") -> DataFrame:
    """Left-join each frame of ``others`` to ``spine`` on ``on``.

    Every input has one row per ``on`` value (aggregate first), so the joins
    cannot fan out.  Daily frames are small; Spark broadcasts them when their
    measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls
    back to a sort-merge join otherwise.  A NULL key on the spine keeps its
    row with NULL measures, as an equi-join never matches NULL.
    """
    out = spine
    for other in others:
        out = out.join(other, on=on, how="left")
    return out


def outer_align(frames: Sequence[DataFrame], on: str = "day") -> DataFrame:
    """Every non-NULL ``on`` value present in any frame, with each frame's
    BIGINT measures (NULL where a frame has no row).  Each frame must have
    at most one row per ``on`` value.

    Instead of a chain of full outer joins, the frames are unioned with their
    measures in separate columns and grouped once: one shuffle in total.
    """
    measure_cols = [[c for c in f.columns if c != on] for f in frames]
    all_measures = [c for cols in measure_cols for c in cols]
    parts = []
    for f, cols in zip(frames, measure_cols):
        sel = [F.col(on)]
        for m in all_measures:
            sel.append(F.col(m) if m in cols else F.lit(None).cast("bigint").alias(m))
        parts.append(f.filter(F.col(on).isNotNull()).select(*sel))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy(on).agg(*[F.max(m).alias(m) for m in all_measures])

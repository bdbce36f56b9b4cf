"""Statistics computed with Spark's own aggregate functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def linear_trend(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Ordinary least-squares fit ``y = intercept + slope * x`` per key.

    Uses the built-in ``regr_*`` aggregates, which accumulate centred moments
    (numerically stable) in one partial/final aggregation.  Keys with fewer
    than two distinct ``x`` are dropped; ``r2`` is NULL when ``y`` is
    constant.
    """
    pts = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    fit = pts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.countDistinct(x).alias("_nx"),
        F.regr_slope(ys, xs).alias("slope"),
        F.regr_intercept(ys, xs).alias("intercept"),
        F.regr_r2(ys, xs).alias("_r2"),
        F.var_pop(ys).alias("_vy"),
    )
    return (fit.filter(F.col("_nx") >= 2)
               .select(*keys, "n_points", "slope", "intercept",
                       F.when(F.col("_vy") > 0, F.col("_r2")).alias("r2")))


def pairwise_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every unordered pair of ``columns``.

    One aggregation pass computes all pairs; each pair uses only rows where
    both values are non-NULL.  ``correlation`` is NULL with fewer than two
    such rows or when either side is constant over them.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        va = F.when(both, F.col(a).cast("double"))
        vb = F.when(both, F.col(b).cast("double"))
        aggs += [F.count(F.when(both, 1)).alias(f"n{i}"), F.corr(va, vb).alias(f"c{i}"),
                 F.stddev_pop(va).alias(f"sa{i}"), F.stddev_pop(vb).alias(f"sb{i}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(a).alias("signal_a"), F.lit(b).alias("signal_b"),
                 F.col(f"n{i}").cast("bigint").alias("pairs"),
                 F.when((F.col(f"n{i}") >= 2) & (F.col(f"sa{i}") > 0) & (F.col(f"sb{i}") > 0),
                        F.col(f"c{i}")).cast("double").alias("correlation"))
        for i, (a, b) in enumerate(pairs)
    ]
    return wide.select(F.inline(F.array(*rows)))

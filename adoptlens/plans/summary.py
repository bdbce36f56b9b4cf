"""The day-by-day summary of all four signals, and analyses built on it.

Each signal is reduced to one row per day *before* the signals are joined,
so the joins are one-to-one on ``day`` and cannot fan out; daily frames hold
one row per calendar day and stay small at any data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from adoptlens.operators.aggregates import daily_total
from adoptlens.operators.align import outer_align, spine_left_join
from adoptlens.operators.stats import pairwise_correlation

SIGNALS = ("pypi_downloads", "dockerhub_pulls", "github_stars", "slack_messages")


def signal_totals(downloads_daily: DataFrame, pulls_daily: DataFrame,
                  stars_daily: DataFrame, messages_daily: DataFrame) -> list[DataFrame]:
    """Per-day totals of each signal: download counts and message counts
    are summed, pull and star levels summed over entities (running totals,
    not differences)."""
    return [
        daily_total(downloads_daily, "num_downloads", "pypi_downloads"),
        daily_total(pulls_daily, "total_pulls", "dockerhub_pulls"),
        daily_total(stars_daily, "stars", "github_stars"),
        daily_total(messages_daily, "messages", "slack_messages"),
    ]


def daily_summary(downloads_daily: DataFrame, pulls_daily: DataFrame,
                  stars_daily: DataFrame, messages_daily: DataFrame) -> DataFrame:
    """One row per day that has a star total, with all four signals.

    Days with no star row are absent; a signal without rows that day is
    NULL.  The star totals are the spine of three left joins.
    """
    dl, pulls, stars, msgs = signal_totals(downloads_daily, pulls_daily, stars_daily,
                                           messages_daily)
    return spine_left_join(stars, [dl, pulls, msgs]).select("day", *SIGNALS)


def daily_summary_all_days(downloads_daily: DataFrame, pulls_daily: DataFrame,
                           stars_daily: DataFrame, messages_daily: DataFrame) -> DataFrame:
    """Every non-NULL day on which any signal has a row."""
    return outer_align(signal_totals(downloads_daily, pulls_daily, stars_daily,
                                     messages_daily)).select("day", *SIGNALS)


def monthly_summary(downloads_daily: DataFrame, pulls_daily: DataFrame,
                    stars_daily: DataFrame, messages_daily: DataFrame) -> DataFrame:
    """Months: flows summed, levels at their largest daily total."""
    dl, pulls, stars, msgs = signal_totals(downloads_daily, pulls_daily, stars_daily,
                                           messages_daily)

    def roll(df: DataFrame, col: str, how) -> DataFrame:
        return (df.filter(F.col("day").isNotNull())
                  .groupBy(F.trunc("day", "month").alias("month"))
                  .agg(how(col).cast("bigint").alias(col)))

    parts = [roll(dl, "pypi_downloads", F.sum), roll(pulls, "dockerhub_pulls", F.max),
             roll(stars, "github_stars", F.max), roll(msgs, "slack_messages", F.sum)]
    return outer_align(parts, on="month").select("month", *SIGNALS)


def signal_correlation(summary: DataFrame) -> DataFrame:
    """Pearson correlation of each pair of signals over the summary's days."""
    return pairwise_correlation(summary, list(SIGNALS))


def anomaly_days(series: DataFrame, window_days: int = 28, min_history: int = 14,
                 threshold: float = 3.5, keys: tuple[str, ...] = ("signal",)) -> DataFrame:
    """Days whose value departs sharply from its recent level.

    ``series`` has ``keys``, ``day`` and ``value`` with one row per key and
    day (a day without a row is unknown, not zero).  The
    expected level is the median of the values on the previous
    ``window_days`` calendar days, the spread their interquartile range
    scaled to a standard deviation (IQR / 1.349); both are robust, so an
    earlier outage or campaign does not mask the next one.  A day is flagged
    when at least ``min_history`` earlier days have a value and the value
    lies more than ``threshold`` spreads from the median (any difference
    counts when the spread is zero).  Quartiles are the window's own values
    (``percentile_approx`` with accuracy far above the window size is exact
    on it).  The window is partitioned by the keys over daily rows, so a
    partition holds one row per calendar day.
    """
    day_n = F.unix_date("day")
    w = Window.partitionBy(*keys).orderBy(day_n).rangeBetween(-window_days, -1)
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], 10000).over(w)
    stats = (series.filter(F.col("value").isNotNull() & F.col("day").isNotNull())
             .select(*keys, "day", "value", q.alias("_q"),
                     F.count("value").over(w).alias("history_days")))
    expected = F.col("_q")[1].cast("double")
    spread = (F.col("_q")[2] - F.col("_q")[0]).cast("double") / 1.349
    z = (F.col("value") - expected) / spread
    flagged = stats.filter(
        (F.col("history_days") >= min_history)
        & (((spread > 0) & (F.abs(z) > threshold))
           | ((spread == 0) & (F.col("value") != expected))))
    return flagged.select(
        *keys, "day", F.col("value").cast("double").alias("value"),
        expected.alias("expected"), F.when(spread > 0, z).alias("z_score"),
        F.when(F.col("value") > expected, F.lit("spike")).otherwise(F.lit("drop"))
         .alias("direction"),
    )


#: Levels whose first day is reported: the powers of ten that fit a BIGINT, from a thousand up.
MILESTONES = tuple(10 ** power for power in range(3, 19))


def milestones(levels: DataFrame, since_start: DataFrame) -> DataFrame:
    """The first day on which each entity's level reached each of ``MILESTONES``.

    Both inputs have ``signal, entity, day, level``, one row per day; rows with a NULL are
    ignored.  ``since_start`` holds levels known from zero on.  Of those in ``levels`` the
    beginning is unknown, and so is when they passed what their first day already shows:
    such milestones are left out.  A day reports those between the highest level before it
    and its own, so later drops change nothing.
    """
    known = levels.withColumn("from_zero", F.lit(False)).unionByName(since_start.withColumn("from_zero", F.lit(True)))
    before = Window.partitionBy("signal", "entity").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    peaks = known.dropna().withColumn("peak", F.coalesce(F.max("level").over(before), F.when(F.col("from_zero"), 0)))
    passed = F.filter(F.array(*map(F.lit, MILESTONES)), lambda m: (m > F.col("peak")) & (m <= F.col("level")))
    return peaks.select("signal", "entity", F.explode(passed).alias("milestone"), "day")

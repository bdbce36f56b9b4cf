"""Downloads by the export that brought them: revised counts, late rows, nightly loads.

An export is all log rows that landed at one instant (``arrived_at``).  Some rows land
days after the download, so a day's published count keeps growing for a while.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from adoptlens.config import DEFAULT_TRACKING, Tracking
from adoptlens.functions.time import SECONDS_PER_DAY, utc_day
from adoptlens.operators.filters import after_instant, keep_values
from adoptlens.plans.refresh import extend_downloads
from adoptlens.sinks.log import DayLog


def tracked_arrivals(arrivals: DataFrame, tracking: Tracking = DEFAULT_TRACKING) -> DataFrame:
    """Arrival, instant, day and package of the tracked downloads; other columns are not read."""
    rows = after_instant(keep_values(arrivals, "file.project", tracking.packages), "timestamp", tracking.floor_epoch)
    return rows.select("arrived_at", "timestamp", utc_day("timestamp").alias("day"), F.col("file.project").alias("project"))


def count_revisions(arrivals: DataFrame, tracking: Tracking = DEFAULT_TRACKING) -> DataFrame:
    """How each export changed the published download count of a day and package.

    One row per (arrived_at, day, project) that the export brought rows for: ``added``
    rows, the ``downloads`` published after it, and whether it ``revised`` a count
    published before.  The running total is taken over one row per export.
    """
    added = tracked_arrivals(arrivals, tracking).groupBy("arrived_at", "day", "project").agg(F.count("*").alias("added"))
    published = Window.partitionBy("day", "project").orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, 0)
    return added.select("arrived_at", "day", "project", "added", F.sum("added").over(published).alias("downloads"),
                        (F.count("*").over(published) > 1).alias("revised"))


def late_share(arrivals: DataFrame, tracking: Tracking = DEFAULT_TRACKING, late_after: int = SECONDS_PER_DAY) -> DataFrame:
    """The share of each day's downloads that arrived over ``late_after`` seconds later, by package.

    ``last_arrived_at`` tells since when the day's count has not changed.
    """
    delay = F.unix_micros("arrived_at") - F.unix_micros("timestamp")
    return (tracked_arrivals(arrivals, tracking).groupBy("day", "project")
            .agg(F.count("*").alias("downloads"), F.count_if(delay > late_after * 1_000_000).alias("late_downloads"),
                 F.max("arrived_at").alias("last_arrived_at"))
            .select("day", "project", "downloads", "late_downloads",
                    (F.col("late_downloads") / F.col("downloads")).alias("late_share"), "last_arrived_at"))


def load_export(spark: SparkSession, warehouse, log: DayLog, rows: DataFrame, export: str,
                tracking: Tracking = DEFAULT_TRACKING) -> bool:
    """One nightly run: store an export in the log, then its newer tracked rows in the extract.

    A run that ended between the two is made up for by the next one, whose load reads the
    log from the extract's latest instant on.  Returns whether the export was new.
    """
    new = log.add(rows, export)
    extend_downloads(spark, warehouse, log.path, tracking)
    return new

"""Streaming the four-signal daily summary.

The four live tables are read as streams and normalised into one stream of
``(day, signal, entity, value)`` rows, so a single stateful aggregation per
``(day, signal, entity)`` holds download and message counts and pull and
star maxima.  Its state is one row per calendar day and entity, small at any
log volume.  Each trigger emits the complete aggregate; the batch function
merges it with the static history tables into the daily summary and
replaces the stored summary table atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adoptlens import schemas
from adoptlens.config import DEFAULT_TRACKING, Tracking
from adoptlens.functions.time import utc_day
from adoptlens.operators.filters import drop_accounts
from adoptlens.operators.history import merge_history
from adoptlens.plans.downloads import tracked_downloads
from adoptlens.plans.summary import daily_summary
from adoptlens.sources.tables import stream_table
from adoptlens.streaming.sinks import run_available


def _signal_rows(spark, paths: dict, tracking: Tracking, max_files) -> DataFrame:
    def rows(df, ts, signal, entity, value):
        return df.select(utc_day(ts).alias("day"), F.lit(signal).alias("signal"),
                         entity.cast("string").alias("entity"), value.cast("bigint").alias("value"))

    log = tracked_downloads(stream_table(spark, paths["download_log"], schemas.DOWNLOAD_LOG,
                                         max_files), tracking)
    pulls = stream_table(spark, paths["pull_snapshots"], schemas.PULL_SNAPSHOTS, max_files)
    stars = stream_table(spark, paths["star_snapshots"], schemas.STAR_SNAPSHOTS, max_files)
    msgs = drop_accounts(stream_table(spark, paths["chat_messages"], schemas.CHAT_MESSAGES,
                                      max_files), "username", tracking.excluded_accounts)
    return (rows(log, "timestamp", "downloads", F.col("project"), F.lit(1))
            .unionByName(rows(pulls, "timestamp", "pulls", F.col("image"), F.col("pull_count")))
            .unionByName(rows(stars, "timestamp", "stars", F.col("project"), F.col("stars")))
            .unionByName(rows(msgs, "message_time", "messages", F.col("domain"), F.lit(1))))


def summary_from_levels(levels: DataFrame, star_history: DataFrame,
                        chat_history: DataFrame) -> DataFrame:
    """The daily summary from per-(day, signal, entity) counts and maxima."""
    def part(signal):
        return levels.filter(F.col("signal") == signal)

    dl = part("downloads").select("day", F.col("rows").alias("num_downloads"))
    pulls = part("pulls").select("day", F.col("top").alias("total_pulls"))
    live_stars = part("stars").select("day", F.col("entity").alias("project"),
                                      F.col("top").alias("stars"))
    stars = merge_history(live_stars, star_history, ["day", "project"], "stars")
    msgs = (part("messages").select("day", F.col("rows").alias("messages"))
            .unionByName(chat_history.select("day", "messages")))
    return daily_summary(dl, pulls, stars, msgs)


def stream_daily_summary(spark: SparkSession, paths: dict, star_history: DataFrame,
                         chat_history: DataFrame, warehouse, checkpoint: str,
                         tracking: Tracking = DEFAULT_TRACKING,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``daily_summary`` in ``warehouse`` current while the live tables
    (``paths``: download_log, pull_snapshots, star_snapshots, chat_messages)
    receive files.  Returns the stored summary."""
    levels = (_signal_rows(spark, paths, tracking, max_files_per_trigger)
              .groupBy("day", "signal", "entity")
              .agg(F.count(F.lit(1)).alias("rows"), F.max("value").alias("top")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # each signal is read from it
        warehouse.replace("daily_summary", summary_from_levels(batch, star_history, chat_history))
        batch.unpersist()

    query = (levels.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(query)
    return warehouse.read("daily_summary")

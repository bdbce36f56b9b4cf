"""Streaming the download log: the tracked extract and its daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from adoptlens import schemas
from adoptlens.config import DEFAULT_TRACKING, Tracking
from adoptlens.functions.time import utc_day
from adoptlens.plans.downloads import tracked_downloads
from adoptlens.sources.tables import stream_table
from adoptlens.streaming.sinks import UpsertSink, run_available

DAILY_COUNTS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("project", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("num_downloads", T.LongType()),
])


def stream_tracked_downloads(spark: SparkSession, log_path: str, sink_path: str,
                             checkpoint: str, tracking: Tracking = DEFAULT_TRACKING,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the tracked extract of newly arrived log files to a Parquet sink.

    Progress is kept per file in ``checkpoint``, so late and tied rows are
    kept (unlike the high-water incremental load) and a restart neither
    loses nor repeats a file.  Stops once every present file is processed.
    Returns the sink as committed so far.
    """
    stream = stream_table(spark, log_path, schemas.DOWNLOAD_LOG, max_files_per_trigger)
    query = (tracked_downloads(stream, tracking).writeStream
             .format("parquet").option("path", sink_path)
             .option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    run_available(query)
    return spark.read.schema(schemas.TRACKED_DOWNLOADS).parquet(sink_path)


def stream_download_counts(spark: SparkSession, log_path: str, table_path: str,
                           checkpoint: str, tracking: Tracking = DEFAULT_TRACKING,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-(day, package, version) download counts current.

    A streaming aggregation holds the counts in the fault-tolerant state
    store; each trigger emits the keys it changed (``update`` mode) and the
    ``UpsertSink`` stores just those.  Late rows
    update their own day; no day is closed early, so no watermark is used
    (the state is one row per day, package and version).
    """
    stream = stream_table(spark, log_path, schemas.DOWNLOAD_LOG, max_files_per_trigger)
    counts = (tracked_downloads(stream, tracking)
              .groupBy(utc_day("timestamp").alias("day"), "project", "version")
              .agg(F.count(F.lit(1)).alias("num_downloads")))
    sink = UpsertSink(spark, table_path, ["day", "project", "version"], DAILY_COUNTS)
    query = (counts.writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(query)
    return sink.read().select(*DAILY_COUNTS.fieldNames())

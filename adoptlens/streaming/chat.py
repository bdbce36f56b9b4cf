"""Streaming chat messages into daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from adoptlens import schemas
from adoptlens.config import DEFAULT_TRACKING, Tracking
from adoptlens.functions.time import utc_day
from adoptlens.operators.filters import drop_accounts
from adoptlens.sources.tables import stream_table
from adoptlens.streaming.sinks import UpsertSink, run_available

DAILY = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("domain", T.StringType()),
    T.StructField("messages", T.LongType()),
])

DAILY_BY_AUTHOR = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("domain", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("messages", T.LongType()),
])


def _counts(spark, path, table_path, checkpoint, keys, schema, tracking, max_files):
    stream = stream_table(spark, path, schemas.CHAT_MESSAGES, max_files)
    kept = drop_accounts(stream, "username", tracking.excluded_accounts)
    counts = (kept.groupBy(utc_day("message_time").alias("day"), *keys)
                  .agg(F.count(F.lit(1)).alias("messages")))
    sink = UpsertSink(spark, table_path, ["day", *keys], schema)
    query = (counts.writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(query)
    return sink.read().select(*schema.fieldNames())


def stream_chat_counts(spark: SparkSession, messages_path: str, table_path: str,
                       checkpoint: str, tracking: Tracking = DEFAULT_TRACKING,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Live messages per UTC day and workspace, integration accounts and
    NULL authors dropped; late rows count toward their own day."""
    return _counts(spark, messages_path, table_path, checkpoint, ["domain"], DAILY,
                   tracking, max_files_per_trigger)


def stream_chat_by_author(spark: SparkSession, messages_path: str, table_path: str,
                          checkpoint: str, tracking: Tracking = DEFAULT_TRACKING,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Live messages per UTC day, workspace and author."""
    return _counts(spark, messages_path, table_path, checkpoint, ["domain", "username"],
                   DAILY_BY_AUTHOR, tracking, max_files_per_trigger)

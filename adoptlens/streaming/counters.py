"""Streaming counter readings into daily levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from adoptlens import schemas
from adoptlens.functions.time import utc_day
from adoptlens.sources.tables import stream_table
from adoptlens.streaming.sinks import UpsertSink, run_available

DAILY_PULLS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("image", T.StringType()),
    T.StructField("total_pulls", T.LongType()),
])


def stream_daily_pull_max(spark: SparkSession, snapshots_path: str, table_path: str,
                          checkpoint: str, max_files_per_trigger: int | None = None
                          ) -> DataFrame:
    """Each image's highest pull total per UTC day, kept current.

    A running ``max`` in the state store: a later, lower reading never
    lowers a day, repeats change nothing, late readings update their day.
    """
    stream = stream_table(spark, snapshots_path, schemas.PULL_SNAPSHOTS, max_files_per_trigger)
    daily = (stream.groupBy(utc_day("timestamp").alias("day"), "image")
                   .agg(F.max("pull_count").alias("total_pulls")))
    sink = UpsertSink(spark, table_path, ["day", "image"], DAILY_PULLS)
    query = (daily.writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(query)
    return sink.read().select(*DAILY_PULLS.fieldNames())

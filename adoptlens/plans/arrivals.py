"""Replaying the incremental download load over successive arrivals.

The log's physical order is its arrival order: files by modification time,
rows within a file by position (late rows sit after newer ones).  The log
is cut into ``arrivals`` consecutive slices of that order; run ``k`` loads
incrementally from the first ``k`` slices.  The report shows, per run, what
the stored copy holds and how many tracked rows the high-water mark left
out (late or tied rows that only a full refresh recovers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from adoptlens.config import DEFAULT_TRACKING, Tracking
from adoptlens.plans.downloads import tracked_downloads
from adoptlens.sinks.incremental import append_new, latest_instant, stored_rows

#: Rows of a file that are counted together.
STRETCH = 1_000_000

REPORT = T.StructType([
    T.StructField("run", T.IntegerType()),
    T.StructField("arrived_rows", T.LongType()),
    T.StructField("tracked_rows", T.LongType()),
    T.StructField("mark_before", T.LongType()),
    T.StructField("appended_rows", T.LongType()),
    T.StructField("stored_rows", T.LongType()),
    T.StructField("skipped_rows", T.LongType()),
    T.StructField("high_water", T.LongType()),
])


def with_arrival(log_with_meta: DataFrame, arrivals: int) -> DataFrame:
    """Number each row's arrival slice (1..``arrivals``) from file order.

    ``log_with_meta`` carries ``_metadata`` (select it before any other
    transformation).  Rows are counted by stretches of ``STRETCH`` rows of a
    file; a window over those counts, far fewer than the rows, says how many
    rows precede each stretch.  That is joined back on file and stretch, so a
    very large file is no single join key.
    """
    rows = log_with_meta.select(
        "*", F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.col("_metadata.row_index").alias("_row")).withColumn("_stretch", F.floor(F.col("_row") / STRETCH))
    counts = rows.groupBy("_file", "_mtime", "_stretch").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_mtime", "_file", "_stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_file", "_stretch", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"),
                           F.sum("_n").over(Window.partitionBy()).alias("_total"))
    position = F.col("_before") + F.col("_row") % STRETCH
    return (rows.join(before, ["_file", "_stretch"])
                .withColumn("arrival", (F.floor(position * arrivals / F.col("_total")) + 1).cast("int"))
                .drop("_file", "_mtime", "_row", "_stretch", "_before", "_total"))


def replay(spark: SparkSession, warehouse, log: DataFrame, arrivals: int, staging: str,
           tracking: Tracking = DEFAULT_TRACKING, table: str = "pypi_downloads") -> DataFrame:
    """Run the incremental load once per arrival and report each run.

    ``log`` has an ``arrival`` column.  It is written once to ``staging``
    partitioned by arrival (a narrow write, no shuffle), so each run reads
    only the slices that have arrived and the slicing is not recomputed.
    Each run is a real incremental load into ``warehouse``; the report has
    one row per run.
    """
    log.write.mode("errorifexists").partitionBy("arrival").parquet(staging)
    staged = spark.read.schema(_with_arrival_last(log.schema)).parquet(staging)
    # What each slice brings, counted once; a run has received the sum of those so far.
    tracked = tracked_downloads(staged, tracking, keep=["arrival"]).groupBy("arrival").count()
    slices = [{r["arrival"]: r["count"] for r in counts.collect()} for counts in (staged.groupBy("arrival").count(), tracked)]
    report, n_stored = [], stored_rows(warehouse, table).count() if warehouse.exists(table) else 0
    for k in range(1, arrivals + 1):
        before = n_stored
        mark = append_new(warehouse, table, tracked_downloads(staged.filter(F.col("arrival") <= k), tracking))
        stored = warehouse.read(table)
        n_stored = stored.count()
        n_arrived, n_tracked = (sum(n for arrival, n in counts.items() if arrival <= k) for counts in slices)
        report.append((k, n_arrived, n_tracked, mark, n_stored - before, n_stored,
                       n_tracked - n_stored, latest_instant(stored, "timestamp", "period")))
    return (spark.createDataFrame(report, REPORT)
            .withColumns({c: F.timestamp_micros(c) for c in ("mark_before", "high_water")}))


def _with_arrival_last(schema: T.StructType) -> T.StructType:
    """``schema`` with the partition column moved last, as Spark reads it."""
    fields = [f for f in schema.fields if f.name != "arrival"]
    return T.StructType([*fields, T.StructField("arrival", T.IntegerType())])

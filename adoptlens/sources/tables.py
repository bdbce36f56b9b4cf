"""Reading the source tables with their declared schemas."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from adoptlens import schemas
from adoptlens.functions.time import epoch_instant, utc_day
from adoptlens.storage import committed_writes, is_directory, subfolders


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` is stored inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table (``download_log``, ``pull_snapshots``...) with its
    declared schema; only the columns a query uses are read."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_log(spark: SparkSession, path: str, after_epoch: int | None = None,
             day_col: str = "day", after_micros: int | None = None) -> DataFrame:
    """Read the download log, optionally keeping only rows after an instant.

    The bound is ``after_epoch`` (epoch seconds) or ``after_micros`` (epoch
    microseconds, e.g. a stored high-water mark); with both, the later one
    applies.  For a log stored by UTC day (see ``plans.jobs.partition_log`` and,
    by export and day, ``sinks.log.DayLog``), ``day >= day(bound)`` is added beside the
    exact instant test, so whole day folders before the bound are never
    opened; ``>=`` because the bound's own day can hold later
    rows.  Exports that are only partly stored are left out.  For an unpartitioned log the
    instant test is pushed to the Parquet reader, which skips row groups by their
    timestamp statistics.
    """
    df = _by_day(spark, path, day_col)
    partitioned = df is not None
    if not partitioned:
        df = spark.read.schema(schemas.DOWNLOAD_LOG).parquet(path)
    bounds = []
    if after_epoch is not None:
        bounds.append(epoch_instant(after_epoch))
    if after_micros is not None:
        bounds.append(F.timestamp_micros(F.lit(after_micros)))
    if bounds:
        bound = bounds[0] if len(bounds) == 1 else F.greatest(*bounds)
        if partitioned:
            df = df.filter(F.col(day_col) >= utc_day(bound))
        df = df.filter(F.col("timestamp") > bound)
    return df.select(*schemas.DOWNLOAD_LOG.fieldNames())


def _by_day(spark: SparkSession, path: str, day_col: str) -> DataFrame | None:
    """The log at ``path`` with its day, if it is stored by day; else None."""
    folders = subfolders(spark, path)
    schema = T.StructType([*schemas.DOWNLOAD_LOG.fields, T.StructField(day_col, T.DateType())])
    if any(name.startswith("export=") for name in folders):
        exports = [f"{path}/{name}" for name in committed_writes(spark, path) if name.startswith("export=")]
        if not exports:
            return spark.createDataFrame([], schema)
        return (spark.read.schema(schema.add("export", "string")).option("basePath", path).parquet(*exports))
    if any(name.startswith(f"{day_col}=") for name in folders):
        return spark.read.schema(schema).parquet(path)
    return None


def stream_table(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Read a table as a stream of arriving Parquet files.

    ``path`` is a folder that files land in, or one file (then its folder is
    watched for that file name).  The schema is declared, as streaming
    sources require.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)

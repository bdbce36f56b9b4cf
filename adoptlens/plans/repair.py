"""Rows that the incremental load leaves out, added to the stored extract afterwards.

The load only takes rows newer than the latest one stored.  Behind that mark lie rows that
arrived late, and the whole history of a package that was not tracked before.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, functions as F

from adoptlens.config import DEFAULT_TRACKING, Tracking
from adoptlens.functions.time import utc_day, utc_month
from adoptlens.plans import downloads
from adoptlens.plans.refresh import ADDED_PACKAGES, COUNTED, extend_downloads, with_added_packages
from adoptlens.sinks.incremental import stored_rows
from adoptlens.sinks.warehouse import Warehouse
from adoptlens.sources.tables import read_log


def add_missing(warehouse: Warehouse, wanted: DataFrame, stored: DataFrame, table: str = "pypi_downloads") -> DataFrame:
    """Add each row of ``wanted`` to the extract as often as ``stored``, its rows now, lacks it.

    Rows stored earlier are not touched.  The daily summary is corrected for the days
    concerned; until that is done it counts as outdated, so that after a run that was cut
    off the next refresh counts it anew.  Another run finds what is still missing, if
    anything.  Returns the added rows.
    """
    warehouse.replace(f"{table}_missing", wanted.exceptAll(stored))
    missing = warehouse.read(f"{table}_missing")
    counted = warehouse.read(COUNTED) if warehouse.exists(COUNTED) else None
    upto = counted.first() if counted else None
    if upto:
        warehouse.replace(COUNTED, counted.limit(0))
    warehouse.append(table, missing.withColumn("period", utc_month("timestamp")))
    if upto:
        _recount(warehouse, missing, table)
        warehouse.replace(COUNTED, warehouse.spark.createDataFrame([upto], "micros long"))
    return missing


def _recount(warehouse: Warehouse, changed: DataFrame, table: str) -> None:
    """Count the days of ``changed`` anew in the stored daily summary."""
    days = changed.select(utc_month("timestamp").alias("period"), utc_day("timestamp").alias("day")).distinct()
    # The month is a partition of the extract, so Spark reads the months concerned only.
    rows = warehouse.read(table).withColumn("day", utc_day("timestamp")).join(days, ["period", "day"], "left_semi")
    kept = warehouse.read("pypi_daily_summary").join(days, "day", "left_anti")
    warehouse.replace("pypi_daily_summary", kept.unionByName(downloads.daily_by_version(rows)))


def recover_skipped(spark: SparkSession, warehouse: Warehouse, log_path: str,
                    tracking: Tracking = DEFAULT_TRACKING) -> DataFrame:
    """Add the tracked rows that incremental loads skipped, late or tied ones.

    Returns per UTC day and package how many rows were ``stored`` before and ``recovered``.
    """
    tracking = with_added_packages(warehouse, tracking)
    log = downloads.tracked_downloads(read_log(spark, log_path, after_epoch=tracking.floor_epoch), tracking)
    added = add_missing(warehouse, log, stored_rows(warehouse, "pypi_downloads"))
    recovered = downloads.daily_by_project(added).withColumnRenamed("downloads", "recovered")
    now = downloads.daily_by_project(stored_rows(warehouse, "pypi_downloads"))
    found = F.coalesce("recovered", F.lit(0))
    return now.join(recovered, ["day", "project"], "left").select(
        "day", "project", (F.col("downloads") - found).alias("stored"), found.alias("recovered"))


def track_package(spark: SparkSession, warehouse: Warehouse, log_path: str, package: str,
                  tracking: Tracking = DEFAULT_TRACKING) -> Tracking:
    """Start to track ``package``: from now on each refresh loads it, and its history is added.

    All packages share one mark, the latest instant stored.  So the extract is first
    brought up to date for all of them, and then given the older rows of the new one,
    whose newest could otherwise hide rows of others from the next load.  The package is
    noted as added once its history is complete; another run then only loads newer rows.
    Returns what is tracked now.
    """
    known = with_added_packages(warehouse, tracking)
    if package in known.packages:
        extend_downloads(spark, warehouse, log_path, known)
        return known
    wider = replace(known, packages=(*known.packages, package))
    extend_downloads(spark, warehouse, log_path, wider)
    log = read_log(spark, log_path, after_epoch=tracking.floor_epoch)
    stored = stored_rows(warehouse, "pypi_downloads").filter(F.col("project") == package)
    add_missing(warehouse, downloads.tracked_downloads(log, replace(known, packages=(package,))), stored)
    added = [(name,) for name in wider.packages if name not in tracking.packages]
    warehouse.replace(ADDED_PACKAGES, spark.createDataFrame(added, "project string"))
    return wider

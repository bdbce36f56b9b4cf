"""Package downloads: the tracked extract and its daily and release views.

The raw log is by far the largest input.  Every query here starts from the
tracked extract, whose filters (exact package names, instant after the
floor) are pushed into the Parquet scan together with nested-column pruning,
so only the ``file.project`` column and the timestamp are decoded for rows
that are then discarded.  All counts are grouped aggregates with partial
aggregation before the shuffle, so a package holding most rows costs one
partial row per task and day, not a hot partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from adoptlens.config import DEFAULT_TRACKING, Tracking
from adoptlens.functions.names import normal_name, normal_name_py
from adoptlens.functions.time import epoch_instant, utc_day, utc_month
from adoptlens.operators.aggregates import daily_count
from adoptlens.operators.filters import after_instant, keep_values

EXTRACT_COLUMNS = ("timestamp", "country_code", "url", "project", "version", "type")


def tracked_downloads(log: DataFrame, tracking: Tracking = DEFAULT_TRACKING, keep: Sequence[str] = ()) -> DataFrame:
    """Downloads of the tracked packages strictly after the floor instant,
    with the ``file`` struct lifted to ``project``, ``version``, ``type``.

    Names match exactly; a NULL file, project or timestamp never matches.
    Identical rows all stay.  ``keep`` names further columns to return.
    """
    rows = after_instant(keep_values(log, "file.project", tracking.packages),
                         "timestamp", tracking.floor_epoch)
    return rows.select(
        "timestamp", "country_code", "url",
        F.col("file.project").alias("project"),
        F.col("file.version").alias("version"),
        F.col("file.type").alias("type"), *keep,
    )


def daily_by_version(downloads: DataFrame) -> DataFrame:
    """Downloads per UTC day, package and version (NULL version its own group)."""
    return daily_count(downloads, "timestamp", ["project", "version"], "num_downloads")


def daily_by_project(downloads: DataFrame) -> DataFrame:
    return daily_count(downloads, "timestamp", ["project"], "downloads")


def daily_by_country(downloads: DataFrame) -> DataFrame:
    return daily_count(downloads, "timestamp", ["project", "country_code"], "downloads")


def daily_by_file_type(downloads: DataFrame) -> DataFrame:
    return daily_count(downloads, "timestamp", ["project", "type"], "downloads")


def monthly_by_project(downloads: DataFrame) -> DataFrame:
    return (downloads.groupBy(utc_month("timestamp").alias("month"), "project")
                     .agg(F.count(F.lit(1)).alias("downloads")))


def by_version(downloads: DataFrame) -> DataFrame:
    """Per release: total downloads and first and last UTC download day."""
    d = utc_day("timestamp")
    return (downloads.groupBy("project", "version")
                     .agg(F.count(F.lit(1)).alias("downloads"),
                          F.min(d).alias("first_day"), F.max(d).alias("last_day")))


def first_week(downloads: DataFrame) -> DataFrame:
    """Per release with a version: downloads in its first seven UTC days.

    Counting first per (release, day) shrinks the data to daily grain before
    the release's first day is attached, so the second pass is tiny.
    """
    per_day = (downloads.filter(F.col("version").isNotNull())
                        .groupBy("project", "version", utc_day("timestamp").alias("day"))
                        .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("project", "version")
    return (per_day.withColumn("first_day", F.min("day").over(w))
                   .filter(F.col("day") <= F.date_add("first_day", 6))
                   .groupBy("project", "version", "first_day")
                   .agg(F.sum("n").cast("bigint").alias("first_week_downloads")))


def high_water_report(downloads: DataFrame) -> DataFrame:
    """One row: the latest tracked instant, the row count and the rows at it.

    The first pass is a global aggregate (one partial row per task, no
    shuffle of keys); the second counts the rows at the mark, a filter on an
    exact instant that the Parquet reader answers mostly from row-group
    statistics.  Only the two scalars of the first pass reach the driver.
    """
    first = downloads.agg(F.unix_micros(F.max("timestamp")).alias("m"), F.count(F.lit(1)).alias("n")).first()
    mark = F.timestamp_micros(F.lit(first["m"]).cast("bigint"))
    return (downloads.filter(F.col("timestamp") == mark).agg(F.count(F.lit(1)).alias("at_mark"))
            .select(mark.alias("high_water"), F.lit(first["n"]).cast("bigint").alias("rows"), "at_mark"))


def duplicate_rows(log: DataFrame) -> DataFrame:
    """Log rows occurring more than once (NULLs equal NULLs), with counts.

    Grouping the whole log by all its columns would shuffle every row in
    full, since nearly all rows are distinct.  Instead a 64-bit hash of each
    row is counted first (a shuffle of 16-byte records); hashes seen more
    than once are the candidates, and a semi-join on the hash keeps only the
    candidate rows, which are then grouped exactly by their columns.  A hash
    collision can only add a candidate, never lose a copy, and the exact
    grouping removes it again.  The candidate set is small next to the log,
    so Spark broadcasts it when its measured size allows and otherwise
    joins by a shuffle.
    """
    cols = ["timestamp", "country_code", "url", "file"]
    hashed = log.select(*cols, F.xxhash64(*cols).alias("_h"))
    candidates = (hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
                        .filter(F.col("_n") > 1).select("_h"))
    return (hashed.join(candidates, on="_h", how="left_semi")
                  .groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
                  .filter(F.col("copies") > 1))


def name_variants(log: DataFrame, tracking: Tracking = DEFAULT_TRACKING) -> DataFrame:
    """Other spellings of tracked names, with their total and post-floor rows.

    Rows are first counted per distinct package name (a partial aggregate
    over the log), so the name normalisation runs once per distinct name
    instead of once per download.  The tracked names' normal forms are a
    literal map, so the lookup is an expression, not a join.
    """
    forms = {normal_name_py(p): p for p in tracking.packages}
    lookup = F.create_map(*[x for k, v in forms.items() for x in (F.lit(k), F.lit(v))])
    project = F.col("file.project")
    after = F.col("timestamp") > epoch_instant(tracking.floor_epoch)
    per_name = (log.filter(project.isNotNull() & ~project.isin(list(tracking.packages)))
                   .groupBy(project.alias("project"))
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.count(F.when(after, 1)).alias("after_floor")))
    return (per_name.withColumn("tracked_as", lookup[normal_name("project")])
                    .filter(F.col("tracked_as").isNotNull())
                    .select("project", "tracked_as", "rows", "after_floor"))


def partition_by_day(log: DataFrame, day: str = "day") -> DataFrame:
    """The log with its UTC day added, ready to be written partitioned by it."""
    return log.withColumn(day, utc_day("timestamp"))


def release_curve(downloads: DataFrame) -> DataFrame:
    """Cumulative downloads of each release by day since its first download.

    One row per (project, version) and UTC day with downloads; ``age_days``
    counts from the release's first download day (0 on that day) and
    ``cumulative_downloads`` sums the release's downloads up to and
    including the day.  Counting per (release, day) first keeps the running
    window over daily rows, bounded by the calendar.
    """
    per_day = (downloads.filter(F.col("version").isNotNull())
                        .groupBy("project", "version", utc_day("timestamp").alias("day"))
                        .agg(F.count(F.lit(1)).alias("downloads")))
    release = Window.partitionBy("project", "version")
    running = release.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "project", "version", "day",
        F.datediff("day", F.min("day").over(release)).alias("age_days"),
        "downloads",
        F.sum("downloads").over(running).cast("bigint").alias("cumulative_downloads"))


def monthly_country_share(downloads: DataFrame) -> DataFrame:
    """Each client country's share of a package's monthly downloads.

    One row per (month, project, country_code), NULL country its own group;
    ``share`` is the group's downloads over the package's downloads that
    month.  The monthly total is a window over the (month, project) rows,
    which hold one row per country.
    """
    counts = (downloads.groupBy(utc_month("timestamp").alias("month"), "project", "country_code")
                       .agg(F.count(F.lit(1)).alias("downloads")))
    total = F.sum("downloads").over(Window.partitionBy("month", "project"))
    return counts.select("month", "project", "country_code", "downloads",
                         (F.col("downloads") / total).alias("share"))


def daily_version_share(downloads: DataFrame) -> DataFrame:
    """Each release's share of its package's downloads on a UTC day.

    One row per (day, project, version), NULL version its own group.  The
    day's total is a window over those counts, one row per release.
    """
    counts = daily_by_version(downloads).withColumnRenamed("num_downloads", "downloads")
    total = F.sum("downloads").over(Window.partitionBy("day", "project"))
    return counts.select("day", "project", "version", "downloads", (F.col("downloads") / total).alias("share"))


def monthly_rank(log: DataFrame, tracking: Tracking = DEFAULT_TRACKING) -> DataFrame:
    """Each tracked package's place among all packages of the log by monthly downloads.

    ``rank`` is 1 plus the number of packages with more downloads that month, so equals
    share one; ``packages`` counts those with any.  The month's packages are counted
    against the tracked ones' totals, a few rows, and never sorted or gathered.
    """
    rows = after_instant(log, "timestamp", tracking.floor_epoch).filter(F.col("file.project").isNotNull())
    totals = (rows.groupBy(utc_month("timestamp").alias("month"), F.col("file.project").alias("project"))
                  .agg(F.count(F.lit(1)).alias("downloads")))
    tracked = keep_values(totals, "project", tracking.packages)
    others = totals.select("month", F.col("downloads").alias("theirs"))
    return (tracked.join(others, "month").groupBy("month", "project", "downloads")
                   .agg((1 + F.count_if(F.col("theirs") > F.col("downloads"))).alias("rank"),
                        F.count(F.lit(1)).alias("packages")))

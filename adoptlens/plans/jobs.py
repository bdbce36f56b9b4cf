"""Jobs over a folder of Parquet tables.

Each job takes a ``SparkSession`` and the folder holding the source tables
(``download_log.parquet``, ``pull_snapshots.parquet``...) and returns a
DataFrame.  Jobs that store results write into a fresh ``Warehouse`` under
the session's shared work folder (``spark.checkpoint.dir``) and return what
they stored, read back through the catalog.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from adoptlens import schemas
from adoptlens.config import DEFAULT_TRACKING, Tracking
from adoptlens.functions.time import utc_day
from adoptlens.operators.series import last_complete_day, zero_filled
from adoptlens.plans import chat, counters, downloads, forecast, impact, summary
from adoptlens.plans.exports import count_revisions, late_share, load_export
from adoptlens.plans.profile import column_profile
from adoptlens.plans.refresh import build_summaries, extend_downloads, stage_validated
from adoptlens.plans.repair import track_package
from adoptlens.plans.retirement import retire_messages
from adoptlens.sinks.incremental import append_new, full_refresh, stored_rows
from adoptlens.sinks.log import DayLog
from adoptlens.sinks.warehouse import Warehouse
from adoptlens.sources.payloads import readings_of_accepted, rejected_responses, verdicts
from adoptlens.sources.tables import read_log, read_table, table_path
from adoptlens.storage import fresh_dir, time_statistics, unique_name

T = DEFAULT_TRACKING


# ---------------------------------------------------------------- helpers

def new_warehouse(spark: SparkSession, name: str) -> Warehouse:
    """A fresh warehouse (folder and catalog database) for one job run."""
    return Warehouse(spark, fresh_dir(spark, name), unique_name(f"adoptlens_{name}"))


def partition_log(spark: SparkSession, src: str, target: str, rebalance: bool = True) -> None:
    """Rewrite a raw log at ``src`` into ``target`` partitioned by UTC day.

    By default the rows are rebalanced by day before the write: adaptive
    execution sizes the write tasks, splitting a busy day over several files
    and merging quiet days, so late rows scattered over the log do not turn
    into many small files; it costs one shuffle of the log.  For a log whose
    files are strictly in time order, ``rebalance=False`` skips the shuffle:
    each read task sorts its rows by day and writes one file per day it
    holds, which is then about one input split per file.
    """
    log = downloads.partition_by_day(spark.read.schema(schemas.DOWNLOAD_LOG).parquet(src))
    if rebalance:
        log = log.hint("rebalance", "day")
    with time_statistics(spark):
        log.write.mode("errorifexists").partitionBy("day").parquet(target)


def _extract(spark: SparkSession, data_dir: str, tracking: Tracking = T) -> DataFrame:
    """Tracked downloads from the log as stored in ``data_dir``; ``read_log``
    prunes day folders when the log is stored partitioned by day and pushes
    the instant test into the Parquet reader either way."""
    log = read_log(spark, table_path(data_dir, "download_log"), after_epoch=tracking.floor_epoch)
    return downloads.tracked_downloads(log, tracking)


def _raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "download_log")


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _daily_stars(spark, data_dir):
    return counters.daily_stars(_t(spark, data_dir, "star_snapshots"),
                                _t(spark, data_dir, "star_history"))


def _summary_inputs(spark, data_dir):
    return (downloads.daily_by_version(_extract(spark, data_dir)),
            counters.daily_pulls(_t(spark, data_dir, "pull_snapshots")),
            _daily_stars(spark, data_dir),
            chat.daily_with_history(_t(spark, data_dir, "chat_messages"),
                                    _t(spark, data_dir, "chat_history")))


def bootstrap_warehouse(spark: SparkSession, data_dir: str, name: str,
                        grown: tuple[str, ...] = ()) -> Warehouse:
    """A warehouse whose source tables point at ``data_dir``.

    No table is copied and the source folder is never written: rows that the job adds
    to the tables named in ``grown`` are stored apart from the given ones.
    """
    wh = new_warehouse(spark, name)
    for t in ("pull_snapshots", "star_snapshots", "star_history", "chat_messages",
              "chat_history"):
        if t in grown:
            wh.grow(t, table_path(data_dir, t))
        else:
            wh.register(t, table_path(data_dir, t))
    return wh


# ------------------------------------------------------ downloads: models

def pypi_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked downloads after the floor, file fields lifted to columns."""
    return _extract(spark, data_dir)


def pypi_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloads per UTC day, package and version, stored as a table."""
    wh = new_warehouse(spark, "pypi_daily_summary")
    wh.replace("pypi_daily_summary", downloads.daily_by_version(_extract(spark, data_dir)))
    return wh.read("pypi_daily_summary")


def partition_download_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log rewritten partitioned by UTC day, read back with ``day``."""
    target = fresh_dir(spark, "download_log_by_day")
    partition_log(spark, table_path(data_dir, "download_log"), target)
    return spark.read.schema(schemas.DOWNLOAD_LOG_BY_DAY).parquet(target)


def load_downloads_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental load into a new target, run twice; the second run finds
    nothing newer than the stored mark and appends nothing."""
    wh = new_warehouse(spark, "incremental")
    for _ in range(2):
        extend_downloads(spark, wh, table_path(data_dir, "download_log"))
    return stored_rows(wh, "pypi_downloads")


def full_refresh_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental load, then a full rebuild of the stored extract."""
    wh = new_warehouse(spark, "full_refresh")
    append_new(wh, "pypi_downloads", _extract(spark, data_dir))
    full_refresh(wh, "pypi_downloads", _extract(spark, data_dir))
    return stored_rows(wh, "pypi_downloads")


def incremental_runs_over_arrivals(spark: SparkSession, data_dir: str,
                                   arrivals: int = 4) -> DataFrame:
    """Replay the incremental load over the log cut into arrival slices."""
    from adoptlens.plans.arrivals import replay, with_arrival
    log = (spark.read.schema(schemas.DOWNLOAD_LOG)
           .parquet(table_path(data_dir, "download_log"))
           .select("*", "_metadata"))
    wh = new_warehouse(spark, "arrivals")
    return replay(spark, wh, with_arrival(log, arrivals), arrivals,
                  staging=fresh_dir(spark, "arrivals_log"))


def download_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest tracked download instant, the tracked row count and the
    rows at that instant: the mark the next incremental load compares with."""
    return downloads.high_water_report(_extract(spark, data_dir))


def extend_partitioned_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log stored by day, extended by the newest export alone.

    The exports before it are stored first, as an earlier run would have left them.
    """
    arrivals = _t(spark, data_dir, "download_arrivals")
    newest = arrivals.agg(F.unix_micros(F.max("arrived_at")).alias("m")).first()["m"]
    latest = F.unix_micros("arrived_at").eqNullSafe(F.lit(newest))
    log = DayLog(spark, fresh_dir(spark, "day_log"), schemas.DOWNLOAD_ARRIVALS)
    log.add(arrivals.filter(~latest), "before")
    log.add(arrivals.filter(latest), str(newest))
    return log.read()


def replace_summary_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four summary tables stored and replaced, with the rows that each returns and
    the rows in all files left for it on storage."""
    wh = new_warehouse(spark, "summary_tables")
    messages = _t(spark, data_dir, "chat_messages")
    tables = {
        "pypi_daily_summary": downloads.daily_by_version(_extract(spark, data_dir)),
        "github_daily_summary": _daily_stars(spark, data_dir),
        "slack_daily_summary_by_user": chat.daily_by_author(messages),
        "slack_daily_summary": chat.daily_with_history(messages, _t(spark, data_dir, "chat_history")),
    }
    for _ in range(2):
        for name, rows in tables.items():
            wh.replace(name, rows)
    return reduce(DataFrame.unionByName, (
        wh.read(name).agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"))
        .join(wh.stored(name).agg(F.lit(name).alias("table_name"), F.count("*").alias("stored_rows")), "table_name")
        for name in tables))


def backfill_tracked_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored extract after the busiest package that is not tracked yet was added to
    it with its whole history; unchanged where the log has no other package."""
    path = table_path(data_dir, "download_log")
    wh = new_warehouse(spark, "backfill")
    extend_downloads(spark, wh, path)
    project = F.col("file.project")
    busiest = (read_log(spark, path, after_epoch=T.floor_epoch).filter(project.isNotNull() & ~project.isin(*T.packages))
               .groupBy(project.alias("project")).count().orderBy(F.desc("count"), "project").first())
    if busiest:
        track_package(spark, wh, path, busiest["project"])
    return stored_rows(wh, "pypi_downloads")


def load_from_growing_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored extract after a nightly run for each export, in order of arrival."""
    arrivals = _t(spark, data_dir, "download_arrivals")
    log = DayLog(spark, fresh_dir(spark, "growing_log"), schemas.DOWNLOAD_ARRIVALS)
    wh = new_warehouse(spark, "growing_log")
    # One value per night.
    exports = [r["at"] for r in arrivals.select(F.unix_micros("arrived_at").alias("at")).distinct().orderBy("at").collect()]
    for at in exports:
        load_export(spark, wh, log, arrivals.filter(F.col("arrived_at") == F.timestamp_micros(F.lit(at))), str(at))
    if not exports:
        extend_downloads(spark, wh, table_path(data_dir, "download_log"), replace(T, packages=()))
    return stored_rows(wh, "pypi_downloads")


# --------------------------------------------------- downloads: analyses

def daily_count_revisions(spark, data_dir):
    """How each export changed the published download counts of a day and package."""
    return count_revisions(_t(spark, data_dir, "download_arrivals"))


def late_download_share(spark, data_dir):
    """The share of each day's tracked downloads that arrived over a day late."""
    return late_share(_t(spark, data_dir, "download_arrivals"))


def tracked_package_rank_monthly(spark, data_dir):
    """Each tracked package's rank among all packages of the log by monthly downloads."""
    return downloads.monthly_rank(_raw_log(spark, data_dir))


def version_share_daily(spark, data_dir):
    """Each release's share of its package's downloads per UTC day."""
    return downloads.daily_version_share(_extract(spark, data_dir))


def downloads_daily_by_project(spark, data_dir):
    """Tracked downloads per UTC day and package, all versions together."""
    return downloads.daily_by_project(_extract(spark, data_dir))


def downloads_daily_by_country(spark, data_dir):
    """Tracked downloads per UTC day, package and client country."""
    return downloads.daily_by_country(_extract(spark, data_dir))


def downloads_daily_by_file_type(spark, data_dir):
    """Tracked downloads per UTC day, package and distribution kind."""
    return downloads.daily_by_file_type(_extract(spark, data_dir))


def downloads_monthly_by_project(spark, data_dir):
    """Tracked downloads per UTC calendar month and package."""
    return downloads.monthly_by_project(_extract(spark, data_dir))


def downloads_by_version(spark, data_dir):
    """Per tracked release: downloads and first and last UTC download day."""
    return downloads.by_version(_extract(spark, data_dir))


def version_first_week(spark, data_dir):
    """Each tracked release's downloads in its first seven UTC days."""
    return downloads.first_week(_extract(spark, data_dir))


def release_adoption_curve(spark, data_dir):
    """Cumulative downloads of each tracked release by days since release."""
    return downloads.release_curve(_extract(spark, data_dir))


def country_share_monthly(spark, data_dir):
    """Each country's share of a tracked package's monthly downloads."""
    return downloads.monthly_country_share(_extract(spark, data_dir))


def duplicate_download_rows(spark, data_dir):
    """Raw log rows occurring more than once (NULLs equal), with their copy counts."""
    return downloads.duplicate_rows(_raw_log(spark, data_dir))


def tracked_name_variants(spark, data_dir):
    """Log package names that are other spellings of a tracked package, with their
    row counts."""
    return downloads.name_variants(_raw_log(spark, data_dir))


def _distinct_daily(spark, data_dir, column: str, name: str) -> DataFrame:
    """Distinct values per UTC day and tracked package.  They are counted exactly: a day
    has few of them, and there one collision in a sketch is a large error."""
    return (_extract(spark, data_dir).groupBy(utc_day("timestamp").alias("day"), "project")
            .agg(F.count_distinct(column).cast("double").alias(name)))


def approx_distinct_countries_daily(spark, data_dir):
    """Distinct client countries per UTC day and tracked package."""
    return _distinct_daily(spark, data_dir, "country_code", "countries_estimate")


def approx_distinct_files_daily(spark, data_dir):
    """Distinct downloaded files (URLs) per UTC day and tracked package."""
    return _distinct_daily(spark, data_dir, "url", "files_estimate")


def approx_daily_download_quantiles(spark, data_dir):
    """Median and 90th percentile of each tracked package's daily download counts
    (approximate percentiles over one row per day)."""
    daily = downloads.daily_by_project(_extract(spark, data_dir))
    return (daily.groupBy("project")
                 .agg(F.count(F.lit(1)).alias("n_days"),
                      F.percentile_approx("downloads", [0.5, 0.9], 10000).alias("_q"))
                 .select("project", "n_days", F.col("_q")[0].cast("bigint").alias("median"),
                         F.col("_q")[1].cast("bigint").alias("p90")))


def sampled_monthly_downloads(spark, data_dir, fraction: float = 0.05, seed: int | None = None):
    """Monthly downloads estimated from an independent Bernoulli sample of
    the tracked rows (``fraction`` of them, each row drawn separately)."""
    sample = _extract(spark, data_dir).sample(withReplacement=False, fraction=fraction, seed=seed)
    return (downloads.monthly_by_project(sample).withColumnRenamed("downloads", "sampled")
            .withColumn("estimate", F.col("sampled") / F.lit(fraction)))


def forecast_daily_downloads(spark, data_dir):
    """Each tracked package's daily downloads forecast for the four weeks after the
    log's last complete day."""
    return forecast.forecast_daily(downloads.daily_by_project(_extract(spark, data_dir)),
                                   until=last_complete_day(_raw_log(spark, data_dir), "timestamp"))


def download_anomaly_days(spark, data_dir):
    """Unusual days per tracked package, image and workspace.

    Series, one per (signal, entity): daily downloads of each tracked
    package and daily community messages of each workspace, with zeros on
    quiet days from the entity's first day to the signal's last complete one
    (an outage is a zero day, also while it lasts);
    and each image's new pulls per day since its previous reading (days
    without a reading are unknown, not zero).  Each series is compared with
    its own robust recent level.
    """
    def tag(df, signal, entity):
        return df.select(F.lit(signal).alias("signal"), F.col(entity).cast("string").alias("entity"),
                         "day", F.col("value").cast("double").alias("value"))

    messages = _t(spark, data_dir, "chat_messages")
    dl = zero_filled(downloads.daily_by_project(_extract(spark, data_dir)).withColumnRenamed("downloads", "value"),
                     ["project"], "day", "value", last_complete_day(_raw_log(spark, data_dir), "timestamp"))
    msgs = zero_filled(chat.daily_live(messages).withColumnRenamed("messages", "value"),
                       ["domain"], "day", "value", last_complete_day(messages, "message_time"))
    change = counters.daily_change(counters.daily_pulls(_t(spark, data_dir, "pull_snapshots")),
                                   "image", "total_pulls", "increase")
    pulls = (change.filter(F.col("days_since") > 0)
                   .withColumn("value", F.col("increase") / F.col("days_since")))
    series = (tag(dl, "downloads", "project").unionByName(tag(msgs, "messages", "domain"))
              .unionByName(tag(pulls, "pulls", "image")))
    return summary.anomaly_days(series, keys=("signal", "entity"))


# ------------------------------------------------------------- counters

def dockerhub_daily_summary(spark, data_dir):
    """Daily highest pull total per image, published as a view over the
    snapshot table (re-read on every query)."""
    from adoptlens.plans.refresh import DOCKERHUB_DAILY_VIEW
    wh = new_warehouse(spark, "dockerhub_view")
    wh.register("pull_snapshots", table_path(data_dir, "pull_snapshots"))
    wh.publish_view("dockerhub_daily_summary", DOCKERHUB_DAILY_VIEW)
    return wh.read("dockerhub_daily_summary")


def github_daily_summary(spark, data_dir):
    """Daily highest star total per repository with history, stored."""
    wh = new_warehouse(spark, "github_daily_summary")
    wh.replace("github_daily_summary", _daily_stars(spark, data_dir))
    return wh.read("github_daily_summary")


def pulls_daily_increase(spark, data_dir):
    """Each image's new pulls since its previous day with a reading."""
    daily = counters.daily_pulls(_t(spark, data_dir, "pull_snapshots"))
    return counters.daily_change(daily, "image", "total_pulls", "increase")


def image_pull_rate_weekly(spark, data_dir):
    """Each image's mean new pulls per day in each ISO week, from its daily
    pull levels (changes across days without readings spread over the days
    they cover)."""
    daily = counters.daily_pulls(_t(spark, data_dir, "pull_snapshots"))
    change = counters.daily_change(daily, "image", "total_pulls", "increase")
    return (counters.weekly_rate(change, "image", "increase")
            .select("week", "image", F.col("new_units").alias("new_pulls"), "days_covered",
                    F.col("units_per_day").alias("pulls_per_day")))


def stars_daily_change(spark, data_dir):
    """Each repository's change in stars since its previous day with a value,
    history included."""
    return counters.daily_change(_daily_stars(spark, data_dir), "project", "stars", "change")


def latest_pull_counts(spark, data_dir):
    """Each image's most recent pull reading (the last one, not the largest)."""
    return counters.latest_reading(_t(spark, data_dir, "pull_snapshots"), "image", "pull_count")


def latest_star_counts(spark, data_dir):
    """Each repository's most recent live star reading."""
    return counters.latest_reading(_t(spark, data_dir, "star_snapshots"), "project", "stars")


def counter_drops(spark, data_dir):
    """Readings where a running pull or star total fell below the entity's previous
    reading."""
    return (counters.drops(_t(spark, data_dir, "pull_snapshots"), "image", "pull_count", "pulls")
            .unionByName(counters.drops(_t(spark, data_dir, "star_snapshots"), "project",
                                        "stars", "stars")))


def snapshot_missing_days(spark, data_dir):
    """Days inside an entity's active period on which it got no reading."""
    return (counters.reading_gaps(_t(spark, data_dir, "pull_snapshots"), "image", "pulls")
            .unionByName(counters.reading_gaps(_t(spark, data_dir, "star_snapshots"),
                                               "project", "stars")))


def counter_levels_filled(spark, data_dir):
    """Every image's and repository's level on every day of its active period, last
    known level carried."""
    pulls = counters.daily_pulls(_t(spark, data_dir, "pull_snapshots"))
    return (counters.filled_levels(pulls, "image", "total_pulls", "pulls")
            .unionByName(counters.filled_levels(_daily_stars(spark, data_dir), "project",
                                                "stars", "stars")))


def star_history_overlap(spark, data_dir):
    """Days where star history and live readings both give a value, and which one
    wins."""
    return counters.history_overlap(_t(spark, data_dir, "star_snapshots"),
                                    _t(spark, data_dir, "star_history"))


def star_growth_trend(spark, data_dir):
    """Least-squares star growth per day of each repository, history included."""
    from adoptlens.operators.stats import linear_trend
    daily = _daily_stars(spark, data_dir).filter(F.col("day").isNotNull())
    pts = daily.withColumn("x", F.unix_date("day"))
    fit = linear_trend(pts, ["project"], "x", "stars")
    return fit.select("project", F.col("n_points").cast("bigint").alias("n_days"),
                      "slope", "intercept", "r2")


def entity_urls(spark, data_dir):
    """The request address of every stored image and repository."""
    return counters.request_urls(_t(spark, data_dir, "pull_snapshots"),
                                 _t(spark, data_dir, "star_snapshots"))


# ----------------------------------------------------------------- chat

def slack_daily_summary_by_user(spark, data_dir):
    """Live messages per UTC day, workspace and author, stored as a table."""
    wh = new_warehouse(spark, "slack_by_user")
    wh.replace("slack_daily_summary_by_user",
               chat.daily_by_author(_t(spark, data_dir, "chat_messages")))
    return wh.read("slack_daily_summary_by_user")


def slack_daily_summary(spark, data_dir):
    """Live messages per UTC day and workspace followed by the history rows, stored
    as a table."""
    wh = new_warehouse(spark, "slack_daily")
    wh.replace("slack_daily_summary",
               chat.daily_with_history(_t(spark, data_dir, "chat_messages"),
                                       _t(spark, data_dir, "chat_history")))
    return wh.read("slack_daily_summary")


def chat_new_authors_daily(spark, data_dir):
    """Authors posting for the first time in a workspace, per UTC day."""
    return chat.new_authors(_t(spark, data_dir, "chat_messages"))


def chat_top_authors(spark, data_dir):
    """The ten most active authors of each workspace (ties by username)."""
    return chat.top_authors(_t(spark, data_dir, "chat_messages"))


def chat_bot_messages_daily(spark, data_dir):
    """Messages the author filter removes (NULL or integration accounts) per UTC
    day, workspace and account."""
    return chat.bot_messages(_t(spark, data_dir, "chat_messages"))


def chat_daily_active_authors(spark, data_dir):
    """Distinct community authors per UTC day and workspace."""
    return chat.daily_active_authors(_t(spark, data_dir, "chat_messages"))


def workspace_weekday_profile(spark, data_dir):
    """Mean live messages per weekday and workspace over whole weeks."""
    return chat.weekday_profile(_t(spark, data_dir, "chat_messages"))


def weekly_active_authors(spark, data_dir):
    """Distinct authors per workspace and ISO week."""
    return chat.weekly_active_authors(_t(spark, data_dir, "chat_messages"))


def approx_monthly_active_authors(spark, data_dir):
    """Distinct community authors per UTC month and workspace."""
    return chat.monthly_authors(_t(spark, data_dir, "chat_messages"))


def author_retention_cohorts(spark, data_dir):
    """Authors by month of first message, counted in each later month they post in."""
    return chat.retention_cohorts(_t(spark, data_dir, "chat_messages"))


def workspace_author_overlap(spark, data_dir):
    """How many authors each pair of workspaces has in common."""
    return chat.author_overlap(_t(spark, data_dir, "chat_messages"))


def chat_conversations(spark, data_dir):
    """Each workspace's messages as conversations, separated by an hour of silence."""
    return chat.conversations(_t(spark, data_dir, "chat_messages"))


def retire_chat_messages(spark, data_dir, before_epoch=1_609_459_200):
    """The chat history after all messages from before 2021 (UTC) were retired to daily counts."""
    wh = new_warehouse(spark, "retired_chat")
    wh.register("chat_history", table_path(data_dir, "chat_history"))
    wh.create("chat_messages", _t(spark, data_dir, "chat_messages"))
    return retire_messages(wh, before_epoch)


def chat_history_overlap(spark, data_dir):
    """Workspace days counted both by recorded history and by live messages."""
    return chat.history_overlap(_t(spark, data_dir, "chat_messages"),
                                _t(spark, data_dir, "chat_history"))


# ------------------------------------------------------------- summary

def daily_summary(spark, data_dir):
    """Build the stored summaries in a fresh warehouse and return the
    published daily-summary view."""
    wh = bootstrap_warehouse(spark, data_dir, "daily_summary")
    extend_downloads(spark, wh, table_path(data_dir, "download_log"))
    build_summaries(wh)
    return wh.read("daily_summary")


def daily_summary_all_days(spark, data_dir):
    """The four daily signals on every day any of them has data."""
    return summary.daily_summary_all_days(*_summary_inputs(spark, data_dir))


def monthly_adoption_summary(spark, data_dir):
    """The daily signals rolled up to UTC months: flows summed, levels at their
    monthly peak."""
    return summary.monthly_summary(*_summary_inputs(spark, data_dir))


def adoption_milestones(spark, data_dir):
    """The day on which each package, image and repository first reached 1,000, 10,000
    and so on downloads, pulls or stars."""
    def tag(daily, signal, entity, level):
        return daily.select(F.lit(signal).alias("signal"), F.col(entity).alias("entity"), "day",
                            F.col(level).alias("level"))

    total = F.sum("downloads").over(Window.partitionBy("project").orderBy("day"))
    counted = downloads.daily_by_project(_extract(spark, data_dir)).withColumn("total", total)
    levels = (tag(counters.daily_pulls(_t(spark, data_dir, "pull_snapshots")), "pulls", "image", "total_pulls")
              .unionByName(tag(_daily_stars(spark, data_dir), "stars", "project", "stars")))
    return summary.milestones(levels, since_start=tag(counted, "downloads", "project", "total"))


def release_impact(spark, data_dir):
    """What each tracked release added to downloads, pulls, stars and messages in its
    first two weeks, compared with the same weekdays of the four weeks before."""
    extract, messages = _extract(spark, data_dir), _t(spark, data_dir, "chat_messages")
    own = zero_filled(downloads.daily_by_project(extract), ["project"], "day", "downloads",
                      last_complete_day(_raw_log(spark, data_dir), "timestamp"))
    posts = chat.daily_live(messages).groupBy("day").agg(F.sum("messages").alias("value"))
    posts = zero_filled(posts, [], "day", "value", last_complete_day(messages, "message_time"))
    levels = counters.filled_levels(counters.daily_pulls(_t(spark, data_dir, "pull_snapshots")), "image", "total_pulls", "pulls")
    levels = levels.unionByName(counters.filled_levels(_daily_stars(spark, data_dir), "project", "stars", "stars"))
    return impact.release_impact(
        impact.releases(downloads.by_version(extract)),
        own.select(F.lit("downloads").alias("signal"), "project", "day", F.col("downloads").alias("value")),
        counters.daily_gain(levels).unionByName(posts.select(F.lit("messages").alias("signal"), "day", "value")))


def source_column_profile(spark, data_dir):
    """Rows, missing and distinct values of every column of the six source tables."""
    tables = ("download_log", "pull_snapshots", "star_snapshots", "star_history", "chat_messages", "chat_history")
    return reduce(DataFrame.unionAll, (column_profile(_t(spark, data_dir, name), name) for name in tables))


def signal_correlation(spark, data_dir):
    """Pearson correlation of each pair of the four daily signals."""
    return summary.signal_correlation(summary.daily_summary(*_summary_inputs(spark, data_dir)))


# ------------------------------------------------------------ payloads

def _ingest(spark, data_dir, kind, payload_table, entity, field, out):
    """Validate every landed response, store the run verdicts (rejected runs
    are the refetch report), stage the accepted readings, and only then
    append them to the snapshot table."""
    wh = bootstrap_warehouse(spark, data_dir, f"ingest_{kind}", grown=(f"{kind}_snapshots",))
    validated = stage_validated(wh, kind, _t(spark, data_dir, payload_table), entity, field)
    wh.create(f"{kind}_runs", verdicts(validated))
    wh.create(f"{kind}_readings", readings_of_accepted(validated, entity, out))
    wh.append(f"{kind}_snapshots", wh.read(f"{kind}_readings"))
    return wh.read(f"{kind}_readings")


def ingest_pull_snapshots(spark, data_dir):
    """Accepted pull readings, added to the snapshots;
    run verdicts are stored beside them in ``pull_runs``."""
    return _ingest(spark, data_dir, "pull", "pull_payloads", "image", T.pull_field, "pull_count")


def ingest_star_snapshots(spark, data_dir):
    """Accepted star readings (``watchers`` stored as ``stars``), appended;
    run verdicts are stored in ``star_runs``."""
    return _ingest(spark, data_dir, "star", "star_payloads", "project", T.star_field, "stars")


def invalid_payloads(spark, data_dir):
    """Every landed response whose body yields no valid counter, pull and star
    responses together."""
    return (rejected_responses(_t(spark, data_dir, "pull_payloads"), "image", T.pull_field, "pull")
            .unionByName(rejected_responses(_t(spark, data_dir, "star_payloads"), "project",
                                            T.star_field, "star")))


# ------------------------------------------------------------ streaming

def _stream_folder(spark, name):
    base = fresh_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_downloads(spark, data_dir):
    """The tracked extract appended by a file stream over the log; started
    twice, the second start resumes from saved progress and adds nothing."""
    from adoptlens.streaming.downloads import stream_tracked_downloads
    sink, ckpt = _stream_folder(spark, "stream_downloads")
    for _ in range(2):
        out = stream_tracked_downloads(spark, table_path(data_dir, "download_log"), sink, ckpt)
    return out


def stream_download_daily_counts(spark, data_dir):
    """Per-day, per-package, per-version download counts kept current by a stream
    over the log."""
    from adoptlens.streaming.downloads import stream_download_counts
    sink, ckpt = _stream_folder(spark, "stream_download_counts")
    for _ in range(2):
        out = stream_download_counts(spark, table_path(data_dir, "download_log"), sink, ckpt)
    return out


def stream_chat_daily_counts(spark, data_dir):
    """Per-day, per-workspace message counts kept current by a stream over the
    messages."""
    from adoptlens.streaming.chat import stream_chat_counts
    sink, ckpt = _stream_folder(spark, "stream_chat_counts")
    for _ in range(2):
        out = stream_chat_counts(spark, table_path(data_dir, "chat_messages"), sink, ckpt)
    return out


def stream_chat_by_user(spark, data_dir):
    """Per-day, per-workspace, per-author counts kept current by a stream over the
    messages (started twice: the second start resumes and adds nothing)."""
    from adoptlens.streaming.chat import stream_chat_by_author
    sink, ckpt = _stream_folder(spark, "stream_chat_by_user")
    for _ in range(2):
        out = stream_chat_by_author(spark, table_path(data_dir, "chat_messages"), sink, ckpt)
    return out


def stream_pull_daily_max(spark, data_dir):
    """Each image's daily highest pull total kept current by a stream over the
    readings."""
    from adoptlens.streaming.counters import stream_daily_pull_max
    sink, ckpt = _stream_folder(spark, "stream_pull_max")
    for _ in range(2):
        out = stream_daily_pull_max(spark, table_path(data_dir, "pull_snapshots"), sink, ckpt)
    return out


def stream_daily_summary(spark, data_dir):
    """The four-signal daily summary kept current by one stream over the four live
    tables."""
    from adoptlens.streaming.summary import stream_daily_summary as run
    wh = new_warehouse(spark, "stream_summary")
    _, ckpt = _stream_folder(spark, "stream_summary")
    paths = {t: table_path(data_dir, t)
             for t in ("download_log", "pull_snapshots", "star_snapshots", "chat_messages")}
    for _ in range(2):
        out = run(spark, paths, _t(spark, data_dir, "star_history"),
                  _t(spark, data_dir, "chat_history"), wh, ckpt)
    return out


def stream_pull_payload_ingest(spark, data_dir):
    """Landed image responses streamed into pull readings, run by run,
    added to the snapshots; returns the readings of
    the accepted runs."""
    from adoptlens.streaming.payloads import PayloadIngest
    wh = bootstrap_warehouse(spark, data_dir, "stream_pull_ingest", grown=("pull_snapshots",))
    folder = fresh_dir(spark, "stream_pull_ingest")
    ingest = PayloadIngest(spark, wh, "pull_snapshots", folder, "image", T.pull_field,
                           "pull_count")
    for _ in range(2):
        ingest.run(table_path(data_dir, "pull_payloads"), f"{folder}/checkpoint")
    return ingest.accepted_readings()

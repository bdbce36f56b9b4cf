"""The whole refresh as one Spark application.

Order: land accepted loader readings into the snapshot tables, reload the
history seeds, extend the stored download extract, rebuild the four summary
tables, and publish the two views last.  Each step is a plain call, so the
first failure stops the run with earlier writes left in place.

The stored summaries and views live in a ``Warehouse``: tables are
replaced atomically by version folders, and views are SQL over the catalog
tables, so readers of a view see the current tables without a rebuild.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, functions as F

from adoptlens import schemas
from adoptlens.config import DEFAULT_TRACKING, Tracking
from adoptlens.functions.time import utc_day, utc_month
from adoptlens.plans import chat, counters, downloads
from adoptlens.plans.retirement import recorded_history
from adoptlens.sinks.incremental import append_new, full_refresh, latest_instant
from adoptlens.sinks.warehouse import Warehouse
from adoptlens.sources.payloads import readings_of_accepted, validate_payloads, verdicts
from adoptlens.sources.seeds import load_seed
from adoptlens.sources.tables import read_log

# View text over the warehouse's catalog tables; ``{db}`` names the database.
# Daily highest pull total per image: the view re-reads pull_snapshots on
# every query, so readings appended later show up without a rebuild.  The
# UTC day is computed from epoch seconds so the session zone plays no part.
DOCKERHUB_DAILY_VIEW = """
SELECT date_from_unix_date(CAST(floor(unix_seconds(`timestamp`) / 86400) AS INT)) AS day,
       image,
       max(pull_count) AS total_pulls
FROM {db}.pull_snapshots
GROUP BY 1, image
"""

# The four signals side by side for every day with a star row: the stored daily
# rows under each other, added up by day in one pass.  Rows without a day can be
# told apart by signal only, so just their stars count.
DAILY_SUMMARY_VIEW = """
SELECT day,
       sum(downloads) FILTER (WHERE day IS NOT NULL) AS pypi_downloads,
       sum(pulls) FILTER (WHERE day IS NOT NULL) AS dockerhub_pulls,
       sum(stars) AS github_stars,
       sum(messages) FILTER (WHERE day IS NOT NULL) AS slack_messages
FROM (
  SELECT day, stars, 1 AS star_row, NULL AS downloads, NULL AS pulls, NULL AS messages
  FROM {db}.github_daily_summary
  UNION ALL SELECT day, NULL, 0, num_downloads, NULL, NULL FROM {db}.pypi_daily_summary
  UNION ALL SELECT day, NULL, 0, NULL, total_pulls, NULL FROM {db}.dockerhub_daily_summary
  UNION ALL SELECT day, NULL, 0, NULL, NULL, messages FROM {db}.slack_daily_summary
)
GROUP BY day
HAVING max(star_row) = 1
"""

# Up to which instant of the stored extract the stored download summary has counted.
COUNTED = "pypi_daily_summary_counted"
# Packages tracked beside the configured ones, once their history is stored.
ADDED_PACKAGES = "added_packages"


@dataclass
class Inputs:
    """Where the refresh reads from.  ``download_log`` is a log path (plain,
    stored by day, or by export and day); seeds are CSV paths (None keeps the stored seed
    table); payloads are DataFrames of landed responses (None when no loader
    ran)."""

    download_log: str
    star_history_csv: str | None = None
    chat_history_csv: str | None = None
    pull_payloads: DataFrame | None = None
    star_payloads: DataFrame | None = None


def stage_validated(warehouse: Warehouse, kind: str, payloads: DataFrame, entity: str,
                    field: str) -> DataFrame:
    """Parse every landed body once and store the verdict per response.

    The stored table (``<kind>_validated``: ids, instant, entity, parsed
    value, valid flag; the bodies themselves are dropped) is written in full
    before anything is appended, so every response of every run is judged
    first; run verdicts and accepted readings are then read from it without
    parsing the JSON again.
    """
    cols = ["response_id", "run_id", "fetched_at", entity, "body"]
    warehouse.replace(f"{kind}_validated",
                      validate_payloads(payloads.select(*cols), field).drop("body"))
    return warehouse.read(f"{kind}_validated")


def with_added_packages(warehouse: Warehouse, tracking: Tracking) -> Tracking:
    """``tracking`` with the packages that were added to this warehouse later."""
    if not warehouse.exists(ADDED_PACKAGES):
        return tracking
    added = sorted(row["project"] for row in warehouse.read(ADDED_PACKAGES).collect())
    return replace(tracking, packages=tuple(dict.fromkeys((*tracking.packages, *added))))


def extend_downloads(spark: SparkSession, warehouse: Warehouse, log_path: str,
                     tracking: Tracking = DEFAULT_TRACKING, table: str = "pypi_downloads") -> int | None:
    """Append to the stored extract the tracked rows newer than its mark.

    The mark is passed to the log reader as a bound, so a log stored by day is
    read only from the mark's day on (and row groups before the mark are
    skipped), instead of scanning the whole log on every run.  Returns the mark
    (None on a first load).
    """
    def newer(mark: int | None) -> DataFrame:
        return downloads.tracked_downloads(
            read_log(spark, log_path, after_epoch=tracking.floor_epoch, after_micros=mark), tracking)

    return append_new(warehouse, table, newer)


def replace_download_summary(warehouse: Warehouse) -> None:
    """Bring the stored daily downloads per package and version up to date.

    With the summary is stored up to which instant of the extract it has counted.
    The extract only grows by newer rows, so earlier days stay as they are and the
    count starts again at that instant's day, however many runs extended the extract
    since.  The instant is stored after the summary: a run that ends in between
    leaves an older one, and the next run counts a few days again.  Without it (first
    load, or a rebuilt extract) everything is counted.
    """
    table = warehouse.read("pypi_downloads")
    latest = latest_instant(table, "timestamp")
    since = warehouse.read(COUNTED).first() if warehouse.exists(COUNTED) else None
    if since is None or not warehouse.exists("pypi_daily_summary"):
        summary = downloads.daily_by_version(table.drop("period"))
    else:
        instant = F.timestamp_micros(F.lit(since["micros"]))
        recent = (table.filter(F.col("period") >= utc_month(instant)).drop("period")
                       .filter(utc_day("timestamp") >= utc_day(instant)))
        kept = warehouse.read("pypi_daily_summary").filter(F.col("day") < utc_day(instant))
        summary = kept.unionByName(downloads.daily_by_version(recent))
    warehouse.replace("pypi_daily_summary", summary)
    warehouse.replace(COUNTED, warehouse.spark.range(1).select(F.lit(latest).cast("bigint").alias("micros"))
                      .filter("micros is not null"))


def build_summaries(warehouse: Warehouse, tracking: Tracking = DEFAULT_TRACKING) -> None:
    """Rebuild the summary tables from the warehouse's stored inputs and
    publish the views (last, so they resolve against the new tables)."""
    wh = warehouse
    replace_download_summary(wh)
    wh.replace("github_daily_summary",
               counters.daily_stars(wh.read("star_snapshots"), wh.read("star_history")))
    # The per-workspace counts are derived from the stored per-author counts
    # rather than by scanning the messages a second time.
    wh.replace("slack_daily_summary_by_user", chat.daily_by_author(wh.read("chat_messages"),
                                                                   tracking))
    live = chat.daily_from_authors(wh.read("slack_daily_summary_by_user"))
    wh.replace("slack_daily_summary", live.unionByName(recorded_history(wh)))
    wh.publish_view("dockerhub_daily_summary", DOCKERHUB_DAILY_VIEW)
    wh.publish_view("daily_summary", DAILY_SUMMARY_VIEW)


def refresh(spark: SparkSession, warehouse: Warehouse, inputs: Inputs,
            tracking: Tracking = DEFAULT_TRACKING, full: bool = False) -> DataFrame:
    """Run every step in order and return the published daily summary.

    The warehouse must already hold ``pull_snapshots``, ``star_snapshots``
    and ``chat_messages`` tables (and the seed tables when no seed file is
    given).  Readings are appended again on a rerun; daily maxima absorb
    the repeats, so the returned rows do not change.  With ``full`` the
    stored extract is rebuilt from the whole log (recovering late and tied
    rows the high-water mark skipped) and every summary day is recounted.
    Packages added to the warehouse later are loaded with those of ``tracking``.
    """
    wh = warehouse
    tracking = with_added_packages(wh, tracking)
    for payloads, kind, entity, field, out in (
            (inputs.pull_payloads, "pull", "image", tracking.pull_field, "pull_count"),
            (inputs.star_payloads, "star", "project", tracking.star_field, "stars")):
        if payloads is None:
            continue
        validated = stage_validated(wh, kind, payloads, entity, field)
        wh.replace(f"{kind}_runs", verdicts(validated))
        wh.append(f"{kind}_snapshots", readings_of_accepted(validated, entity, out))
    if inputs.star_history_csv:
        load_seed(spark, inputs.star_history_csv, schemas.STAR_HISTORY, wh, "star_history")
    if inputs.chat_history_csv:
        load_seed(spark, inputs.chat_history_csv, schemas.CHAT_HISTORY, wh, "chat_history")
    if full:
        # The summary forgets what it has counted before the extract changes.
        if wh.exists(COUNTED):
            wh.replace(COUNTED, wh.read(COUNTED).limit(0))
        log = read_log(spark, inputs.download_log, after_epoch=tracking.floor_epoch)
        full_refresh(wh, "pypi_downloads", downloads.tracked_downloads(log, tracking))
    else:
        extend_downloads(spark, wh, inputs.download_log, tracking)
    build_summaries(wh, tracking)
    return wh.read("daily_summary")

"""Hand-written edge rows through every model (the rows are made up for the
test: two packages, two images, two repositories, one workspace)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adoptlens import schemas
from adoptlens.config import Tracking
from adoptlens.plans import chat, counters, downloads, summary

TRACK = Tracking(packages=("pkg-click", "pkg-view"), floor_epoch=1704240000)


def ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def edge(spark):
    log = spark.createDataFrame([
        (ts("2024-01-03 00:00:00"), "US", "/a", ("pkg-click", "1.0", "sdist")),
        (ts("2024-01-03 00:00:00.000001"), "US", "/a", ("pkg-click", "1.0", "sdist")),
        (ts("2024-01-03 23:59:59.999999"), None, "/b", ("pkg-view", None, "sdist")),
        (ts("2024-01-03 23:59:59.999999"), None, "/b", ("pkg-view", None, "sdist")),
        (ts("2024-01-04 00:00:00"), "DE", "/c", ("pkg-other", "1.0", "sdist")),
        (ts("2024-01-04 01:00:00"), "DE", "/d", (None, None, None)),
        (ts("2024-01-06 12:00:00"), "JP", "/e", ("pkg-click", "1.1", "sdist")),
    ], schemas.DOWNLOAD_LOG)
    pulls = spark.createDataFrame([
        (ts("2024-01-03 08:00:00"), "a", 3000000010),
        (ts("2024-01-03 20:00:00"), "a", 3000000005),
        (ts("2024-01-03 08:00:00"), "b", 7),
        (ts("2024-01-04 08:00:00"), "b", 9),
    ], schemas.PULL_SNAPSHOTS)
    stars = spark.createDataFrame([
        (ts("2024-01-03 08:00:00"), "r0", 10), (ts("2024-01-03 08:00:00"), "r1", 20),
        (ts("2024-01-04 08:00:00"), "r0", 11), (ts("2024-01-05 08:00:00"), "r0", None),
    ], schemas.STAR_SNAPSHOTS)
    star_hist = spark.createDataFrame([
        (dt.date(2024, 1, 2), "r0", 8), (dt.date(2024, 1, 3), "r0", 9),
        (dt.date(2024, 1, 3), "r1", 25)], schemas.STAR_HISTORY)
    msgs = spark.createDataFrame([
        (ts("2024-01-03 09:00:00"), "t", "user-1"), (ts("2024-01-03 09:01:00"), "t", "GitHub"),
        (ts("2024-01-03 09:02:00"), "t", "github"), (ts("2024-01-04 09:00:00"), "t", "github2"),
        (ts("2024-01-04 09:01:00"), "t", None)], schemas.CHAT_MESSAGES)
    chat_hist = spark.createDataFrame([(dt.date(2024, 1, 2), "t", 0), (dt.date(2024, 1, 3), "t", 5)],
                                      schemas.CHAT_HISTORY)
    return log, pulls, stars, star_hist, msgs, chat_hist


def test_model_row_counts(edge):
    log, pulls, stars, star_hist, msgs, chat_hist = edge
    m1 = downloads.tracked_downloads(log, TRACK)
    assert m1.count() == 4
    assert downloads.daily_by_version(m1).count() == 3
    assert counters.daily_pulls(pulls).count() == 3
    assert counters.daily_stars(stars, star_hist).count() == 5
    assert chat.daily_by_author(msgs, TRACK).count() == 2
    assert chat.daily_with_history(msgs, chat_hist, TRACK).count() == 3


def test_daily_summary_rows(edge):
    log, pulls, stars, star_hist, msgs, chat_hist = edge
    m7 = summary.daily_summary(
        downloads.daily_by_version(downloads.tracked_downloads(log, TRACK)),
        counters.daily_pulls(pulls), counters.daily_stars(stars, star_hist),
        chat.daily_with_history(msgs, chat_hist, TRACK))
    got = sorted(tuple(r) for r in m7.collect())
    assert got == [
        (dt.date(2024, 1, 2), None, None, 8, 0),
        (dt.date(2024, 1, 3), 3, 3000000017, 35, 7),
        (dt.date(2024, 1, 4), None, 9, 11, None),
        (dt.date(2024, 1, 5), None, None, None, None),
    ]


def test_utc_day_ignores_session_zone(spark):
    from adoptlens.functions.time import utc_day
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.range(1).select(utc_day(F.timestamp_seconds(F.lit(1549497600))).alias("d"),
                                    F.to_date(F.timestamp_seconds(F.lit(1549497600))).alias("p")
                                    ).first()
        assert row["d"] == dt.date(2019, 2, 7)
        assert row["p"] == dt.date(2019, 2, 6)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_jobs_ignore_session_zone(spark, tiny):
    from adoptlens.plans import jobs
    utc = sorted(tuple(r) for r in jobs.downloads_daily_by_project(spark, tiny).collect())
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        tokyo = sorted(tuple(r) for r in jobs.downloads_daily_by_project(spark, tiny).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == tokyo

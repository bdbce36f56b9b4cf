"""Loads from a log that grows by exports, and rows added behind the mark."""

import datetime as dt
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from adoptlens import schemas
from adoptlens.config import DEFAULT_TRACKING
from adoptlens.plans import downloads
from adoptlens.plans.exports import load_export
from adoptlens.plans.refresh import COUNTED, extend_downloads, replace_download_summary
from adoptlens.plans.repair import add_missing, recover_skipped, track_package
from adoptlens.sinks.incremental import stored_rows
from adoptlens.sinks.log import DayLog
from adoptlens.sinks.warehouse import Warehouse
from adoptlens.sources.tables import read_log
from adoptlens.storage import fresh_dir, unique_name

START = dt.datetime(2021, 3, 1, 12, tzinfo=dt.timezone.utc)
KNOWN, OTHER = DEFAULT_TRACKING.packages[0], "somepackage"


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, fresh_dir(spark, "exports"), unique_name("exports"))


@pytest.fixture()
def log(spark):
    return DayLog(spark, fresh_dir(spark, "growing"), schemas.DOWNLOAD_LOG)


def rows(spark, days, project=KNOWN):
    return spark.createDataFrame([(START + dt.timedelta(days=day), "US", "u", (project, None, "sdist")) for day in days],
                                 schemas.DOWNLOAD_LOG)


def stored(wh):
    return Counter((r.project, (r.timestamp.replace(tzinfo=dt.timezone.utc) - START).days)
                   for r in stored_rows(wh, "pypi_downloads").collect())


def summary(wh):
    return Counter({(r.project, r.day): r.num_downloads for r in wh.read("pypi_daily_summary").collect()})


def recounted(wh):
    return Counter({(r.project, r.day): r.num_downloads
                    for r in downloads.daily_by_version(stored_rows(wh, "pypi_downloads")).collect()})


def test_nightly_loads_read_whole_exports_from_the_marks_day_on(spark, wh, log):
    log.add(rows(spark, []), "0")
    assert read_log(spark, log.path).count() == 0
    for night, days in enumerate([[0, 0, 1], [1, 2, -4], [2, 3]], 1):
        assert load_export(spark, wh, log, rows(spark, days), str(night))
        assert not load_export(spark, wh, log, rows(spark, days), str(night))
    assert stored(wh) == {(KNOWN, 0): 2, (KNOWN, 1): 1, (KNOWN, 2): 1, (KNOWN, 3): 1}
    # An export that was cut off: its files are there, its mark is not.
    rows(spark, [9]).withColumn("day", F.lit("2021-03-10")).write.partitionBy("day").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{log.path}/export=4")
    extend_downloads(spark, wh, log.path)
    assert sum(stored(wh).values()) == 5
    mark = int((START + dt.timedelta(days=2)).timestamp()) * 1_000_000
    bounded = read_log(spark, log.path, after_micros=mark)
    assert bounded.columns == schemas.DOWNLOAD_LOG.fieldNames() and bounded.count() == 1
    plan = bounded._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    filters = next(line for line in plan.splitlines() if "PartitionFilters" in line)
    assert "day" in filters and ">=" in filters


def test_skipped_rows_are_recovered_once_and_counted(spark, wh, log):
    for night, days in enumerate([[0, 5], [1, 1, 5, 6], [2, 6, 40]]):
        load_export(spark, wh, log, rows(spark, days), str(night))
    replace_download_summary(wh)
    before = stored(wh)
    got = {r.day.isoformat(): (r.stored, r.recovered) for r in recover_skipped(spark, wh, log.path).collect()}
    assert got == {"2021-03-01": (1, 0), "2021-03-02": (0, 2), "2021-03-03": (0, 1), "2021-03-06": (1, 1),
                   "2021-03-07": (1, 1), "2021-04-10": (1, 0)}
    assert sum(stored(wh).values()) == 9 and not before - stored(wh)
    assert summary(wh) == recounted(wh)
    assert recover_skipped(spark, wh, log.path).agg(F.sum("recovered")).first()[0] == 0
    load_export(spark, wh, log, rows(spark, [41]), "later")
    replace_download_summary(wh)
    assert summary(wh) == recounted(wh) and sum(stored(wh).values()) == 10


def test_a_repair_that_was_cut_off_leaves_an_outdated_summary(spark, wh, log, monkeypatch):
    load_export(spark, wh, log, rows(spark, [0, 5]), "0")
    load_export(spark, wh, log, rows(spark, [1]), "1")
    replace_download_summary(wh)
    with monkeypatch.context() as patch:
        patch.setattr("adoptlens.plans.repair._recount", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            recover_skipped(spark, wh, log.path)
    assert wh.read(COUNTED).count() == 0
    recover_skipped(spark, wh, log.path)
    replace_download_summary(wh)
    assert sum(stored(wh).values()) == 3 and summary(wh) == recounted(wh)


def test_a_package_tracked_later_gets_its_history_and_hides_no_others(spark, wh, log):
    load_export(spark, wh, log, rows(spark, [0, 5]).union(rows(spark, [1, 1, 5], OTHER)), "0")
    replace_download_summary(wh)
    # Newer rows of both packages have landed, but were not loaded yet.
    log.add(rows(spark, [6]).union(rows(spark, [7], OTHER)), "1")
    want = {(KNOWN, 0): 1, (KNOWN, 5): 1, (KNOWN, 6): 1, (OTHER, 1): 2, (OTHER, 5): 1, (OTHER, 7): 1}
    for _ in range(2):
        assert track_package(spark, wh, log.path, OTHER).packages == (*DEFAULT_TRACKING.packages, OTHER)
        assert stored(wh) == want
    replace_download_summary(wh)
    assert summary(wh) == recounted(wh)
    # Another package later; refreshes go on loading both.
    tracked = track_package(spark, wh, log.path, "third", replace(DEFAULT_TRACKING, packages=(KNOWN,)))
    assert tracked.packages == (KNOWN, OTHER, "third")


def test_only_what_is_lacking_is_added(spark, wh):
    given = downloads.tracked_downloads(rows(spark, [0, 0, 1]))
    wh.replace("pypi_downloads", given.limit(1).withColumn("period", F.lit(dt.date(2021, 3, 1))), "period")
    for expected in (2, 0):
        assert add_missing(wh, given, stored_rows(wh, "pypi_downloads")).count() == expected
    assert stored(wh) == {(KNOWN, 0): 2, (KNOWN, 1): 1}

"""The high-water incremental load and the full refresh (made-up rows of
one tracked package on one day after the floor)."""

import datetime as dt

from adoptlens import schemas
from adoptlens.config import Tracking
from adoptlens.plans.downloads import tracked_downloads
from adoptlens.sinks.incremental import append_new, full_refresh, stored_rows
from adoptlens.sinks.warehouse import Warehouse
from adoptlens.storage import fresh_dir, unique_name

TRACK = Tracking(packages=("pkg",), floor_epoch=1704240000)


def log(spark, times):
    rows = [(dt.datetime(2024, 1, 5, *t), "US", "/f", ("pkg", "1.0", "sdist")) for t in times]
    return tracked_downloads(spark.createDataFrame(rows, schemas.DOWNLOAD_LOG), TRACK)


def test_sequence_of_runs(spark):
    wh = Warehouse(spark, fresh_dir(spark, "inc"), unique_name("inc"))
    arrived = [(10, 0), (11, 0)]
    append_new(wh, "t", log(spark, arrived))
    assert stored_rows(wh, "t").count() == 2
    append_new(wh, "t", log(spark, arrived))                 # nothing new
    assert stored_rows(wh, "t").count() == 2
    arrived += [(10, 30), (11, 0), (12, 0)]                  # late, tie, newer
    append_new(wh, "t", log(spark, arrived))
    assert stored_rows(wh, "t").count() == 3
    full_refresh(wh, "t", log(spark, arrived))
    assert stored_rows(wh, "t").count() == 5
    assert stored_rows(wh, "t").columns == list(schemas.TRACKED_DOWNLOADS.fieldNames())


def test_empty_existing_target_is_a_first_load(spark):
    wh = Warehouse(spark, fresh_dir(spark, "inc"), unique_name("inc"))
    append_new(wh, "t", log(spark, []))
    append_new(wh, "t", log(spark, [(10, 0), (9, 0)]))
    assert stored_rows(wh, "t").count() == 2


def test_replay_over_arrivals_accounts_for_every_row(spark, sf001):
    from adoptlens.plans import jobs
    report = jobs.incremental_runs_over_arrivals(spark, sf001).orderBy("run").collect()
    tracked = jobs.pypi_downloads(spark, sf001).count()
    assert [r["run"] for r in report] == [1, 2, 3, 4]
    last = report[-1]
    assert last["tracked_rows"] == tracked
    assert last["stored_rows"] + last["skipped_rows"] == tracked
    assert report[0]["mark_before"] is None and report[0]["skipped_rows"] == 0
    for prev, cur in zip(report, report[1:]):
        assert cur["mark_before"] == prev["high_water"]
        assert cur["stored_rows"] == prev["stored_rows"] + cur["appended_rows"]

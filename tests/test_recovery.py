"""Stored results stay whole when runs are cut off, split, repeated or late."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F, types as T

from adoptlens import schemas
from adoptlens.functions.payload import json_integer_field
from adoptlens.plans import downloads
from adoptlens.plans.refresh import build_summaries, extend_downloads, replace_download_summary
from adoptlens.sinks.incremental import append_new, latest_instant, stored_rows
from adoptlens.sinks.log import DayLog
from adoptlens.sinks.warehouse import Warehouse
from adoptlens.storage import fresh_dir, is_directory, path_exists, unique_name
from adoptlens.streaming import PayloadIngest, UpsertSink

UTC = dt.timezone.utc


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, fresh_dir(spark, "recovery"), unique_name("recovery"))


def log_rows(spark, days):
    rows = [(dt.datetime(2021, 3, 1, 12, tzinfo=UTC) + dt.timedelta(days=d), "US", "u",
             {"project": "vellumtrace-python", "version": "1", "type": "sdist"}) for d in days]
    return spark.createDataFrame(rows, schemas.DOWNLOAD_LOG)


def test_summary_counts_every_day_that_an_interrupted_run_added(spark, wh):
    path = fresh_dir(spark, "log")
    log_rows(spark, range(3)).write.parquet(path)
    extend_downloads(spark, wh, path)
    replace_download_summary(wh)
    for days in (range(3, 40), range(40, 42)):  # two extensions, no summary after the first
        log_rows(spark, days).write.mode("append").parquet(path)
        extend_downloads(spark, wh, path)
    replace_download_summary(wh)
    summary = wh.read("pypi_daily_summary")
    assert summary.agg(F.sum("num_downloads")).first()[0] == stored_rows(wh, "pypi_downloads").count() == 42
    replace_download_summary(wh)
    assert wh.read("pypi_daily_summary").agg(F.sum("num_downloads")).first()[0] == 42


def test_marks_in_the_hour_that_clocks_repeat(spark, wh, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        epochs = [1636266600, 1636270200]  # 2021-11-07 06:30 and 07:30 UTC, an hour apart
        rows = spark.range(1).select(F.explode(F.array(*map(F.lit, epochs))).alias("s")).select(
            F.timestamp_seconds("s").alias("timestamp"))
        for upto in (1, 1, 2, 2):
            append_new(wh, "t", rows.filter(F.unix_seconds("timestamp") <= epochs[upto - 1]))
            assert wh.read("t").count() == upto
            assert latest_instant(wh.read("t"), "timestamp") == epochs[upto - 1] * 1_000_000
        report = downloads.high_water_report(rows.filter(F.unix_seconds("timestamp") <= epochs[0]))
        assert tuple(report.select(F.unix_seconds("high_water"), "rows", "at_mark").first()) == (epochs[0], 1, 1)
    finally:
        monkeypatch.undo()
        time.tzset()


def test_late_responses_reopen_a_run(spark, wh):
    """The bodies are made up for the test."""
    base = fresh_dir(spark, "late").removeprefix("file:")
    spark.createDataFrame([], schemas.PULL_SNAPSHOTS).write.parquet(f"{base}/given")
    wh.grow("pull_snapshots", f"{base}/given")
    at = dt.datetime(2021, 10, 1)
    ingest = PayloadIngest(spark, wh, "pull_snapshots", f"{base}/state")

    def land(name, rows):
        spark.createDataFrame([(i, run, at, image, body) for i, run, image, body in rows],
                              schemas.PULL_PAYLOADS).coalesce(1).write.mode("append").parquet(f"{base}/{name}")
        os.makedirs(f"{base}/landing", exist_ok=True)
        for file in os.listdir(f"{base}/{name}"):
            if file.endswith(".parquet"):
                os.rename(f"{base}/{name}/{file}", f"{base}/landing/{name}.parquet")
        ingest.run(f"{base}/landing", f"{base}/checkpoint")
        return sorted(r.image for r in wh.read("pull_snapshots").collect())

    good, bad = '{"pull_count": 5}', "<html>busy</html>"
    assert land("one", [(1, 1, "a", good), (2, 2, "b", good)]) == ["a", "b"]
    assert land("two", [(3, 1, "c", good), (4, 2, "d", bad)]) == ["a", "c"]
    ingest.settle()
    assert sorted(r.image for r in ingest.accepted_readings().collect()) == ["a", "c"]
    assert [r.run_id for r in ingest.rejected_runs().collect()] == [2]


def test_replayed_and_cut_off_batches_of_the_upsert_sink(spark):
    schema = T.StructType().add("day", "date").add("name", "string").add("n", "long")
    sink = UpsertSink(spark, fresh_dir(spark, "upsert"), ["day", "name"], schema)
    day, state = dt.date(2021, 1, 1), {}
    for batch in range(7):
        rows = [(day, "steady" if batch == 0 else None, 1), (day, f"k{batch % 2}", batch)]
        state |= {(d, k): n for d, k, n in rows}
        for _ in range(2):
            sink(spark.createDataFrame(rows, schema), batch)
        assert {(r.day, r.name): r.n for r in sink.read().collect()} == state
    spark.createDataFrame([(day, "half", 1)], schema).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{sink.path}/batch=7")
    assert {(r.day, r.name): r.n for r in sink.read().collect()} == state


def test_an_unreachable_store_raises(spark):
    for check in (path_exists, is_directory):
        with pytest.raises(Exception):
            check(spark, "nosuchstore://host/folder")


@pytest.mark.parametrize("body, value", [
    ('{"pull_count":5}', 5), (' {"pull_count": 5, "a": {"b": "]}"}}\n', 5), ('{"pull_count":5}}', None),
    ('{"pull_count":5}{"a":1}', None), ('{"pull_count":5} junk }', None), ('{"pull_count":5},{"a":1}', None),
    ('{"pull_count":5}]}', None), ('{"pull_count":5} {}', None), ('{"pull_count":"5"}', None)])
def test_only_whole_objects_hold_a_counter(spark, body, value):
    assert spark.createDataFrame([(body,)], "b string").select(json_integer_field("b", "pull_count")).first()[0] == value


def test_the_log_grows_by_whole_exports(spark):
    log = DayLog(spark, fresh_dir(spark, "day_log"), schemas.DOWNLOAD_LOG)
    assert log.read().count() == 0
    assert log.add(log_rows(spark, [0, 0, 1]), "1")
    before = {f: os.path.getmtime(f) for f in _files(log.path)}
    # A second export was cut off: its files are there, its mark is not.
    log_rows(spark, [5]).withColumn("day", F.lit("2021-03-06")).write.partitionBy("day").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{log.path}/export=2")
    assert log.read().count() == 3
    assert log.add(log_rows(spark, [1, 5]), "2") and not log.add(log_rows(spark, [1, 5]), "2")
    assert {f: os.path.getmtime(f) for f in _files(log.path) if "export=1" in f} == before
    assert log.read().count() == 5
    assert log.read().filter("day = '2021-03-02'").count() == 2


def _files(path):
    return [f"{folder}/{name}" for folder, _, names in os.walk(path.removeprefix("file:")) for name in names
            if name.endswith(".parquet")]


def test_replaced_tables_keep_one_copy_and_survive_a_failure(spark, wh):
    for n in (3, 4, 5):
        wh.replace("t", spark.range(n))
        assert wh.read("t").count() == wh.stored("t").count() == n
    with pytest.raises(Exception):
        wh.replace("t", spark.range(9).select(F.raise_error(F.lit("stop")).cast("long").alias("id")))
    assert wh.read("t").count() == 5


def test_sessions_leave_one_copy(spark, wh):
    path = fresh_dir(spark, "given")
    spark.range(4).write.parquet(path)
    wh.register("t", path)
    for n in (10, 11, 12):
        session = Warehouse(spark.newSession(), wh.location, wh.database)
        session.replace("t", session.spark.range(n).withColumn("period", F.lit(1)), "period")
        session.append("t", session.read("t").limit(2))
        assert session.read("t").count() == session.stored("t").count() == n + 2
    assert spark.read.parquet(path).count() == 4
    wh.register("t", path)
    assert wh.read("t").count() == 4


def test_stored_times_have_statistics(spark, wh):
    import pyarrow.parquet as pq
    wh.replace("t", log_rows(spark, range(3)))
    meta = pq.ParquetFile(_files(wh.location)[0]).metadata.row_group(0).column(0)
    assert meta.statistics is not None and meta.statistics.has_min_max


def test_rows_added_outside_the_warehouse_show_in_views(spark, wh):
    path = fresh_dir(spark, "given")
    spark.range(2).write.parquet(path)
    wh.register("source", path)
    wh.publish_view("seen", "SELECT count(*) AS n FROM {db}.source")
    assert wh.read("seen").first().n == 2
    spark.range(3).write.mode("append").parquet(path)
    assert wh.read("seen").first().n == 5


def test_summary_view_keeps_other_signals_out_of_rows_without_a_day(spark, wh):
    day = dt.date(2021, 1, 1)
    wh.replace("pypi_downloads", downloads.tracked_downloads(log_rows(spark, [])).withColumn("period", F.lit(day)), "period")
    wh.replace("pull_snapshots", spark.createDataFrame([(None, "i", 5)], schemas.PULL_SNAPSHOTS))
    wh.replace("star_snapshots", spark.createDataFrame([], schemas.STAR_SNAPSHOTS))
    wh.replace("star_history", spark.createDataFrame([(None, "p", 7), (day, "p", None)], schemas.STAR_HISTORY))
    wh.replace("chat_messages", spark.createDataFrame([], schemas.CHAT_MESSAGES))
    wh.replace("chat_history", spark.createDataFrame([(day, "d", 2), (None, "d", 3)], schemas.CHAT_HISTORY))
    build_summaries(wh)
    assert sorted(map(tuple, wh.read("daily_summary").collect()), key=str) == [
        (None, None, None, 7, None), (day, None, None, None, 2)]

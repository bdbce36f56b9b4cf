"""Stored tables and views: views follow appends and rebuilds, replaced
tables swap atomically, and the whole refresh is stable on a rerun."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adoptlens import schemas
from adoptlens.plans.refresh import DOCKERHUB_DAILY_VIEW, Inputs, refresh
from adoptlens.sinks.warehouse import Warehouse
from adoptlens.sources.seeds import SeedError
from adoptlens.sources.tables import read_table, table_path
from adoptlens.storage import fresh_dir, unique_name


def reading(spark, when, image, count):
    return spark.createDataFrame([(dt.datetime.fromisoformat(when), image, count)],
                                 schemas.PULL_SNAPSHOTS)


def test_view_follows_appends_and_rebuilds(spark):
    wh = Warehouse(spark, fresh_dir(spark, "views"), unique_name("views"))
    wh.create("pull_snapshots", reading(spark, "2024-01-03 08:00:00", "a", 10))
    wh.publish_view("dockerhub_daily_summary", DOCKERHUB_DAILY_VIEW)
    view = lambda: sorted(tuple(r) for r in wh.read("dockerhub_daily_summary").collect())
    assert view() == [(dt.date(2024, 1, 3), "a", 10)]
    wh.append("pull_snapshots", reading(spark, "2024-01-03 20:00:00", "a", 12))
    wh.append("pull_snapshots", reading(spark, "2024-01-04 08:00:00", "a", 13))
    assert view() == [(dt.date(2024, 1, 3), "a", 12), (dt.date(2024, 1, 4), "a", 13)]
    wh.replace("pull_snapshots", reading(spark, "2024-01-05 08:00:00", "b", 1))
    assert view() == [(dt.date(2024, 1, 5), "b", 1)]


def test_failed_replace_keeps_previous_version(spark):
    wh = Warehouse(spark, fresh_dir(spark, "atomic"), unique_name("atomic"))
    wh.replace("t", spark.range(3))
    bad = spark.range(3).select((F.col("id") / F.when(F.col("id") > 5, 1)).alias("id")) \
        .select(F.assert_true(F.col("id").isNotNull()).alias("id"))
    with pytest.raises(Exception):
        wh.replace("t", bad)
    assert sorted(r[0] for r in wh.read("t").collect()) == [0, 1, 2]


def seed_csv(spark, df, folder):
    df.coalesce(1).write.option("header", True).csv(folder)
    return folder


@pytest.fixture()
def deployment(spark, tiny):
    wh = Warehouse(spark, fresh_dir(spark, "deploy"), unique_name("deploy"))
    for t in ("pull_snapshots", "star_snapshots", "chat_messages"):
        wh.create(t, read_table(spark, tiny, t))
    inputs = Inputs(
        download_log=table_path(tiny, "download_log"),
        star_history_csv=seed_csv(spark, read_table(spark, tiny, "star_history"),
                                  fresh_dir(spark, "star_csv")),
        chat_history_csv=seed_csv(spark, read_table(spark, tiny, "chat_history"),
                                  fresh_dir(spark, "chat_csv")),
        pull_payloads=read_table(spark, tiny, "pull_payloads"),
        star_payloads=read_table(spark, tiny, "star_payloads"))
    return wh, inputs


def test_refresh_rerun_returns_the_same_rows(spark, deployment):
    wh, inputs = deployment
    first = sorted(tuple(r) for r in refresh(spark, wh, inputs).collect())
    readings = wh.read("pull_snapshots").count()
    second = sorted(tuple(r) for r in refresh(spark, wh, inputs).collect())
    assert first == second and len(first) > 0
    assert wh.read("pull_snapshots").count() > readings   # readings appended again


def test_refresh_stops_at_first_failing_step(spark, deployment, tmp_path):
    wh, inputs = deployment
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "seed.csv").write_text("day,project,stars\nnot-a-date,x,1")
    before = wh.read("pull_snapshots").count()
    inputs.star_history_csv = str(bad)
    with pytest.raises(SeedError):
        refresh(spark, wh, inputs)
    assert wh.read("pull_snapshots").count() > before    # step 1 happened and stays
    assert not wh.exists("pypi_downloads")               # step 3 never ran
    assert not wh.exists("daily_summary")


def test_view_sql_equals_dataframe_models(spark, odd):
    """The two published views compute what the DataFrame models compute."""
    from adoptlens.plans import chat, counters, downloads, summary
    from adoptlens.plans.jobs import bootstrap_warehouse, _extract
    from adoptlens.plans.refresh import build_summaries, extend_downloads
    wh = bootstrap_warehouse(spark, odd, "viewcheck")
    extend_downloads(spark, wh, table_path(odd, "download_log"))
    build_summaries(wh)
    bag = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    pulls = counters.daily_pulls(read_table(spark, odd, "pull_snapshots"))
    assert bag(wh.read("dockerhub_daily_summary")) == bag(pulls)
    model = summary.daily_summary(
        downloads.daily_by_version(_extract(spark, odd)), pulls,
        counters.daily_stars(read_table(spark, odd, "star_snapshots"),
                             read_table(spark, odd, "star_history")),
        chat.daily_with_history(read_table(spark, odd, "chat_messages"),
                                read_table(spark, odd, "chat_history")))
    assert bag(wh.read("daily_summary")) == bag(model)


def test_summary_after_new_log_rows_equals_a_full_recount(spark, tiny):
    """First refresh over the log's early rows, second over the whole log:
    the incrementally kept download summary equals a recount of the stored
    extract."""
    from adoptlens.plans import downloads
    from adoptlens.sinks.incremental import stored_rows
    log = read_table(spark, tiny, "download_log")
    cut = log.agg(F.expr("percentile_approx(unix_seconds(timestamp), 0.6)")).first()[0]
    early = fresh_dir(spark, "early_log")
    log.filter(F.unix_seconds("timestamp") <= cut).write.parquet(early)
    wh = Warehouse(spark, fresh_dir(spark, "inc_summary"), unique_name("inc_summary"))
    for t in ("pull_snapshots", "star_snapshots", "chat_messages", "star_history", "chat_history"):
        wh.create(t, read_table(spark, tiny, t))
    refresh(spark, wh, Inputs(download_log=early))
    refresh(spark, wh, Inputs(download_log=table_path(tiny, "download_log")))
    bag = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    recount = downloads.daily_by_version(stored_rows(wh, "pypi_downloads"))
    assert bag(wh.read("pypi_daily_summary")) == bag(recount)
    assert wh.read("pypi_daily_summary").count() > 0


def test_full_refresh_recovers_late_rows_and_recounts(spark, tiny):
    """Late rows land after the mark has passed them: the incremental
    refresh skips them, the full refresh brings them back into the stored
    extract and into every summary day."""
    from adoptlens.plans import downloads
    from adoptlens.sinks.incremental import stored_rows
    log = read_table(spark, tiny, "download_log")
    cut = log.agg(F.expr("percentile_approx(unix_seconds(timestamp), 0.5)")).first()[0]
    first = fresh_dir(spark, "log_first")
    log.filter(F.unix_seconds("timestamp") > cut).write.parquet(first)   # newer half first
    wh = Warehouse(spark, fresh_dir(spark, "full"), unique_name("full"))
    for t in ("pull_snapshots", "star_snapshots", "chat_messages", "star_history", "chat_history"):
        wh.create(t, read_table(spark, tiny, t))
    refresh(spark, wh, Inputs(download_log=first))
    whole = Inputs(download_log=table_path(tiny, "download_log"))
    refresh(spark, wh, whole)                                 # older half is behind the mark
    partial = stored_rows(wh, "pypi_downloads").count()
    refresh(spark, wh, whole, full=True)
    expected = downloads.tracked_downloads(log)
    bag = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    assert stored_rows(wh, "pypi_downloads").count() == expected.count() > partial
    assert bag(wh.read("pypi_daily_summary")) == bag(downloads.daily_by_version(expected))

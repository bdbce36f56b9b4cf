"""The command line lists every job and runs one into a Parquet folder."""

from adoptlens.__main__ import job_names, main
from adoptlens.plans import jobs
from adoptlens.storage import fresh_dir


def test_lists_jobs(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert "daily_summary" in listed and "stream_downloads" in listed
    assert "new_warehouse" not in listed
    assert "bootstrap_warehouse" not in listed


def test_runs_a_job_to_parquet(spark, tiny):
    out = fresh_dir(spark, "cli")
    assert main(["run", "downloads_daily_by_project", tiny, "--output", out]) == 0
    assert spark.read.parquet(out).count() == jobs.downloads_daily_by_project(spark, tiny).count()


def test_refresh_command_builds_the_warehouse(spark, tiny, capsys):
    from adoptlens.sinks.warehouse import Warehouse
    from adoptlens.sources.tables import table_path
    from adoptlens.storage import unique_name
    location, database = fresh_dir(spark, "cli_wh"), unique_name("cli")
    assert main(["refresh", "--warehouse", location, "--database", database,
                 "--log", table_path(tiny, "download_log"),
                 "--pull-payloads", table_path(tiny, "pull_payloads"),
                 "--tables", tiny]) == 0
    wh = Warehouse(spark, location, database)
    assert wh.read("daily_summary").count() > 0
    assert wh.exists("pypi_daily_summary") and wh.exists("dockerhub_daily_summary")


def test_refresh_after_old_messages_were_retired_gives_the_same_summary(spark, tiny, capsys):
    from adoptlens.sinks.warehouse import Warehouse
    from adoptlens.sources.tables import table_path
    from adoptlens.storage import unique_name
    where = ["--warehouse", fresh_dir(spark, "cli_wh"), "--database", unique_name("cli")]
    refresh = ["refresh", *where, "--log", table_path(tiny, "download_log"), "--tables", tiny]
    assert main(refresh) == 0
    wh = Warehouse(spark, where[1], where[3])
    summary, messages = wh.read("daily_summary").collect(), wh.read("chat_messages").count()
    assert main(["retire-chat", *where, "--before", "2021-01-01"]) == 0
    assert 0 < wh.read("chat_messages").count() < messages
    assert main(refresh) == 0
    assert sorted(map(str, wh.read("daily_summary").collect())) == sorted(map(str, summary))
    assert wh.read("slack_daily_summary_by_user").filter("day < DATE '2021-01-01'").isEmpty()

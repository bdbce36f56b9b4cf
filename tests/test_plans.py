"""Physical plans: filters reach the scan, unused columns are not read,
day folders before a bound are skipped, and no Python runs per row."""

import contextlib
import io

import pytest

from adoptlens.__main__ import job_names
from adoptlens.plans import jobs


def plan(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def test_tracked_extract_pushes_its_filters_into_the_scan(spark, tiny):
    pushed = plan(jobs.pypi_downloads(spark, tiny)).split("PushedFilters:")[1].splitlines()[0]
    assert "In(file.project, [vellumtrace-airflow,vellumtrace-python])" in pushed
    assert "GreaterThan(timestamp,2019-02-07 00:00:00.0)" in pushed


def test_daily_counts_read_only_needed_nested_fields(spark, tiny):
    text = plan(jobs.downloads_daily_by_project(spark, tiny))
    assert "ReadSchema: struct<timestamp:timestamp,file:struct<project:string>>" in text


def test_duplicates_shuffle_row_hashes_before_full_rows(spark, tiny):
    text = plan(jobs.duplicate_download_rows(spark, tiny), mode="simple")
    # The first shuffle carries only the row hash and a partial count.
    assert "Exchange hashpartitioning(_h#" in text
    assert "partial_count" in text
    assert "LeftSemi" in text


def test_top_authors_keep_a_partial_top_k_before_the_shuffle(spark, tiny):
    lines = plan(jobs.chat_top_authors(spark, tiny), mode="simple").splitlines()

    def first(pred):
        return next(i for i, line in enumerate(lines) if pred(line))

    final = first(lambda l: "WindowGroupLimit [domain" in l and l.rstrip().endswith("Final"))
    by_domain = first(lambda l: "Exchange hashpartitioning(domain#" in l and "username" not in l)
    partial = first(lambda l: "WindowGroupLimit [domain" in l and l.rstrip().endswith("Partial"))
    by_author = first(lambda l: "Exchange hashpartitioning(domain#" in l and "username" in l)
    # Plans print top-down: the partial limit runs below (before) the shuffle
    # by workspace, right after the per-author counts.
    assert final < by_domain < partial < by_author


# Every batch job (stream jobs run queries of their own; the replays of arrivals
# return what a long row of runs stored or reported).
NAMES = [n for n in job_names()
         if not n.startswith("stream_") and n not in ("incremental_runs_over_arrivals", "load_from_growing_log")]


@pytest.mark.parametrize("name", NAMES)
def test_no_python_evaluation_in_plan(spark, tiny, name):
    text = plan(getattr(jobs, name)(spark, tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                 "MapInPandas", "PythonUDF"):
        assert node not in text


def test_incremental_bound_prunes_day_folders_before_the_mark(spark, tiny):
    from adoptlens.sources.tables import read_log, table_path
    from adoptlens.storage import fresh_dir
    store = fresh_dir(spark, "log_by_day")
    jobs.partition_log(spark, table_path(tiny, "download_log"), store)
    mark = 1640858400_000000  # 2021-12-30 10:00 UTC
    text = plan(read_log(spark, store, after_epoch=1549497600, after_micros=mark))
    assert ">= 2021-12-30)]" in text.split("PartitionFilters:")[1].splitlines()[0]
    assert "GreaterThan(timestamp,2021-12-30 10:00:00.0)" in text

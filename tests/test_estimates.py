"""Approximate and sampled queries against exact answers computed here."""

import math

import pytest
from pyspark.sql import functions as F

from adoptlens.functions.time import utc_day, utc_month
from adoptlens.plans import chat, jobs


@pytest.fixture(scope="module")
def extract(spark, sf001):
    return jobs.pypi_downloads(spark, sf001).cache()


def within(est, exact, rel=0.05):
    return abs(est - exact) <= rel * exact if exact else est == 0


def test_distinct_countries_and_files(spark, sf001, extract):
    exact = {(r[0], r[1]): (r[2], r[3]) for r in extract.groupBy(
        utc_day("timestamp").alias("day"), "project").agg(
        F.countDistinct("country_code"), F.countDistinct("url")).collect()}
    countries = jobs.approx_distinct_countries_daily(spark, sf001).collect()
    files = jobs.approx_distinct_files_daily(spark, sf001).collect()
    assert len(countries) == len(files) == len(exact)
    for r in countries:
        assert within(r["countries_estimate"], exact[(r["day"], r["project"])][0])
    for r in files:
        assert within(r["files_estimate"], exact[(r["day"], r["project"])][1])


def test_monthly_authors(spark, sf001):
    kept = chat.community_messages(jobs.read_table(spark, sf001, "chat_messages"))
    exact = {(r[0], r[1]): r[2] for r in kept.groupBy(
        utc_month("message_time").alias("m"), "domain").agg(F.countDistinct("username")).collect()}
    got = jobs.approx_monthly_active_authors(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        assert within(r["authors_estimate"], exact[(r["month"], r["domain"])])


def test_daily_quantiles(spark, sf001):
    daily = jobs.downloads_daily_by_project(spark, sf001).collect()
    got = {r["project"]: r for r in jobs.approx_daily_download_quantiles(spark, sf001).collect()}
    by_project = {}
    for r in daily:
        by_project.setdefault(r["project"], []).append(r["downloads"])
    assert set(got) == set(by_project)
    for project, counts in by_project.items():
        row = got[project]
        n = len(counts)
        assert row["n_days"] == n
        for q, v in ((0.5, row["median"]), (0.9, row["p90"])):
            assert v in counts
            assert sum(c <= v for c in counts) >= (q - 0.01) * n
            assert sum(c >= v for c in counts) >= (1 - q - 0.01) * n


def test_sampled_monthly(spark, sf001, extract):
    exact = {(r[0], r[1]): r[2] for r in extract.groupBy(
        utc_month("timestamp"), "project").count().collect()}
    got = jobs.sampled_monthly_downloads(spark, sf001, seed=7).collect()
    seen = set()
    for r in got:
        n = exact[(r["month"], r["project"])]
        assert r["estimate"] == pytest.approx(r["sampled"] / 0.05)
        assert abs(r["estimate"] - n) <= 5 * math.sqrt(n / 0.05)
        seen.add((r["month"], r["project"]))
    assert all(k in seen for k, n in exact.items() if n >= 2000)

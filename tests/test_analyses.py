"""Forecast, anomaly flags and top-k, each against a brute-force version on
small made-up series."""

import datetime as dt
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adoptlens.operators.ranking import top_k_per_group
from adoptlens.plans.forecast import forecast_daily
from adoptlens.plans.summary import anomaly_days

START = dt.date(2024, 1, 1)


def test_forecast_reproduces_an_exact_trend_with_weekday_pattern(spark):
    effect = [5.0, -3.0, 1.0, 0.0, 2.0, -4.0, -1.0]
    rows = []
    for i in range(120):
        d = START + dt.timedelta(days=i)
        x = (d - dt.date(1970, 1, 1)).days
        rows.append(("p", d, 1000.0 + 2.5 * (x - 19700) + effect[d.weekday()]))
    daily = spark.createDataFrame(rows, "project string, day date, downloads double")
    out = forecast_daily(daily, weeks=8, horizon=14).collect()
    assert len(out) == 14
    for r in out:
        x = (r["day"] - dt.date(1970, 1, 1)).days
        want = 1000.0 + 2.5 * (x - 19700) + effect[r["day"].weekday()]
        assert r["forecast_downloads"] == pytest.approx(want, rel=1e-9, abs=1e-6)
        assert r["horizon"] == (r["day"] - rows[-1][1]).days


def test_forecast_counts_missing_days_as_zero(spark):
    rows = [("p", START + dt.timedelta(days=i), 70.0) for i in range(56) if i % 7 == 0]
    daily = spark.createDataFrame(rows, "project string, day date, downloads double")
    out = forecast_daily(daily, weeks=8, horizon=7).collect()
    # The last day is the only weekday with downloads: 70 on it, 0 elsewhere.
    assert sorted(round(r["forecast_downloads"], 6) for r in out) == [0.0] * 6 + [70.0]


def quantile(values, p):
    """The smallest value with at least a ``p`` share of values at or below it."""
    ordered = sorted(values)
    return ordered[max(0, math.ceil(p * len(ordered)) - 1)]


def brute_anomalies(pdf, window=28, min_history=14, threshold=3.5):
    out = []
    for signal, g in pdf.groupby("signal"):
        g = g.sort_values("day")
        for _, r in g.iterrows():
            prior = list(g[(g.day < r.day) & (g.day >= r.day - pd.Timedelta(days=window))]["value"])
            if len(prior) < min_history:
                continue
            med = quantile(prior, 0.5)
            spread = (quantile(prior, 0.75) - quantile(prior, 0.25)) / 1.349
            if (spread > 0 and abs((r.value - med) / spread) > threshold) or \
                    (spread == 0 and r.value != med):
                out.append((signal, r.day.date()))
    return sorted(out)


def test_anomaly_days_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for signal in ("downloads", "messages"):
        for i in range(90):
            if i % 11 == 5:
                continue  # a day without a value
            v = 100 + rng.randint(-5, 5)
            if i in (40, 71):
                v = 400 if signal == "downloads" else 2
            rows.append((signal, START + dt.timedelta(days=i), v))
    series = spark.createDataFrame(rows, "signal string, day date, value bigint")
    got = sorted((r["signal"], r["day"]) for r in anomaly_days(series).collect())
    pdf = pd.DataFrame(rows, columns=["signal", "day", "value"])
    pdf["day"] = pd.to_datetime(pdf["day"])
    assert got == brute_anomalies(pdf)
    assert ("downloads", START + dt.timedelta(days=40)) in got


def test_top_k_equals_a_full_ranking(spark):
    rng = random.Random(5)
    rows = [(f"d{rng.randint(0, 2)}", f"user{rng.randint(0, 300)}", rng.randint(1, 20))
            for _ in range(2000)]
    df = spark.createDataFrame(rows, "domain string, username string, messages bigint")
    counts = df.groupBy("domain", "username").agg(F.sum("messages").alias("messages"))
    got = sorted((r["domain"], r["rank"], r["username"], r["messages"]) for r in top_k_per_group(
        counts, ["domain"], [F.col("messages").desc(), F.col("username")], 10).collect())
    pdf = counts.toPandas().sort_values(["domain", "messages", "username"],
                                        ascending=[True, False, True])
    want = []
    for domain, g in pdf.groupby("domain"):
        for rank, (_, r) in enumerate(g.head(10).iterrows(), start=1):
            want.append((domain, rank, r.username, r.messages))
    assert got == sorted(want)


def test_zero_filled_adds_quiet_days_inside_each_span(spark):
    from adoptlens.operators.series import zero_filled
    rows = [("a", START, 3), ("a", START + dt.timedelta(days=3), 1), ("b", START, 2),
            (None, START + dt.timedelta(days=1), 5), (None, START + dt.timedelta(days=2), 6)]
    daily = spark.createDataFrame(rows, "entity string, day date, value bigint")
    got = sorted((tuple(r) for r in zero_filled(daily, ["entity"], "day", "value").collect()),
                 key=repr)
    d = lambda k: START + dt.timedelta(days=k)
    assert got == sorted([("a", d(0), 3), ("a", d(1), 0), ("a", d(2), 0), ("a", d(3), 1),
                          ("b", d(0), 2), (None, d(1), 5), (None, d(2), 6)], key=repr)


def test_forecast_beats_recent_mean_on_held_out_weeks(spark, sf01):
    """Forecast the last four weeks of the 0.1 scale log from the weeks
    before them and compare with what happened."""
    from adoptlens.operators.series import zero_filled
    from adoptlens.plans import downloads, jobs
    daily = zero_filled(downloads.daily_by_project(jobs.pypi_downloads(spark, sf01)),
                        ["project"], "day", "downloads")
    last = daily.agg(F.max("day")).first()[0]
    cut = last - dt.timedelta(days=28)
    train = daily.filter(F.col("day") <= F.lit(cut))
    held = daily.filter(F.col("day") > F.lit(cut))
    fc = forecast_daily(train, weeks=8, horizon=28).join(held, ["project", "day"])
    naive = (train.filter(F.col("day") > F.lit(cut - dt.timedelta(days=56)))
                  .groupBy("project").agg(F.avg("downloads").alias("naive")))
    err = fc.join(naive, "project").agg(
        F.avg(F.abs(F.col("forecast_downloads") - F.col("downloads"))).alias("model"),
        F.avg(F.abs(F.col("naive") - F.col("downloads"))).alias("naive"),
        F.count(F.lit(1)).alias("n")).first()
    assert err["n"] == 56
    assert err["model"] < err["naive"]


def test_forecast_of_young_and_stopped_packages(spark):
    import datetime as dt
    start = dt.date(2021, 1, 1)
    rows = [(start + dt.timedelta(days=d), "old", 50) for d in range(100)]
    rows += [(start + dt.timedelta(days=d), "young", 100) for d in range(86, 100)]
    rows += [(start + dt.timedelta(days=d), "stopped", 80) for d in range(30)]
    out = forecast_daily(spark.createDataFrame(rows, "day date, project string, downloads long"), horizon=14).collect()
    assert {r.day for r in out} == {start + dt.timedelta(days=d) for d in range(100, 114)}
    level = {"old": 50, "young": 100, "stopped": 0}
    assert all(abs(r.forecast_downloads - level[r.project]) < 1e-6 for r in out)


def test_an_outage_that_goes_on_has_zero_days(spark):
    import datetime as dt
    from adoptlens.operators.series import last_complete_day, zero_filled
    day = dt.date(1970, 1, 5)
    daily = spark.createDataFrame([(day, "a", 3), (dt.date(1970, 1, 9), "b", 1)], "day date, entity string, value long")
    got = zero_filled(daily, ["entity"], "day", "value", until=7)
    assert sorted((r.entity, r.day.day, r.value) for r in got.collect()) == [
        ("a", 5, 3), ("a", 6, 0), ("a", 7, 0), ("a", 8, 0)]
    for hour, last in ((22, 0), (23, 1)):
        times = spark.createDataFrame([(86400 + hour * 3600,)], "s long").selectExpr("timestamp_seconds(s) t")
        assert last_complete_day(times, "t") == last


def test_weekday_profile_matches_a_plain_count(spark, odd):
    import datetime as dt
    from collections import Counter, defaultdict
    from adoptlens.plans import jobs
    from adoptlens.sources.tables import read_table
    days = defaultdict(Counter)
    for r in read_table(spark, odd, "chat_messages").selectExpr(
            "domain", "username", "date_from_unix_date(cast(floor(unix_seconds(message_time) / 86400) as int)) day").collect():
        if r.day and r.username is not None and r.username not in ("github", "github2"):
            days[r.domain][r.day] += 1
    want = set()
    for domain, counts in days.items():
        monday = min(counts) + dt.timedelta(days=-min(counts).weekday() % 7)
        weeks = (max(counts) + dt.timedelta(days=1) - monday).days // 7
        for weekday in range(7 * (weeks > 0)):
            n = sum(counts[monday + dt.timedelta(days=7 * w + weekday)] for w in range(weeks))
            want.add((domain, weekday + 1, weeks, n, n / weeks))
    assert {tuple(r) for r in jobs.workspace_weekday_profile(spark, odd).collect()} == want

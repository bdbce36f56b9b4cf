"""The effect of releases on daily signals, against a computation for each release."""

import datetime as dt
from statistics import mean

import numpy as np
import pytest

from adoptlens.plans import jobs
from adoptlens.plans.impact import AFTER, BEFORE, release_impact

DAY = dt.date(2021, 3, 1)


def days(offset):
    return DAY + dt.timedelta(days=offset)


def plain(series, released):
    """Actual and expected sums and the standard error, weekday by weekday."""
    before = [(d, series[d]) for d in map(lambda o: released + dt.timedelta(days=o), range(-BEFORE, 0)) if d in series]
    after = [d for d in (released + dt.timedelta(days=o) for o in range(AFTER)) if d in series]
    usual = {w: [v for d, v in before if d.weekday() == w] for w in range(7)}
    if not after:
        return None
    actual = sum(series[d] for d in after)
    if any(not usual[d.weekday()] for d in after):
        return len(after), actual, None, None
    freedom = len(before) - sum(bool(v) for v in usual.values())
    spread = sum((v - mean(values)) ** 2 for values in usual.values() for v in values)
    counts = {w: sum(d.weekday() == w for d in after) for w in range(7)}
    factor = sum(n + n * n / len(usual[w]) for w, n in counts.items() if n)
    return (len(after), actual, sum(mean(usual[d.weekday()]) for d in after),
            (spread / freedom * factor) ** 0.5 if freedom else None)


def test_impact_of_each_release(spark):
    rng = np.random.default_rng(3)
    series = {(signal, project): {days(i): int(100 + 30 * (days(i).weekday() < 5) + rng.integers(20) + 50 * (i >= 60))
                                  for i in range(start, 120)}
              for signal, project, start in (("downloads", "a", 0), ("downloads", "b", 58), ("messages", None, 10))}
    released = [("a", "1", days(60)), ("a", "2", days(115)), ("a", "3", days(0)), ("b", "1", days(60)), ("b", "2", days(75)),
                ("a", "4", days(400))]
    rows = [(signal, project, day, value) for (signal, project), values in series.items() for day, value in values.items()]
    table = spark.createDataFrame(rows, "signal string, project string, day date, value long")
    got = {(r.project, r.version, r.signal): r for r in release_impact(
        spark.createDataFrame(released, "project string, version string, released date"),
        table.where("project is not null"), table.where("project is null").drop("project")).collect()}
    want = {(project, version, signal): plain(values, day) for project, version, day in released
            for (signal, owner), values in series.items() if owner in (None, project)}
    want = {key: values for key, values in want.items() if values}
    assert got.keys() == want.keys() and len(want) == 10
    for key, (n, actual, expected, error) in want.items():
        row = got[key]
        assert (row.days, row.actual) == (n, actual)
        assert row.expected == (expected and pytest.approx(expected))
        assert row.impact == (expected and pytest.approx(actual - expected))
        assert row.standard_error == (error and pytest.approx(error))
    assert got["a", "1", "downloads"].impact == pytest.approx(50 * AFTER, abs=100)
    assert [got["a", v, "downloads"].other_releases for v in "123"] == [1, 0, 0]


def test_releases_of_the_tables(spark, odd):
    got = jobs.release_impact(spark, odd)
    assert {r.signal for r in got.select("signal").distinct().collect()} == {"downloads", "pulls", "stars", "messages"}
    assert got.count() == got.select("project", "version", "signal").distinct().count() > 100

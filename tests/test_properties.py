"""Laws that hold for any input, checked on generated rows (made up by the
test; the generators include NULLs, repeats and near-miss spellings)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from adoptlens import schemas
from adoptlens.config import Tracking
from adoptlens.plans import chat, counters, downloads, summary
from adoptlens.sinks.incremental import append_new, stored_rows
from adoptlens.sinks.warehouse import Warehouse
from adoptlens.storage import fresh_dir, unique_name

TRACK = Tracking(packages=("pkg-a", "pkg-b"), floor_epoch=1704240000)
BASE = dt.datetime(2024, 1, 2, 12, 0, 0)
SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

instants = st.integers(min_value=0, max_value=5 * 24 * 6).map(
    lambda k: BASE + dt.timedelta(minutes=10 * k))
maybe = lambda s: st.one_of(st.none(), s)
log_rows = st.lists(st.tuples(
    instants, maybe(st.sampled_from(["US", "DE"])), st.sampled_from(["/a", "/b"]),
    maybe(st.tuples(maybe(st.sampled_from(["pkg-a", "pkg-b", "Pkg-A", "pkg_b", "other"])),
                    maybe(st.sampled_from(["1.0", "1.1rc1"])), st.just("sdist")))),
    max_size=40)
snapshot_rows = st.lists(st.tuples(instants, st.sampled_from(["a", "b", "A"]),
                                   maybe(st.integers(0, 3_000_000_000))), max_size=30)
message_rows = st.lists(st.tuples(maybe(instants), maybe(st.sampled_from(["t", "u"])),
                                  maybe(st.sampled_from(["ann", "github", "GitHub", "github2",
                                                         "github ", "Zoë"]))), max_size=40)


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@SETTINGS
@given(rows=log_rows)
def test_daily_counts_sum_to_extract_rows(spark, rows):
    extract = downloads.tracked_downloads(spark.createDataFrame(rows, schemas.DOWNLOAD_LOG), TRACK)
    total = downloads.daily_by_version(extract).agg(F.sum("num_downloads")).first()[0] or 0
    assert total == extract.count()
    expected = sum(1 for r in rows if r[3] and r[3][0] in TRACK.packages
                   and r[0] > dt.datetime(2024, 1, 3))
    assert extract.count() == expected


@SETTINGS
@given(rows=log_rows, cut=st.integers(0, 40))
def test_ordered_slices_load_like_one_load(spark, rows, cut):
    ordered = sorted(rows, key=lambda r: r[0])
    # Move the cut off a tie so no instant is split between the slices.
    while 0 < cut < len(ordered) and ordered[cut - 1][0] == ordered[cut][0]:
        cut += 1
    make = lambda part: downloads.tracked_downloads(
        spark.createDataFrame(part, schemas.DOWNLOAD_LOG), TRACK)
    wh = Warehouse(spark, fresh_dir(spark, "prop"), unique_name("prop"))
    append_new(wh, "t", make(ordered[:cut]))
    append_new(wh, "t", make(ordered))
    append_new(wh, "t", make(ordered))   # a repeat adds nothing
    assert bag(stored_rows(wh, "t")) == bag(make(ordered))


@SETTINGS
@given(rows=snapshot_rows)
def test_repeated_snapshots_change_no_daily_level(spark, rows):
    df = spark.createDataFrame(rows, schemas.PULL_SNAPSHOTS)
    assert bag(counters.daily_pulls(df)) == bag(counters.daily_pulls(df.unionByName(df)))
    stars = spark.createDataFrame([(t, e, v if v is not None else 0) for t, e, v in rows],
                                  schemas.STAR_SNAPSHOTS)
    hist = spark.createDataFrame([(dt.date(2024, 1, 3), "a", 5)], schemas.STAR_HISTORY)
    assert bag(counters.daily_stars(stars, hist)) == \
        bag(counters.daily_stars(stars.unionByName(stars), hist.unionByName(hist)))


@SETTINGS
@given(rows=message_rows)
def test_author_counts_add_up_to_workspace_counts(spark, rows):
    msgs = spark.createDataFrame(rows, schemas.CHAT_MESSAGES)
    by_author = chat.daily_by_author(msgs)
    assert bag(chat.daily_from_authors(by_author)) == bag(chat.daily_live(msgs))
    removed = chat.bot_messages(msgs).agg(F.sum("messages")).first()[0] or 0
    kept = by_author.agg(F.sum("messages")).first()[0] or 0
    assert kept + removed == len(rows)
    active = chat.daily_active_authors(msgs)
    per_day = by_author.groupBy("day", "domain").agg(F.count(F.lit(1)).alias("active_authors"))
    assert bag(active) == bag(per_day)


@SETTINGS
@given(log=log_rows, pulls=snapshot_rows, msgs=message_rows)
def test_summary_days_are_star_days(spark, log, pulls, msgs):
    stars = spark.createDataFrame([(t, e, 1) for t, e, _ in pulls[: len(pulls) // 2]],
                                  schemas.STAR_SNAPSHOTS)
    hist = spark.createDataFrame([(dt.date(2024, 1, 1), "a", 3)], schemas.STAR_HISTORY)
    chat_hist = spark.createDataFrame([(dt.date(2024, 1, 4), "t", 0)], schemas.CHAT_HISTORY)
    m4 = counters.daily_stars(stars, hist)
    m7 = summary.daily_summary(
        downloads.daily_by_version(downloads.tracked_downloads(
            spark.createDataFrame(log, schemas.DOWNLOAD_LOG), TRACK)),
        counters.daily_pulls(spark.createDataFrame(pulls, schemas.PULL_SNAPSHOTS)), m4,
        chat.daily_with_history(spark.createDataFrame(msgs, schemas.CHAT_MESSAGES), chat_hist))
    assert sorted(r[0] for r in m7.select("day").collect()) == \
        sorted(r[0] for r in m4.select("day").distinct().collect())


daily_levels = st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                                  st.integers(0, 20).map(lambda k: dt.date(2024, 1, 1)
                                                         + dt.timedelta(days=k)),
                                  maybe(st.integers(0, 100))), max_size=25)


@SETTINGS
@given(rows=daily_levels)
def test_series_operators_match_brute_force(spark, rows):
    from adoptlens.operators.series import fill_levels, missing_days
    # One row per (entity, day), as the operators expect: keep the first.
    seen, unique = set(), []
    for e, d, v in rows:
        if (e, d) not in seen:
            seen.add((e, d))
            unique.append((e, d, v))
    df = spark.createDataFrame(unique, "entity string, day date, level bigint")

    want_fill = []
    for e in {r[0] for r in unique}:
        known = sorted((d, v) for x, d, v in unique if x == e and v is not None)
        if not known:
            continue
        day, last = known[0][0], None
        own = dict(known)
        while day <= known[-1][0]:
            if day in own:
                last = own[day]
            want_fill.append((e, day, last, day not in own))
            day += dt.timedelta(days=1)
    got_fill = [tuple(r) for r in fill_levels(df, ["entity"], "day", "level").collect()]
    assert sorted(got_fill, key=repr) == sorted(want_fill, key=repr)

    want_gaps = []
    for e in {r[0] for r in unique}:
        days = sorted({d for x, d, _ in unique if x == e})
        have = set(days)
        day = days[0] + dt.timedelta(days=1)
        while day < days[-1]:
            if day not in have:
                want_gaps.append((e, day))
            day += dt.timedelta(days=1)
    got_gaps = [tuple(r) for r in missing_days(df, ["entity"], "day").collect()]
    assert sorted(got_gaps, key=repr) == sorted(want_gaps, key=repr)


@SETTINGS
@given(rows=st.lists(st.tuples(instants, maybe(st.sampled_from(["a", "b"])),
                               maybe(st.integers(0, 50))), max_size=30))
def test_latest_readings_and_drops_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, schemas.PULL_SNAPSHOTS)
    per_instant = {}
    for t, e, v in rows:
        if e is not None and v is not None:
            per_instant[(e, t)] = max(v, per_instant.get((e, t), v))
    want_latest, want_drops = [], []
    for e in {k[0] for k in per_instant}:
        series = sorted((t, v) for (x, t), v in per_instant.items() if x == e)
        want_latest.append((e, *series[-1]))
        for (pt, pv), (t, v) in zip(series, series[1:]):
            if v < pv:
                want_drops.append(("pulls", e, t, v, pt, pv))
    assert bag(counters.latest_reading(df, "image", "pull_count")) == sorted(want_latest, key=repr)
    assert bag(counters.drops(df, "image", "pull_count", "pulls")) == sorted(want_drops, key=repr)

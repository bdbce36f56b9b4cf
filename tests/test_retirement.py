"""Old chat messages retired to daily counts.  All messages and names are made up for the test."""

import datetime as dt
from collections import Counter

import pytest

from adoptlens import schemas
from adoptlens.plans import chat
from adoptlens.plans.retirement import recorded_history, retire_messages
from adoptlens.sinks.warehouse import Warehouse
from adoptlens.storage import fresh_dir, unique_name

CUTOFF = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
BEFORE = int(CUTOFF.timestamp())
OLD, LAST = dt.datetime(2020, 5, 1, 9, tzinfo=dt.timezone.utc), CUTOFF - dt.timedelta(microseconds=1)
MESSAGES = [(OLD, "a", "ann"), (OLD, "a", "ann"), (OLD, "a", None), (OLD, "a", "github"), (OLD, "a", "GitHub"),
            (OLD, None, "bob"), (LAST, "b", "bob"), (CUTOFF, "b", "bob"), (None, "b", "eve")]
HISTORY = [(OLD.date(), "a", 7), (OLD.date(), "a", 7), (None, None, None)]


@pytest.fixture()
def wh(spark):
    wh = Warehouse(spark, fresh_dir(spark, "retired"), unique_name("retired"))
    wh.create("chat_messages", spark.createDataFrame(MESSAGES, schemas.CHAT_MESSAGES))
    wh.create("chat_history", spark.createDataFrame(HISTORY, schemas.CHAT_HISTORY))
    return wh


def rows(df):
    return Counter(map(tuple, df.collect()))


def totals(wh):
    """Messages by day and workspace in the published summary, whose rows may be split."""
    out = Counter()
    for day, domain, messages in chat.daily_with_history(wh.read("chat_messages"), recorded_history(wh)).collect():
        out[day, domain] += messages or 0
    return out


def test_counts_stay_and_author_rows_go(wh):
    summary = rows(chat.daily_with_history(wh.read("chat_messages"), recorded_history(wh)))
    after = rows(retire_messages(wh, BEFORE))
    assert after == Counter(HISTORY) + Counter([(OLD.date(), "a", 3), (OLD.date(), None, 1), (LAST.date(), "b", 1)])
    assert sorted(r.username for r in wh.read("chat_messages").collect()) == ["bob", "eve"]
    assert wh.stored("chat_messages").count() == 2
    assert rows(chat.daily_with_history(wh.read("chat_messages"), recorded_history(wh))) == summary
    version = wh.version("chat_messages")
    assert rows(retire_messages(wh, BEFORE)) == after and wh.version("chat_messages") == version


def test_run_cut_off_between_its_steps_neither_loses_nor_repeats_counts(spark, wh, monkeypatch):
    before, replace = totals(wh), Warehouse.replace

    def cut_off(self, table, *args, **kwargs):
        if table == "chat_messages":
            raise RuntimeError("cut off")
        replace(self, table, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "replace", cut_off)
        with pytest.raises(RuntimeError, match="cut off"):
            retire_messages(wh, BEFORE)
    assert totals(wh) == before
    wh.append("chat_messages", spark.createDataFrame([(OLD, "a", "late")], schemas.CHAT_MESSAGES))
    before[OLD.date(), "a"] += 1
    retire_messages(wh, BEFORE)
    assert totals(wh) == before and wh.read("chat_messages").count() == 2
    wh.append("chat_messages", spark.createDataFrame([(OLD, "a", "later")], schemas.CHAT_MESSAGES))
    before[OLD.date(), "a"] += 1
    retire_messages(wh, BEFORE)
    assert totals(wh) == before and wh.read("chat_messages").count() == 2


def test_given_files_are_refused(spark, wh):
    path = fresh_dir(spark, "given_messages")
    spark.createDataFrame(MESSAGES, schemas.CHAT_MESSAGES).write.parquet(path)
    wh.register("chat_messages", path)
    with pytest.raises(ValueError, match="not stored by the warehouse"):
        retire_messages(wh, BEFORE)
    assert wh.read("chat_messages").count() == len(MESSAGES)

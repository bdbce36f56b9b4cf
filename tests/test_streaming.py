"""Streaming jobs over files that arrive one after another, with restarts.

The arrival files are slices of the 0.001 scale tables written by the test;
every restart resumes from the saved progress."""

import os

from pyspark.sql import Window, functions as F

from adoptlens.plans import chat, counters, downloads
from adoptlens.sinks.warehouse import Warehouse
from adoptlens.sources.tables import read_table
from adoptlens.storage import fresh_dir, unique_name
from adoptlens.streaming import (PayloadIngest, stream_chat_by_author, stream_daily_pull_max,
                                 stream_download_counts, stream_tracked_downloads)
from adoptlens.sources.payloads import snapshot_readings


def slices(spark, df, folder, n=3):
    """Write ``df`` as ``n`` files, one per arrival, returning a function
    that lands arrival ``k``."""
    staged = df.withColumn("_k", F.pmod(F.xxhash64(*df.columns), F.lit(n)))
    os.makedirs(folder, exist_ok=True)

    def land(k):
        (staged.filter(F.col("_k") == k).drop("_k").coalesce(1)
               .write.mode("overwrite").parquet(f"{folder}-part{k}"))
        src = [f for f in os.listdir(f"{folder}-part{k}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}-part{k}/{src}", f"{folder}/arrival-{k}.parquet")
    return land


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_extract_stream_with_restarts(spark, tiny):
    base = fresh_dir(spark, "t_stream").removeprefix("file:")
    log = read_table(spark, tiny, "download_log")
    land = slices(spark, log, f"{base}/landing")
    for k in range(3):
        land(k)
        out = stream_tracked_downloads(spark, f"{base}/landing", f"{base}/sink", f"{base}/ckpt")
    again = stream_tracked_downloads(spark, f"{base}/landing", f"{base}/sink", f"{base}/ckpt")
    assert rows(again) == rows(out) == rows(downloads.tracked_downloads(log))


def test_count_streams_with_restarts(spark, tiny):
    base = fresh_dir(spark, "t_counts").removeprefix("file:")
    log = read_table(spark, tiny, "download_log")
    msgs = read_table(spark, tiny, "chat_messages")
    pulls = read_table(spark, tiny, "pull_snapshots")
    land_log = slices(spark, log, f"{base}/log")
    land_msgs = slices(spark, msgs, f"{base}/msgs")
    land_pulls = slices(spark, pulls, f"{base}/pulls")
    for k in range(3):
        land_log(k), land_msgs(k), land_pulls(k)
        dl = stream_download_counts(spark, f"{base}/log", f"{base}/dl", f"{base}/dl_ckpt")
        by_user = stream_chat_by_author(spark, f"{base}/msgs", f"{base}/cu", f"{base}/cu_ckpt")
        pmax = stream_daily_pull_max(spark, f"{base}/pulls", f"{base}/pm", f"{base}/pm_ckpt")
    assert rows(dl) == rows(downloads.daily_by_version(downloads.tracked_downloads(log)))
    assert rows(by_user) == rows(chat.daily_by_author(msgs))
    assert rows(pmax) == rows(counters.daily_pulls(pulls))


def test_payload_runs_split_across_batches(spark, tiny):
    """Runs land in time order, three groups of runs per start; each group
    is two files splitting every run's responses, read one file per batch."""
    base = fresh_dir(spark, "t_payloads").removeprefix("file:")
    payloads = read_table(spark, tiny, "pull_payloads")
    runs = payloads.select("run_id", "fetched_at").distinct()
    group = runs.withColumn("_g", F.ntile(3).over(Window.orderBy("fetched_at", "run_id")))
    tagged = payloads.join(group.select("run_id", "_g"), "run_id")
    os.makedirs(f"{base}/landing")
    wh = Warehouse(spark, f"{base}/wh", unique_name("pay"))
    read_table(spark, tiny, "pull_snapshots").limit(0).write.parquet(f"{base}/given")
    wh.grow("pull_snapshots", f"{base}/given")
    ingest = PayloadIngest(spark, wh, "pull_snapshots", f"{base}/state")
    for g in (1, 2, 3):
        for half in (0, 1):
            part = (tagged.filter((F.col("_g") == g) & (F.col("response_id") % 2 == half))
                          .drop("_g").select(*payloads.columns))
            tmp = f"{base}/tmp-{g}-{half}"
            part.coalesce(1).write.parquet(tmp)
            name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
            os.rename(f"{tmp}/{name}", f"{base}/landing/run-group-{g}-{half}.parquet")
        ingest.run(f"{base}/landing", f"{base}/ckpt", max_files_per_trigger=1)
    want = rows(snapshot_readings(payloads, "image", "pull_count", "pull_count"))
    assert rows(ingest.accepted_readings()) == want
    assert rows(wh.read("pull_snapshots")) == want


def test_summary_stream_over_arrivals_equals_batch_summary(spark, tiny):
    from adoptlens.plans import summary
    from adoptlens.streaming import stream_chat_counts, stream_daily_summary
    base = fresh_dir(spark, "t_summary").removeprefix("file:")
    tables = {t: read_table(spark, tiny, t)
              for t in ("download_log", "pull_snapshots", "star_snapshots", "chat_messages")}
    landers = {t: slices(spark, df, f"{base}/{t}") for t, df in tables.items()}
    star_hist = read_table(spark, tiny, "star_history")
    chat_hist = read_table(spark, tiny, "chat_history")
    wh = Warehouse(spark, f"{base}/wh", unique_name("stream_summary"))
    paths = {t: f"{base}/{t}" for t in tables}
    for k in range(3):
        for land in landers.values():
            land(k)
        out = stream_daily_summary(spark, paths, star_hist, chat_hist, wh, f"{base}/ckpt")
        live = stream_chat_counts(spark, paths["chat_messages"], f"{base}/cc", f"{base}/cc_ckpt")
    batch = summary.daily_summary(
        downloads.daily_by_version(downloads.tracked_downloads(tables["download_log"])),
        counters.daily_pulls(tables["pull_snapshots"]),
        counters.daily_stars(tables["star_snapshots"], star_hist),
        chat.daily_with_history(tables["chat_messages"], chat_hist))
    assert rows(out) == rows(batch)
    assert rows(live) == rows(chat.daily_live(tables["chat_messages"]))

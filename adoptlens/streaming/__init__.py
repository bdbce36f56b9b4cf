"""Structured Streaming versions of the incremental jobs.

All queries read their tables as streams of arriving Parquet files with a
declared schema, keep their progress in a checkpoint folder on shared
storage, and run with ``trigger(availableNow=True)``: each start processes
every file present, stops once caught up, and the next start resumes from
the saved progress, so no row is lost or repeated across stops.
"""

from adoptlens.streaming.sinks import UpsertSink, run_available
from adoptlens.streaming.downloads import stream_tracked_downloads, stream_download_counts
from adoptlens.streaming.chat import stream_chat_counts, stream_chat_by_author
from adoptlens.streaming.counters import stream_daily_pull_max
from adoptlens.streaming.summary import stream_daily_summary
from adoptlens.streaming.payloads import PayloadIngest

__all__ = [
    "UpsertSink", "run_available", "stream_tracked_downloads", "stream_download_counts",
    "stream_chat_counts", "stream_chat_by_author", "stream_daily_pull_max",
    "stream_daily_summary", "PayloadIngest",
]

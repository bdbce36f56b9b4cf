"""Declared schemas of the input tables and of the stored outputs.

Every input is read with its schema declared rather than inferred, so a file
with a changed layout fails fast instead of silently changing types.
"""

from pyspark.sql import types as T

FILE_STRUCT = T.StructType([
    T.StructField("project", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("type", T.StringType()),
])

DOWNLOAD_LOG = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("file", FILE_STRUCT),
])

# The log as stored partitioned by UTC day.
DOWNLOAD_LOG_BY_DAY = T.StructType([*DOWNLOAD_LOG.fields, T.StructField("day", T.DateType())])

PULL_SNAPSHOTS = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("image", T.StringType()),
    T.StructField("pull_count", T.LongType()),
])

STAR_SNAPSHOTS = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("project", T.StringType()),
    T.StructField("stars", T.LongType()),
])

STAR_HISTORY = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("project", T.StringType()),
    T.StructField("stars", T.LongType()),
])

CHAT_MESSAGES = T.StructType([
    T.StructField("message_time", T.TimestampType()),
    T.StructField("domain", T.StringType()),
    T.StructField("username", T.StringType()),
])

CHAT_HISTORY = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("domain", T.StringType()),
    T.StructField("messages", T.LongType()),
])


def _payloads(entity: str) -> T.StructType:
    return T.StructType([
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField(entity, T.StringType()),
        T.StructField("body", T.StringType()),
    ])


PULL_PAYLOADS = _payloads("image")
STAR_PAYLOADS = _payloads("project")

# Stored extract of tracked downloads (the log with the file struct lifted).
TRACKED_DOWNLOADS = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("project", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("type", T.StringType()),
])

# Rows of the download log with the instant at which the export holding them landed.
DOWNLOAD_ARRIVALS = T.StructType([T.StructField("arrived_at", T.TimestampType()), *DOWNLOAD_LOG.fields])

TABLES = {
    "download_arrivals": DOWNLOAD_ARRIVALS,
    "download_log": DOWNLOAD_LOG,
    "pull_snapshots": PULL_SNAPSHOTS,
    "star_snapshots": STAR_SNAPSHOTS,
    "star_history": STAR_HISTORY,
    "chat_messages": CHAT_MESSAGES,
    "chat_history": CHAT_HISTORY,
    "pull_payloads": PULL_PAYLOADS,
    "star_payloads": STAR_PAYLOADS,
}

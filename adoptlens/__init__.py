"""adoptlens: open-source adoption analytics on Spark.

The package turns package-download logs, container-pull and repository-star
snapshots and community chat messages into daily summaries, merges them with
recorded history, and lines the four signals up in one row per day.

Layout:

* ``functions``  column expressions (UTC calendar days, JSON counters, names)
* ``operators``  reusable DataFrame -> DataFrame building blocks
* ``sources``    typed readers for tables, logs, seeds and landed payloads
* ``sinks``      table, view and incremental writers over a catalog database
* ``plans``      the models and analyses, each a function of DataFrames, and
                 ``jobs`` which runs them over a folder of Parquet tables
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

from adoptlens.config import Tracking, DEFAULT_TRACKING

__all__ = ["Tracking", "DEFAULT_TRACKING"]
__version__ = "0.1.0"

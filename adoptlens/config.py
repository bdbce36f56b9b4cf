"""Parameters of the adoption pipeline and recommended session settings."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Tracking:
    """What the pipeline tracks.

    ``packages`` are matched exactly against ``file.project`` of the download
    log; ``floor_epoch`` is the instant (epoch seconds, UTC) after which
    downloads count; ``excluded_accounts`` are the integration accounts whose
    chat messages are left out of every count.
    """

    # The two tracked package names, matched exactly (case and separators matter).
    packages: tuple[str, ...] = ("vellumtrace-python", "vellumtrace-airflow")
    # 2019-02-07 00:00:00 UTC: downloads at or before this instant are ignored.
    floor_epoch: int = 1549497600
    # Chat integration accounts whose notifications are not community messages.
    excluded_accounts: tuple[str, ...] = ("github", "github2")
    # Request address prefixes of the two counter loaders.
    image_url_prefix: str = "https://hub.docker.com/v2/repositories/"
    repository_url_prefix: str = "https://api.github.com/repos/"
    # JSON fields holding the counters in landed responses.
    pull_field: str = "pull_count"
    star_field: str = "watchers"


DEFAULT_TRACKING = Tracking()


def recommended_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    """Session settings the jobs are tuned for.

    AQE coalesces the small daily outputs and splits skewed partitions (one
    package holds a large share of all downloads); Parquet timestamps are
    written as INT64 micros so time filters can use row-group statistics.
    ``shuffle_partitions`` should be sized so one partition of the largest
    shuffle stays around 128-256 MB at the target scale.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    }


def apply_conf(spark, conf: dict[str, str] | None = None) -> None:
    """Apply ``recommended_conf`` (or ``conf``) to a running session."""
    for key, value in (conf or recommended_conf()).items():
        spark.conf.set(key, value)

"""The day-partitioned log: any day range read back equals the raw rows of
those UTC days, with or without the rebalancing shuffle."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adoptlens import schemas
from adoptlens.functions.time import utc_day
from adoptlens.plans import jobs
from adoptlens.sources.tables import read_log, read_table, table_path
from adoptlens.storage import fresh_dir


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("rebalance", [True, False])
def test_day_ranges_read_back_exactly(spark, odd, rebalance):
    target = fresh_dir(spark, "by_day")
    jobs.partition_log(spark, table_path(odd, "download_log"), target, rebalance=rebalance)
    stored = spark.read.schema(schemas.DOWNLOAD_LOG_BY_DAY).parquet(target)
    raw = read_table(spark, odd, "download_log")
    lo, hi = dt.date(2019, 12, 30), dt.date(2020, 1, 2)
    got = stored.filter(F.col("day").between(lo, hi)).drop("day")
    want = raw.filter(utc_day("timestamp").between(lo, hi))
    assert bag(got) == bag(want)
    assert stored.count() == raw.count()
    assert stored.filter(F.col("day").isNull()).count() == raw.filter(
        F.col("timestamp").isNull()).count()


def test_bounded_read_of_the_partitioned_log_equals_the_raw_filter(spark, odd):
    target = fresh_dir(spark, "by_day")
    jobs.partition_log(spark, table_path(odd, "download_log"), target)
    bound = 1622550600_000000  # 2021-06-01 12:30 UTC
    got = read_log(spark, target, after_epoch=1549497600, after_micros=bound)
    want = read_log(spark, table_path(odd, "download_log"), after_epoch=1549497600, after_micros=bound)
    assert bag(got) == bag(want) and len(bag(want)) > 0

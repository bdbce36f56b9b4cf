"""How far releases moved the adoption signals beyond their usual course.

The days after a release are compared with the same weekdays of the weeks before it, which
is what they would have brought had nothing changed.  Releases often follow each other
closely; ``other_releases`` tells how many fall into the days compared, and how far an
impact can therefore be put down to this one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Days before a release that set the usual course, and days from it on that are measured.
BEFORE, AFTER = 28, 14


def releases(by_version: DataFrame) -> DataFrame:
    """Each release with the day of its first download; rows without a version name none."""
    return by_version.filter(F.col("version").isNotNull()).select("project", "version", F.col("first_day").alias("released"))


def release_impact(released: DataFrame, own: DataFrame, common: DataFrame) -> DataFrame:
    """What each release added to each signal in its first ``AFTER`` days.

    ``released`` has ``project, version, released``; ``own`` the daily signals of a package
    (``signal, project, day, value``) and ``common`` those of the whole project (without
    ``project``), both with a row for every day they cover.

    Returns per release and signal: the ``actual`` sum over the days measured, the
    ``expected`` one, their difference ``impact``, its ``standard_error`` from how much days
    differed from their weekday's mean before the release, ``days`` measured, and
    ``other_releases``.  Where a weekday has no day before the release, nothing can be
    expected, and ``expected``, ``impact`` and ``standard_error`` are NULL.
    """
    offsets = F.sequence(F.lit(-BEFORE), F.lit(AFTER - 1))
    around = released.select("*", F.explode(offsets).alias("offset")).withColumn("day", F.date_add("released", F.col("offset")))
    others = (around.join(released.select(F.col("released").alias("day")), "day").groupBy("project", "version")
              .agg((F.count("*") - 1).alias("other_releases")))
    seen = around.join(own, ["project", "day"]).unionByName(around.join(common, "day"))

    later, value = F.col("offset") >= 0, F.col("value")
    earlier = F.when(~later, value)
    weekdays = (seen.groupBy("project", "version", "released", "signal", F.weekday("day").alias("weekday"))
                .agg(F.avg(earlier).alias("usual"), F.count(earlier).alias("known"),
                     (F.var_pop(earlier) * F.count(earlier)).alias("spread"),
                     F.count_if(later).alias("days"), F.sum(F.when(later, value)).alias("actual"))
                .filter((F.col("days") > 0) | (F.col("known") > 0)))
    unknown = F.count_if((F.col("days") > 0) & (F.col("known") == 0)) > 0
    # Both the days measured and the means they are compared with vary.
    noise = F.sum("spread") / F.nullif(F.sum("known") - F.count_if(F.col("known") > 0), F.lit(0)) * F.sum(
        F.col("days") + F.try_divide(F.col("days") * F.col("days"), F.col("known")))
    total = weekdays.groupBy("project", "version", "released", "signal").agg(
        F.sum("days").alias("days"), F.sum("actual").alias("actual"),
        F.when(~unknown, F.sum(F.col("usual") * F.col("days"))).alias("expected"),
        F.when(~unknown, F.sqrt(noise)).alias("standard_error")).filter("days > 0")
    return total.join(others, ["project", "version"]).select(
        "project", "version", "released", "signal", "days", "actual", "expected",
        (F.col("actual") - F.col("expected")).alias("impact"), "standard_error", "other_releases")

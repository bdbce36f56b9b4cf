"""Counter snapshots: container pulls and repository stars.

A snapshot row is one reading of a running total.  Its daily measure is the
day's largest reading (a level), never the last one, so a reading that
drops later in the day does not lower the day.  Star totals recorded before
live collection began are merged in before the daily maximum is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from adoptlens.config import DEFAULT_TRACKING, Tracking
from adoptlens.functions.names import entity_url
from adoptlens.functions.time import days_between, utc_day
from adoptlens.operators.aggregates import daily_max
from adoptlens.operators.history import merge_history
from adoptlens.operators.joins import join_keys
from adoptlens.operators.series import fill_levels, missing_days, previous_value, readings_per_instant


def daily_pulls(pull_snapshots: DataFrame) -> DataFrame:
    """Each image's highest pull total per UTC day."""
    return daily_max(pull_snapshots, "timestamp", ["image"], "pull_count", "total_pulls")


def daily_stars(star_snapshots: DataFrame, star_history: DataFrame) -> DataFrame:
    """Each repository's highest star total per UTC day over live readings
    and recorded history together (the larger wins on overlap)."""
    live = star_snapshots.select(utc_day("timestamp").alias("day"), "project", "stars")
    return merge_history(live, star_history, ["day", "project"], "stars")


def latest_reading(snapshots: DataFrame, entity: str, value: str) -> DataFrame:
    """Each entity's last non-NULL reading: the largest value at its latest
    instant.  ``max_by`` over (instant, value) picks it in one aggregation,
    with no window and no join."""
    rows = snapshots.filter(F.col(entity).isNotNull() & F.col(value).isNotNull())
    key = F.struct(F.col("timestamp"), F.col(value))
    top = rows.groupBy(entity).agg(F.max(key).alias("_k"))
    return top.select(entity, F.col("_k.timestamp").alias("timestamp"),
                      F.col(f"_k.{value}").alias(value))


def daily_change(daily: DataFrame, entity: str, level: str, out: str) -> DataFrame:
    """Change of a daily level since the entity's previous day with a value."""
    known = daily.filter(F.col(level).isNotNull() & F.col("day").isNotNull())
    with_prev = previous_value(known, [entity], "day", level, "_pday", "_plevel")
    return with_prev.select(
        "day", entity, level,
        (F.col(level) - F.col("_plevel")).alias(out),
        days_between("day", "_pday").cast("int").alias("days_since"),
    )


def weekly_rate(changes: DataFrame, entity: str, change: str) -> DataFrame:
    """New units per day for each entity and ISO week (Monday start).

    ``changes`` is the output of ``daily_change``.  Each change since the
    previous reading day is attributed to the week of the later day, and
    the rate divides the week's summed changes by the days they span, so
    days without a reading neither inflate nor hide the rate.
    """
    known = changes.filter(F.col(change).isNotNull() & (F.col("days_since") > 0))
    week = F.date_trunc("week", F.col("day").cast("timestamp")).cast("date")
    weekly = (known.groupBy(week.alias("week"), entity)
                   .agg(F.sum(change).cast("bigint").alias("new_units"),
                        F.sum("days_since").cast("bigint").alias("days_covered")))
    return weekly.withColumn("units_per_day", F.col("new_units") / F.col("days_covered"))


def drops(snapshots: DataFrame, entity: str, value: str, signal: str) -> DataFrame:
    """Instants whose reading is below the entity's previous instant's."""
    per_instant = readings_per_instant(snapshots, entity, "timestamp", value)
    with_prev = previous_value(per_instant, [entity], "timestamp", value,
                               "previous_timestamp", "previous_value")
    return with_prev.filter(F.col(value) < F.col("previous_value")).select(
        F.lit(signal).alias("signal"), F.col(entity).alias("entity"), "timestamp",
        F.col(value).alias("value"), "previous_timestamp", "previous_value")


def reading_gaps(snapshots: DataFrame, entity: str, signal: str) -> DataFrame:
    """Days inside an entity's active period with no reading at all (a row
    with a NULL value still counts as a reading)."""
    days = (snapshots.filter(F.col(entity).isNotNull())
                     .select(F.col(entity).alias("entity"), utc_day("timestamp").alias("day"))
                     .distinct())
    return missing_days(days, ["entity"], "day").select(
        F.lit(signal).alias("signal"), "entity", "day")


def filled_levels(daily: DataFrame, entity: str, level: str, signal: str) -> DataFrame:
    """Every day of an entity's active period with its last known level."""
    d = daily.select(F.col(entity).alias("entity"), "day", F.col(level).alias("level"))
    return fill_levels(d, ["entity"], "day", "level").select(
        F.lit(signal).alias("signal"), "entity", "day", "level", "carried")


def daily_gain(levels: DataFrame) -> DataFrame:
    """What all entities of a signal gained together on each day, from ``filled_levels``.
    An entity counts from its second day on."""
    changes = previous_value(levels, ["signal", "entity"], "day", "level", "_day", "_level")
    return (changes.filter(F.col("_level").isNotNull()).groupBy("signal", "day")
                   .agg(F.sum(F.col("level") - F.col("_level")).alias("value")))


def history_overlap(star_snapshots: DataFrame, star_history: DataFrame) -> DataFrame:
    """(day, project) keys given by both history and live readings, with
    each side's largest value and which one the daily maximum keeps."""
    live = (star_snapshots.groupBy(utc_day("timestamp").alias("day"), "project")
                          .agg(F.max("stars").alias("live_stars")))
    hist = star_history.groupBy("day", "project").agg(F.max("stars").alias("history_stars"))
    both = join_keys(hist, live, ["day", "project"])
    h, l = F.col("history_stars"), F.col("live_stars")
    winner = (F.when(h.isNull() & l.isNull(), F.lit(None))
               .when(l.isNull() | (h > l), F.lit("history"))
               .when(h.isNull() | (l > h), F.lit("live"))
               .otherwise(F.lit("tie")))
    return both.select("day", "project", "history_stars", "live_stars", winner.alias("winner"))


def request_urls(pull_snapshots: DataFrame, star_snapshots: DataFrame,
                 tracking: Tracking = DEFAULT_TRACKING) -> DataFrame:
    """The address each loader requests for every stored image and repository."""
    images = (pull_snapshots.select(F.col("image").alias("name")).filter(F.col("name").isNotNull())
                            .distinct()
                            .select(F.lit("image").alias("kind"), "name",
                                    entity_url(tracking.image_url_prefix, "name").alias("url")))
    repos = (star_snapshots.select(F.col("project").alias("name")).filter(F.col("name").isNotNull())
                           .distinct()
                           .select(F.lit("repository").alias("kind"), "name",
                                   entity_url(tracking.repository_url_prefix, "name").alias("url")))
    return images.unionByName(repos)

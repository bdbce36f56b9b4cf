"""Short-term forecasts of daily downloads.

Additive decomposition per package over the most recent ``weeks`` whole
weeks of daily counts (days without downloads count as zero, but not those
before a package's first download):

* trend: least-squares line through the weekly mean levels, placed at each
  week's middle day; whole weeks contain every weekday once, so the weekly
  pattern does not bias the slope;
* weekday effect: mean residual from the trend per day of week;
* forecast: trend + weekday effect for each of the next ``horizon`` days,
  floored at zero.

Everything is grouped aggregation over one row per package and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def forecast_daily(daily: DataFrame, key: str = "project", value: str = "downloads",
                         weeks: int = 8, horizon: int = 28, until: int | None = None) -> DataFrame:
    """Forecast ``value`` per ``key`` for the ``horizon`` days after the data's last day.

    That day is ``until`` (days since 1970; later rows are ignored) or the latest day of
    any key.  It is the same for all keys, so one that stopped long ago is forecast for
    the coming days too, from the zeros since.
    """
    if until is None:
        until = daily.agg(F.max(F.unix_date("day")).alias("d")).first()["d"]
    end = F.date_from_unix_date(F.lit(until).cast("int"))
    daily = daily.filter(F.col("day") <= end)
    last = daily.groupBy(key).agg(F.min("day").alias("first_day")).withColumn("last_day", end)
    known = F.least(F.datediff("last_day", "first_day") + 1, F.lit(7 * weeks))
    # Whole weeks only, unless there is none yet.
    days = F.when(known >= 7, known - known % 7).otherwise(known)
    calendar = last.select(
        key, "last_day", F.explode(F.sequence(F.date_sub("last_day", days - 1), F.col("last_day"))).alias("day"))
    window = (calendar.join(daily.select(key, "day", value), on=[key, "day"], how="left")
                      .withColumn("y", F.coalesce(F.col(value).cast("double"), F.lit(0.0)))
                      .withColumn("x", F.unix_date("day").cast("double"))
                      .withColumn("week", F.floor(F.datediff("last_day", "day") / 7)))
    weekly = window.groupBy(key, "week").agg(F.avg("x").alias("wx"), F.avg("y").alias("wy"))
    trend = weekly.groupBy(key).agg(
        F.coalesce(F.regr_slope("wy", "wx"), F.lit(0.0)).alias("slope"),
        F.regr_intercept("wy", "wx").alias("_icpt"),
        F.avg("wy").alias("_mean"))
    trend = trend.withColumn("intercept", F.coalesce("_icpt", F.col("_mean"))).drop("_icpt", "_mean")
    fitted = window.join(trend, on=key)
    effect = (fitted.groupBy(key, F.dayofweek("day").alias("dow"))
                    .agg(F.avg(F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x")))
                          .alias("weekday_effect")))
    ahead = (last.join(trend, on=key)
                 .select(key, "slope", "intercept",
                         F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"),
                         "last_day")
                 .withColumn("day", F.date_add("last_day", F.col("horizon")))
                 .withColumn("dow", F.dayofweek("day")))
    out = ahead.join(effect, on=[key, "dow"], how="left")
    level = F.col("intercept") + F.col("slope") * F.unix_date("day").cast("double")
    return out.select(
        key, "day", F.col("horizon").cast("int").alias("horizon"),
        F.greatest(level + F.coalesce("weekday_effect", F.lit(0.0)), F.lit(0.0))
         .alias("forecast_downloads"),
        level.alias("trend_level"),
        F.coalesce("weekday_effect", F.lit(0.0)).alias("weekday_effect"),
    )

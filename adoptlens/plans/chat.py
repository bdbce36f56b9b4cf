"""Community chat: message counts, authors, cohorts and history.

Integration accounts (exact, case-sensitive names) and deleted users (NULL
username) are left out of every author count.  Per-author state (first
message, activity months) is a grouped aggregate over (domain, username),
so it is spread over the cluster by author, not by workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from adoptlens.config import DEFAULT_TRACKING, Tracking
from adoptlens.functions.time import utc_day, utc_month
from adoptlens.operators.aggregates import daily_count
from adoptlens.operators.filters import drop_accounts, removed_accounts
from adoptlens.operators.history import append_history
from adoptlens.operators.joins import join_keys
from adoptlens.operators.ranking import top_k_per_group


def community_messages(messages: DataFrame, tracking: Tracking = DEFAULT_TRACKING) -> DataFrame:
    """Messages by people: NULL and integration-account authors removed."""
    return drop_accounts(messages, "username", tracking.excluded_accounts)


def daily_by_author(messages: DataFrame, tracking: Tracking = DEFAULT_TRACKING) -> DataFrame:
    """Messages per UTC day, workspace and author."""
    return daily_count(community_messages(messages, tracking), "message_time",
                       ["domain", "username"], "messages")


def daily_live(messages: DataFrame, tracking: Tracking = DEFAULT_TRACKING) -> DataFrame:
    """Messages per UTC day and workspace, live messages only."""
    return daily_count(community_messages(messages, tracking), "message_time",
                       ["domain"], "messages")


def daily_with_history(messages: DataFrame, history: DataFrame,
                       tracking: Tracking = DEFAULT_TRACKING) -> DataFrame:
    """Live daily counts followed by every history row; an overlapping
    (day, domain) appears once from each side."""
    return append_history(daily_live(messages, tracking), history)


def bot_messages(messages: DataFrame, tracking: Tracking = DEFAULT_TRACKING) -> DataFrame:
    """What the author filter removes, per UTC day, workspace and account."""
    removed = removed_accounts(messages, "username", tracking.excluded_accounts)
    return daily_count(removed, "message_time", ["domain", "username"], "messages")


def daily_active_authors(messages: DataFrame, tracking: Tracking = DEFAULT_TRACKING) -> DataFrame:
    """Distinct authors per UTC day and workspace (exact comparison).

    Deduplicating (day, domain, username) first and counting second is two
    ordinary aggregations, each with a partial phase; a single
    ``countDistinct`` would be planned the same way.
    """
    kept = community_messages(messages, tracking)
    authors = kept.select(utc_day("message_time").alias("day"), "domain", "username").distinct()
    return authors.groupBy("day", "domain").agg(F.count(F.lit(1)).alias("active_authors"))


def weekly_active_authors(messages: DataFrame, tracking: Tracking = DEFAULT_TRACKING) -> DataFrame:
    """Distinct authors per workspace and ISO week (Monday start, UTC).

    Weekly counts smooth the weekday pattern of daily activity.  The
    distinct (week, domain, username) rows are formed with a partial
    aggregation and counted in a second one.
    """
    kept = community_messages(messages, tracking).filter(F.col("message_time").isNotNull())
    week = F.date_trunc("week", utc_day("message_time").cast("timestamp")).cast("date")
    authors = kept.select(week.alias("week"), "domain", "username").distinct()
    return authors.groupBy("week", "domain").agg(F.count(F.lit(1)).alias("active_authors"))


def monthly_authors(messages: DataFrame, tracking: Tracking = DEFAULT_TRACKING) -> DataFrame:
    """Distinct authors per UTC month and workspace, counted exactly: a sketch can be
    further off than a few percent where a workspace has few authors."""
    kept = community_messages(messages, tracking)
    return (kept.groupBy(utc_month("message_time").alias("month"), "domain")
                .agg(F.count_distinct("username").cast("double").alias("authors_estimate")))


def weekday_profile(messages: DataFrame, tracking: Tracking = DEFAULT_TRACKING) -> DataFrame:
    """Mean live messages of each workspace on each weekday, over its whole weeks.

    A workspace's whole weeks run from the first Monday to the last Sunday of the
    days between its first and its last message.  Partial weeks at either end would
    favour the weekdays they hold.  Quiet weeks count; workspaces without a whole week
    are left out.
    """
    daily = (daily_live(messages, tracking).filter(F.col("day").isNotNull())
             .withColumn("first", F.min("day").over(Window.partitionBy("domain")))
             .withColumn("last", F.max("day").over(Window.partitionBy("domain"))))
    monday = F.date_add("first", F.pmod(7 - F.weekday("first"), F.lit(7)))
    after = F.date_sub("last", F.weekday(F.date_add("last", 1)) - 1)
    inside = (F.col("day") >= monday) & (F.col("day") < after)
    totals = daily.groupBy("domain", (F.datediff(after, monday) / 7).cast("bigint").alias("weeks")).agg(
        F.array(*(F.sum(F.when(inside & (F.weekday("day") == d), F.col("messages")).otherwise(0))
                  for d in range(7))).alias("totals"))
    return (totals.filter("weeks >= 1").select("domain", "weeks", F.posexplode("totals").alias("at", "messages"))
            .select("domain", (F.col("at") + 1).alias("weekday"), "weeks", "messages",
                    (F.col("messages") / F.col("weeks")).alias("mean_messages")))


def first_days(messages: DataFrame, tracking: Tracking = DEFAULT_TRACKING) -> DataFrame:
    """Each author's (domain, username) first UTC message day."""
    kept = community_messages(messages, tracking)
    return kept.groupBy("domain", "username").agg(
        F.min(utc_day("message_time")).alias("first_day"))


def new_authors(messages: DataFrame, tracking: Tracking = DEFAULT_TRACKING) -> DataFrame:
    """Authors posting for the first time in a workspace, per UTC day."""
    return (first_days(messages, tracking)
            .groupBy(F.col("first_day").alias("day"), "domain")
            .agg(F.count(F.lit(1)).alias("new_authors")))


def top_authors(messages: DataFrame, k: int = 10, tracking: Tracking = DEFAULT_TRACKING) -> DataFrame:
    """The ``k`` most active authors per workspace, ties by username.

    Authors are counted with a grouped aggregate; the ranking keeps a
    partial top ``k`` per task before the shuffle by workspace, so the
    busiest workspace is never sorted in one task.
    """
    kept = community_messages(messages, tracking).filter(F.col("domain").isNotNull())
    counts = kept.groupBy("domain", "username").agg(F.count(F.lit(1)).alias("messages"))
    ranked = top_k_per_group(counts, ["domain"],
                             [F.col("messages").desc(), F.col("username").asc()], k)
    return ranked.select("domain", F.col("rank").cast("int").alias("rank"), "username", "messages")


def retention_cohorts(messages: DataFrame, tracking: Tracking = DEFAULT_TRACKING) -> DataFrame:
    """Authors grouped by month of first message, counted in each later
    month they post in.

    Messages without a time have no month and take no part.  One
    aggregation per author collects the set of months it posted in (at most
    one entry per calendar month, so bounded whatever the message volume,
    with partial sets merged before the shuffle); the cohort is the
    smallest month of the set.  Exploding the set gives one row per author
    and active month, counted per (domain, cohort, month) in a second, small
    aggregation; each cohort's size is its count in its own month, read
    with a window over the (domain, cohort) rows.  No join is needed.
    """
    kept = community_messages(messages, tracking)
    per_author = (kept.groupBy("domain", "username")
                      .agg(F.collect_set(utc_month("message_time")).alias("months"))
                      .filter(F.size("months") > 0))
    active = per_author.select("domain", F.array_min("months").alias("cohort_month"),
                               F.explode("months").alias("month"))
    counts = (active.groupBy("domain", "cohort_month", "month")
                    .agg(F.count(F.lit(1)).alias("active")))
    cohort = Window.partitionBy("domain", "cohort_month")
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active"))).over(cohort)
    return counts.select("domain", "cohort_month", "month", size.alias("cohort_size"), "active")


def daily_from_authors(by_author: DataFrame) -> DataFrame:
    """Per (day, domain) message counts from the per-author daily counts,
    which are far smaller than the messages themselves."""
    return (by_author.groupBy("day", "domain")
                     .agg(F.sum("messages").cast("bigint").alias("messages")))


def history_overlap(messages: DataFrame, history: DataFrame,
                    tracking: Tracking = DEFAULT_TRACKING) -> DataFrame:
    """Workspace days counted by both history and live messages."""
    live = daily_live(messages, tracking).withColumnRenamed("messages", "live_messages")
    hist = (history.groupBy("day", "domain")
                   .agg(F.sum("messages").cast("bigint").alias("history_messages")))
    return (join_keys(live, hist, ["day", "domain"])
                .select("day", "domain", "live_messages", "history_messages"))


def author_overlap(messages: DataFrame, tracking: Tracking = DEFAULT_TRACKING) -> DataFrame:
    """The authors that each pair of workspaces has in common.

    One row per pair with any, ``domain_a`` first by code point, with the distinct authors
    of both (``shared_authors``) and of each.  Pairs come from the set of workspaces that
    an author posts in; authors with the same set are counted before it is paired up, so
    the work follows the number of different sets.
    """
    posts = community_messages(messages, tracking).filter(F.col("domain").isNotNull())
    active = posts.select("domain", "username").distinct()
    sets = (active.groupBy("username").agg(F.sort_array(F.collect_set("domain")).alias("domains"))
                  .groupBy("domains").agg(F.count("*").alias("authors")))
    firsts = sets.filter(F.size("domains") > 1).select("domains", "authors", F.posexplode("domains").alias("at", "domain_a"))
    shared = (firsts.select("domain_a", "authors", F.explode(F.expr("slice(domains, at + 2, size(domains))")).alias("domain_b"))
                    .groupBy("domain_a", "domain_b").agg(F.sum("authors").alias("shared_authors")))
    sizes = active.groupBy("domain").agg(F.count("*").alias("authors"))
    return (shared.join(sizes.toDF("domain_a", "authors_a"), "domain_a").join(sizes.toDF("domain_b", "authors_b"), "domain_b")
                  .select("domain_a", "domain_b", "shared_authors", "authors_a", "authors_b"))


def conversations(messages: DataFrame, tracking: Tracking = DEFAULT_TRACKING, silence: int = 3600) -> DataFrame:
    """Each workspace's messages in conversations, which more than ``silence`` seconds separate.

    Messages in one stretch of the clock as long as the silence always belong together, so
    they are first reduced to one row per stretch.  Only those rows are put in order, a few
    thousand a year and workspace however many messages there are.  A NULL workspace is a
    group of its own.
    """
    posts = community_messages(messages, tracking).filter(F.col("message_time").isNotNull())
    at = F.unix_micros("message_time")
    posts = posts.withColumn("stretch", at - F.pmod(at, F.lit(silence * 1_000_000)))
    by_author = posts.groupBy("domain", "stretch", "username").agg(
        F.min("message_time").alias("first"), F.max("message_time").alias("last"), F.count("*").alias("messages"))
    spans = by_author.groupBy("domain", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_time = Window.partitionBy("domain").orderBy("stretch")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time))
    begins = spans.withColumn("begun", F.when(pause.isNull() | (pause > silence * 1_000_000), F.col("first")))
    placed = begins.select("domain", "stretch", F.last("begun", ignorenulls=True).over(in_time).alias("started_at"))
    per_author = (join_keys(by_author, placed, ["domain", "stretch"])
                  .groupBy("domain", "started_at", "username").agg(F.max("last").alias("last"), F.sum("messages").alias("messages")))
    return per_author.groupBy("domain", "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("messages").alias("messages"), F.count("*").alias("authors"))

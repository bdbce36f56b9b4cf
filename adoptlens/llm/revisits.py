"""Archived captures that only say "not modified", completed from earlier full responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Query parameters that say where a visitor came from, not what to show.
TRACKING = r"^(utm_\w+|gclid|fbclid|msclkid|mc_cid|mc_eid)(=|$)"
#: Header fields that describe one message's transfer or body; a response without a
#: body must not change them.
KEPT_FIELDS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
               "proxy-authenticate", "proxy-authentication-info", "proxy-connection", "te", "trailer",
               "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """The form under which all addresses of one resource agree; NULL for NULL and blank ones.

    The scheme, a ``www.`` label, default ports, fragments and tracking parameters do
    not count, nor do the case of the host, the order of parameters and a final slash.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"(?i)^[a-z][a-z0-9+.-]*://", "")
    place, query = F.split_part(bare, F.lit("?"), F.lit(1)), F.regexp_extract(bare, r"\?(.*)$", 1)
    host = F.regexp_replace(F.lower(F.split_part(place, F.lit("/"), F.lit(1))), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(place, r"(/.*)$", 1), r"/+$", "")
    parameters = F.array_join(F.array_sort(F.filter(
        F.split(query, "&"), lambda x: (x != "") & ~x.rlike(TRACKING))), "&")
    return F.when(host != "", F.concat(host, path, F.when(parameters != "", F.concat(F.lit("?"), parameters))
                                       .otherwise("")))


def lower_names(headers: Column) -> Column:
    """A header map with lower-case names; of names that differ in case only, the last counts."""
    entries = F.map_entries(headers)
    names = F.array_distinct(F.transform(F.map_keys(headers), F.lower))
    return F.map_from_arrays(names, F.transform(names, lambda name: F.element_at(
        F.filter(entries, lambda e: F.lower(e["key"]) == name), -1)["value"]))


def _field(name: str) -> Column:
    return F.trim(F.element_at("_headers", name))


def merged_headers(stored: Column, update: Column) -> Column:
    """The stored fields, replaced and completed by those that an update may change."""
    allowed = F.map_filter(update, lambda name, _: ~name.isin(*KEPT_FIELDS))
    return F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(allowed, name)), allowed)


def resolve_revisits(records: DataFrame, *, slice_minutes: int = 60) -> DataFrame:
    """Every revisit record with the full response that it stands for.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``type`` (``response`` or
    ``revisit``), ``status``, ``headers`` (a map) and ``payload``.  A revisit stands for
    the latest response with status 200 captured strictly earlier under the same
    canonical URL, provided that their validators agree: entity tags if both have one
    (weakly compared), otherwise the dates of last modification.

    Returns per revisit: ``record_id``, ``url``, ``captured_at``, ``source_id``,
    ``outcome`` (``resolved``, ``changed`` if validators differ, ``unchecked`` if there
    is none in common, ``missing`` without an earlier response), and for resolved ones
    the source's ``status`` and ``payload`` and the ``headers`` of both, merged as a
    cache does.  For the others these are the revisit's own.

    Captures of an address are ordered within slices of time, and only the last full
    response of each slice is carried on, so an address with very many captures is
    spread over tasks.  Bodies are joined last, by record.  A NULL address or time
    gives ``missing``; NULL headers count as none; of equally late responses the one
    with the highest id counts; repeated revisits stay repeated.
    """
    keyed = records.select(
        "record_id", "url", "captured_at", "type", "status",
        F.coalesce(lower_names("headers"), F.expr("map('', '')")).alias("_headers"),
        canonical_url(F.col("url")).alias("_key"),
        F.floor(F.unix_timestamp("captured_at") / (60 * slice_minutes)).alias("_slice"))
    full = (F.col("type") == "response") & (F.col("status") == 200)
    marks = keyed.where(full | (F.col("type") == "revisit")).select(
        "record_id", "url", "captured_at", "status", "_key", "_slice", full.alias("_full"),
        F.when(F.col("type") == "revisit", F.col("_headers")).alias("_headers"),
        _field("etag").alias("_tag"), _field("last-modified").alias("_modified"),
        F.when(full, F.struct(F.col("record_id").alias("id"), _field("etag").alias("tag"),
                              _field("last-modified").alias("modified"))).alias("_source"))
    known = marks.where("_key is not null and _slice is not null")

    carried = (known.where("_full").groupBy("_key", "_slice")
               .agg(F.max_by("_source", F.struct("captured_at", "record_id")).alias("_last")))
    slices = known.select("_key", "_slice").distinct().join(carried, ["_key", "_slice"], "left")
    before = slices.withColumn("_before", F.last("_last", ignorenulls=True).over(
        Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))).drop("_last")
    # At equal times revisits come first, so that they see earlier responses only.
    within = Window.partitionBy("_key", "_slice").orderBy("captured_at", "_full", "record_id").rowsBetween(
        Window.unboundedPreceding, -1)
    matched = (known.withColumn("_found", F.last("_source", ignorenulls=True).over(within)).where("not _full")
               .join(before, ["_key", "_slice"], "left")
               .withColumn("_found", F.coalesce("_found", "_before")).drop("_before"))
    lost = marks.where("not _full and (_key is null or _slice is null)").withColumn(
        "_found", F.lit(None).cast(marks.schema["_source"].dataType))
    found = matched.unionByName(lost.select(*matched.columns))

    def strong(tag: Column) -> Column:
        return F.regexp_replace(tag, r"^W/", "")

    source = F.col("_found")
    same = F.coalesce(strong(F.col("_tag")) == strong(source["tag"]), F.col("_modified") == source["modified"])
    judged = found.select(
        "record_id", "url", "captured_at", "status", "_headers", source["id"].alias("source_id"),
        F.when(source.isNull(), "missing").when(same.isNull(), "unchecked").when(same, "resolved")
        .otherwise("changed").alias("outcome"))

    # Those without a source look for themselves, in vain: so many equal keys would meet in one task.
    resolved = F.col("outcome") == "resolved"
    wanted = F.when(resolved, F.col("source_id")).otherwise(F.col("record_id"))
    bodies = (records.where(full).select(
        F.col("record_id").alias("_wanted"), F.struct("status", "payload", F.coalesce(
            lower_names("headers"), F.expr("map('', '')")).alias("headers")).alias("_body")).dropDuplicates(["_wanted"]))
    joined = judged.withColumn("_wanted", wanted).join(bodies, "_wanted", "left").withColumn(
        "_body", F.when(resolved, F.col("_body")))
    return joined.select(
        "record_id", "url", "captured_at", "source_id", "outcome",
        F.coalesce("_body.status", "status").alias("status"),
        F.map_filter(F.when(F.col("_body").isNull(), F.col("_headers"))
                     .otherwise(merged_headers(F.col("_body.headers"), F.col("_headers"))),
                     lambda name, _: name != "").alias("headers"), "_body.payload")

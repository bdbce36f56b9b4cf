"""Landed loader responses: validating bodies and turning them into readings.

A loader run fetches every entity once and lands one response row per
entity, all stamped with the run's single clock reading ``fetched_at``.  A
run is accepted only when every one of its bodies yields the counter; a run
with any bad body contributes nothing, so one failed request never leaves a
partial run in the snapshot table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from adoptlens.functions.payload import json_integer_field


def stamp_run(responses: DataFrame, run_id: int, at_epoch: int | None = None) -> DataFrame:
    """Land one loader run: every response gets the run's id and the run's
    single whole-second instant as ``fetched_at``, read once for the load."""
    from adoptlens.functions.time import run_instant
    return responses.select(F.lit(int(run_id)).cast("bigint").alias("run_id"),
                            run_instant(at_epoch).alias("fetched_at"), "*")


def land_run(warehouse, table: str, responses: DataFrame, at_epoch: int | None = None) -> DataFrame:
    """Append the responses of one loader run to ``table`` and return them as landed.

    The run and its responses get ids above all those in the table, and the clock is
    read once.  Bodies are stored unchecked: judging them is the ingestion's work.
    """
    used = warehouse.read(table).agg(F.coalesce(F.max("run_id"), F.lit(0)).alias("run"),
                                     F.coalesce(F.max("response_id"), F.lit(0)).alias("response")).first()
    landed = stamp_run(responses, used["run"] + 1, at_epoch).withColumn(
        "response_id", F.monotonically_increasing_id() + F.lit(used["response"] + 1))
    warehouse.append(table, landed)
    return warehouse.read(table).filter(F.col("run_id") == used["run"] + 1)


def validate_payloads(payloads: DataFrame, field: str, value_col: str = "value") -> DataFrame:
    """Add the parsed counter ``value_col`` (NULL when invalid) and ``valid``."""
    return (payloads.withColumn(value_col, json_integer_field("body", field))
                    .withColumn("valid", F.col(value_col).isNotNull()))


def run_verdicts(payloads: DataFrame, field: str) -> DataFrame:
    """One row per loader run: its instant, responses, invalid responses and
    whether it is accepted (every response valid).  Rejected runs are the
    report of what to refetch."""
    return verdicts(validate_payloads(payloads.select("run_id", "fetched_at", "body"), field))


def verdicts(validated: DataFrame) -> DataFrame:
    """``run_verdicts`` over responses already validated."""
    v = validated
    return (v.groupBy("run_id")
             .agg(F.max("fetched_at").alias("fetched_at"),
                  F.count(F.lit(1)).alias("responses"),
                  F.count(F.when(~F.col("valid"), 1)).alias("invalid"))
             .withColumn("accepted", F.col("invalid") == 0))


def accepted_runs(validated: DataFrame, run_col: str = "run_id") -> DataFrame:
    """The run ids whose responses are all valid (one row per run)."""
    return (validated.groupBy(run_col)
                     .agg(F.min(F.col("valid").cast("int")).alias("_all"))
                     .filter(F.col("_all") == 1).select(run_col))


def snapshot_readings(payloads: DataFrame, entity: str, field: str, out: str) -> DataFrame:
    """Readings ``(timestamp, entity, out)`` from the runs whose bodies all
    carry a valid top-level integer ``field``; ``timestamp`` is the run's own
    instant ``fetched_at``, never the time of processing.

    The run verdict is a grouped aggregate joined back on ``run_id``: runs
    are many and small, so both sides shuffle evenly by run.
    """
    v = validate_payloads(payloads.select("run_id", "fetched_at", entity, "body"), field)
    return readings_of_accepted(v, entity, out)


def readings_of_accepted(validated: DataFrame, entity: str, out: str) -> DataFrame:
    """Readings of the runs whose validated responses are all valid."""
    v = validated
    ok = accepted_runs(v)
    return (v.join(ok, on="run_id", how="left_semi")
             .select(F.col("fetched_at").alias("timestamp"), F.col(entity),
                     F.col("value").alias(out)))


def rejected_responses(payloads: DataFrame, entity: str, field: str, source: str) -> DataFrame:
    """Responses whose body yields no valid ``field``, for tracing refetches."""
    v = validate_payloads(payloads, field)
    return v.filter(~F.col("valid")).select(
        F.lit(source).alias("source"), "response_id", "run_id", "fetched_at",
        F.col(entity).alias("entity"))

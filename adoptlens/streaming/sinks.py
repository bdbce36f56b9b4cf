"""Sinks for streaming aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adoptlens.storage import committed_writes


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to catch up and stop; re-raise its
    failure if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


class UpsertSink:
    """Keeps a keyed aggregate table current from an ``update``-mode stream.

    Each micro-batch carries the new values of the keys it changed and is
    written once, to a folder of its own; the table is the latest value of
    every key.  Stored rows are never rewritten, so a batch that was cut off
    changes nothing and a replayed batch replaces itself.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema

    def read(self) -> DataFrame:
        """The current table, in the aggregate's own columns."""
        folders = [f"{self.path}/{name}" for name in committed_writes(self.spark, self.path)]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        schema = T.StructType([*self.schema.fields, T.StructField("batch", T.LongType())])
        changes = self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders)
        columns = self.schema.fieldNames()
        values = [c for c in columns if c not in self.keys]
        return (changes.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch").alias("latest"))
                .select(*self.keys, "latest.*").select(*columns))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        columns = self.schema.fieldNames()
        batch.select(*columns).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

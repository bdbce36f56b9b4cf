"""A download log stored by day that grows by whole exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adoptlens.functions.time import utc_day
from adoptlens.storage import committed_writes, time_statistics


class DayLog:
    """Log rows in folders by export and, within those, by the UTC day of ``timestamp``.

    Adding an export writes its rows and touches nothing else.  An export counts once
    all its files are in place: one that was cut off is invisible and is written anew
    by the next attempt, and one that is there already is left alone.  Readers can
    bound ``day``; other days are then not opened.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def add(self, rows: DataFrame, export: str) -> bool:
        """Store the rows of one export under its name; False if they are there already."""
        name = f"export={export}"
        if name in committed_writes(self.spark, self.path):
            return False
        by_day = rows.select(*self.schema.fieldNames(), utc_day("timestamp").alias("day"))
        with time_statistics(self.spark):
            (by_day.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy("day").parquet(f"{self.path}/{name}"))
        return True

    def read(self) -> DataFrame:
        """All rows, with their ``day``."""
        schema = T.StructType([*self.schema.fields, T.StructField("day", T.DateType()),
                               T.StructField("export", T.StringType())])
        folders = [f"{self.path}/{name}" for name in committed_writes(self.spark, self.path)]
        if not folders:
            return self.spark.createDataFrame([], schema).drop("export")
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders).drop("export")


"""Streaming landed loader responses into snapshot readings, run by run.

Responses are validated as they arrive, in however many micro-batches, and kept
with their verdict in a landing folder, without their bodies.  Nothing marks the end
of a run, so each time the stream has caught up, every run is judged by all its
responses landed so far: a late valid response adds its reading, a late invalid one
withdraws those that the run gave.  The readings are therefore replaced as a whole,
from the small validated rows, never appended; a settling that was cut off is simply
done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from adoptlens import schemas
from adoptlens.sources.payloads import readings_of_accepted, validate_payloads, verdicts
from adoptlens.sources.tables import stream_table
from adoptlens.storage import committed_writes
from adoptlens.streaming.sinks import run_available

LANDED = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("entity", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("valid", T.BooleanType()),
    T.StructField("response_id", T.LongType()),
])

LANDED_BY_BATCH = T.StructType([*LANDED.fields, T.StructField("batch", T.LongType())])


class PayloadIngest:
    """Turns a stream of landed responses into appended snapshot readings.

    ``entity``/``field``/``out`` name the entity column, the JSON counter
    and the stored value column (``image``/``pull_count``/``pull_count`` for
    images, ``project``/``watchers``/``stars`` for repositories).  Readings
    are the rows that ``warehouse`` adds to its ``snapshots`` table, which must
    have been made with ``grow``; the run verdicts go to ``<snapshots>_runs``.
    """

    def __init__(self, spark: SparkSession, warehouse, snapshots: str, folder: str,
                 entity: str = "image", field: str = "pull_count", out: str = "pull_count"):
        self.spark, self.wh, self.snapshots = spark, warehouse, snapshots
        self.folder = folder.rstrip("/")
        self.entity, self.field, self.out = entity, field, out
        self.runs = f"{snapshots}_runs"
        self.landed = f"{self.folder}/landed"

    def _land(self, batch: DataFrame, batch_id: int) -> None:
        v = validate_payloads(batch, self.field)
        (v.select("run_id", "fetched_at", F.col(self.entity).alias("entity"), "value", "valid",
                  "response_id")
          .write.mode("overwrite").parquet(f"{self.landed}/batch={batch_id}"))

    def _landed(self) -> DataFrame:
        folders = [f"{self.landed}/{name}" for name in committed_writes(self.spark, self.landed)]
        if not folders:
            return self.spark.createDataFrame([], LANDED_BY_BATCH)
        return self.spark.read.schema(LANDED_BY_BATCH).option("basePath", self.landed).parquet(*folders)

    def settle(self) -> None:
        """Judge every run by all its landed responses and publish the readings."""
        landed = self._landed()
        self.wh.replace(self.runs, verdicts(landed))
        readings = readings_of_accepted(landed.withColumnRenamed("entity", self.entity), self.entity, self.out)
        self.wh.replace(f"{self.snapshots}_added", readings)

    def run(self, payloads_path: str, checkpoint: str,
            max_files_per_trigger: int | None = None) -> None:
        """Process every landed file present, settle, and stop."""
        schema = schemas.PULL_PAYLOADS if self.entity == "image" else schemas.STAR_PAYLOADS
        stream = stream_table(self.spark, payloads_path, schema, max_files_per_trigger)
        query = (stream.writeStream.foreachBatch(self._land)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        run_available(query)
        self.settle()

    def accepted_readings(self) -> DataFrame:
        """Readings of the runs accepted so far."""
        return self.wh.read(f"{self.snapshots}_added")

    def rejected_runs(self) -> DataFrame:
        return self.wh.read(self.runs).filter(~F.col("accepted"))

"""A catalog database of stored tables and views.

Tables are Parquet tables in the session catalog under one
database whose files live in a shared folder.  Views are SQL text over those
catalog tables, so a reader always sees the tables' current files (a view
built from a DataFrame would keep the file list it was built with).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adoptlens.storage import time_statistics, unique_name

#: What follows a table's name in those of its versions.
_VERSION = "_version"
#: View properties: the version that holds the rows, and the column that partitions it.
_CURRENT, _PARTITION = "current_version", "partitioned_by"


class Warehouse:
    """Tables and views of one pipeline deployment.

    ``location`` is a folder on shared storage; ``database`` the catalog
    database name (created if absent).
    """

    def __init__(self, spark: SparkSession, location: str, database: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.location}'")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        """A table or view as its files are now, whoever added them."""
        self.spark.catalog.refreshTable(f"{self.database}.{table}")
        return self.spark.table(self.name(table))

    def version(self, table: str) -> str | None:
        """The name of the version that holds a replaced table's rows; None for other tables."""
        return (self._properties(table) or {}).get(_CURRENT)

    def stored(self, table: str) -> DataFrame:
        """The rows of all files on storage for a replaced table, whichever version holds them."""
        return (self.spark.read.schema(self.read(table).schema).option("recursiveFileLookup", True)
                .parquet(f"{self.location}/{table}{_VERSION}*"))

    def replace(self, table: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Replace a table's contents with ``df``.

        Each version is a catalog table of its own, and ``table`` is a view of the current
        one.  The view is pointed at a version in one catalog update, after its write has
        committed: a failing query leaves the previous version in place, and readers never
        see a half-written table or none.  The catalog owns the versions' files, so the
        version before is dropped with them, whichever session wrote it.  ``df`` may be
        computed from it, but frames read from the table before must not be used afterwards.
        """
        version = unique_name(f"{table}{_VERSION}")
        if partition_by:
            # Rebalance by the partition column: AQE sizes the write tasks,
            # splitting a large partition value over several files and
            # merging small ones, instead of one small file per input task.
            df = df.hint("rebalance", partition_by)
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        with time_statistics(self.spark):
            writer.saveAsTable(self.name(version))
        before = self._properties(table)
        if before is None:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(table)} TBLPROPERTIES ('{_CURRENT}' = '{version}', "
                       f"'{_PARTITION}' = '{partition_by or ''}') AS SELECT * FROM {self.name(version)}")
        if before and _CURRENT in before:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(before[_CURRENT])}")

    def _properties(self, table: str) -> dict[str, str] | None:
        """The properties of a view, which say where a replaced table is stored; None for
        other tables and where there is nothing."""
        if not self.exists(table) or self.spark.catalog.getTable(f"{self.database}.{table}").tableType != "VIEW":
            return None
        return {row["key"]: row["value"] for row in self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()}

    def register(self, table: str, path: str) -> None:
        """Register existing Parquet files as ``table``.  They are not copied, and stay when
        the table is replaced."""
        before = self._properties(table)
        self.spark.sql(f"DROP {'TABLE' if before is None else 'VIEW'} IF EXISTS {self.name(table)}")
        if before and _CURRENT in before:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(before[_CURRENT])}")
        self.spark.sql(f"CREATE TABLE {self.name(table)} USING parquet LOCATION '{path}'")

    def create(self, table: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Create a table that later runs append to."""
        self.replace(table, df, partition_by)

    def grow(self, table: str, path: str) -> None:
        """Make ``table`` of the files at ``path`` and rows appended later.

        The given files are neither copied nor written: appended rows go to a table of
        their own, ``<table>_added``, and ``table`` is a view of both.
        """
        self.register(f"{table}_given", path)
        self.create(f"{table}_added", self.read(f"{table}_given").limit(0))
        self.publish_view(table, f"SELECT * FROM {{db}}.{table}_given "
                                 f"UNION ALL SELECT * FROM {{db}}.{table}_added")

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to an existing table (see also ``grow``), columns matched by name.

        For a partitioned table the rows are rebalanced by the partition
        column first, so an append writes files of a sensible size into the
        partitions it touches rather than one small file per task.
        """
        if self.exists(f"{table}_added"):
            table = f"{table}_added"
        stored = self._properties(table) or {}
        out = df.select(*self.read(table).columns)
        if stored.get(_PARTITION):
            out = out.hint("rebalance", stored[_PARTITION])
        with time_statistics(self.spark):
            out.write.insertInto(self.name(stored.get(_CURRENT, table)))

    def publish_view(self, view: str, sql: str) -> None:
        """(Re)define ``view`` as ``sql``; ``{db}`` in the text names the
        database.  The view is resolved again on every read."""
        body = sql.format(db=f"`{self.database}`")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {body}")

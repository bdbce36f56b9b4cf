"""Seeds: small CSV files of daily history kept with the project."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from adoptlens.storage import empty_files


#: Stands for NULL while a seed is parsed, so that quoted empty text is told apart from it.
_NO_VALUE = "\u0001"


class SeedError(ValueError):
    """A seed file does not match its declared header or types."""


def read_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parse a seed CSV with a header and declared column types.

    ``enforceSchema=False`` makes Spark compare each file's header with the
    declared names (so a renamed or reordered column fails) and ``FAILFAST``
    turns any value that does not parse (bad date, non-integer or
    out-of-range count) into an error.  Empty fields load as NULL; values are
    neither trimmed nor re-cased.  Text in double quotes may hold commas, line
    breaks and doubled quotes, and is empty text, not NULL, where nothing stands
    between them.
    """
    return (spark.read.schema(schema)
                 .option("header", True)
                 .option("enforceSchema", False)
                 .option("mode", "FAILFAST")
                 .option("dateFormat", "yyyy-MM-dd")
                 .option("multiLine", True)
                 .option("escape", '"')
                 .option("nullValue", _NO_VALUE)
                 .option("ignoreLeadingWhiteSpace", False)
                 .option("ignoreTrailingWhiteSpace", False)
                 .csv(path))


def header_lines(spark: SparkSession, path: str) -> DataFrame:
    """The first line of every file under ``path``: (file, header).

    Each file's first split starts at offset 0; within a read partition rows
    keep their order, so the line with the smallest row id among the rows of
    that split is the file's first line.  No session setting is changed and
    no file is read on the driver.
    """
    lines = (spark.read.text(path)
                  .select("value", F.col("_metadata.file_path").alias("file"),
                          F.col("_metadata.file_block_start").alias("start"),
                          F.monotonically_increasing_id().alias("row")))
    return (lines.filter(F.col("start") == 0).groupBy("file")
                 .agg(F.min_by("value", "row").alias("header")))


def load_seed(spark: SparkSession, path: str, schema: T.StructType, warehouse,
              name: str) -> DataFrame:
    """Load a seed into table ``name`` of ``warehouse``, replacing it.

    Every file's header must equal the declared column names exactly (case
    included, in order); an empty file has none.  The file is parsed into a new table version and
    the table is pointed at it only when parsing succeeded, so a malformed
    file replaces nothing.
    """
    expected = ",".join(schema.fieldNames())
    for file in empty_files(spark, path):
        raise SeedError(f"seed {file} is empty, expected header {expected!r}")
    bad = header_lines(spark, path).filter(F.col("header") != F.lit(expected)).first()
    if bad is not None:
        raise SeedError(f"seed {bad['file']} has header {bad['header']!r}, "
                        f"expected {expected!r}")
    try:
        warehouse.replace(name, read_seed(spark, path, schema))
    except Exception as exc:
        raise SeedError(f"seed {path} rejected: {str(exc).splitlines()[0]}") from exc
    return warehouse.read(name)

"""A profile of source columns, to catch broken loads before they are used."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T


def leaf_columns(schema: T.StructType) -> list[str]:
    """The columns of a table, with the fields of structs in place of the structs."""
    return [name for field in schema.fields for name in (
        [f"{field.name}.{inner}" for inner in leaf_columns(field.dataType)]
        if isinstance(field.dataType, T.StructType) else [field.name])]


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """Rows, NULLs and exact distinct values of every column of ``table``.

    One row per column, also for a table without rows; a NULL struct counts as NULL in each
    of its fields.  Every column is read once, by itself, and reduced to one row per value
    before and after the shuffle, which gives all three numbers.  Counting the columns
    together would copy each row once for every column.
    """
    def profile(column: str) -> DataFrame:
        values = table.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
        return values.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                          F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
                          F.count("value").alias("distinct_values")).select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "rows", "nulls", "distinct_values")

    return reduce(DataFrame.unionAll, map(profile, leaf_columns(table.schema)))

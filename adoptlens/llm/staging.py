"""Intermediate results kept in the shared work folder.

An operator that reads a result more than once writes it as Parquet under the
folder named by ``spark.checkpoint.dir`` and reads it back.  That cuts the
lineage on storage every executor can reach, so a lost executor costs a re-read
and never a recomputation of the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from adoptlens.storage import fresh_dir, remove_own


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the work root and read back."""
    return staged_at(df, name)[0]


def staged_at(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """As :func:`staged`, with the folder, for callers that remove it again."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def discard(df: DataFrame, path: str) -> None:
    """Remove a folder that :func:`staged_at` made, once nothing reads it."""
    remove_own(df.sparkSession, path)

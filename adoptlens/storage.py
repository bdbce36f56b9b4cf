"""Where jobs keep what they write.

Stored tables, views, streaming progress and checkpoints live under one
shared folder: the one the session names in ``spark.checkpoint.dir``.  On a
cluster that must be shared storage (HDFS, object store) so that the loss of
an executor or of the driver machine loses nothing.  Only a local-mode
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a fresh
    temporary folder is created and registered as the checkpoint folder;
    on a cluster the setting is required.
    """
    root = spark.conf.get(_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CONF} is not set; point it at a shared folder (HDFS or object store)")
    root = tempfile.mkdtemp(prefix="adoptlens-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(_CONF, root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root for ``name``."""
    return f"{work_root(spark)}/adoptlens/{name}-{uuid.uuid4().hex[:12]}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; a store that cannot be reached raises."""
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path``; none if that is a file or does not exist."""
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def empty_files(spark: SparkSession, path: str) -> list[str]:
    """The data files of zero bytes at ``path``, a file or a folder; readers skip them."""
    fs, hpath = _hadoop_fs(spark, path)
    return [st.getPath().toString() for st in fs.listStatus(hpath)
            if st.isFile() and st.getLen() == 0 and not st.getPath().getName().startswith(("_", "."))]


def committed_writes(spark: SparkSession, path: str) -> list[str]:
    """The subfolders of ``path`` that hold a finished write, by name.

    Spark marks a folder with ``_SUCCESS`` once all its files are in place, so a
    write that was cut off does not count.
    """
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    return sorted(st.getPath().getParent().getName() for st in fs.globStatus(done))


@contextmanager
def time_statistics(spark: SparkSession):
    """Write timestamps as INT64 within this block, so files carry their smallest and
    largest instant and time filters can skip parts of them."""
    key = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(key)
    spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the caller created itself in this run."""
    fs, hpath = _hadoop_fs(spark, path)
    fs.delete(hpath, True)


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"

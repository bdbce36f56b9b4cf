"""From raw documents to packed training sequences, one stage after another.

Every stage takes all documents that the stage before it kept.  :func:`run` writes
each stage's result as Parquet under the folder named by ``spark.checkpoint.dir`` and
reads it back, so an interrupted executor never sets a finished stage back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adoptlens.llm.contamination import without_leaks
from adoptlens.llm.near_duplicates import keep_one_each
from adoptlens.llm.quality import quality_scores
from adoptlens.llm.queries import packing_places
from adoptlens.llm.repeated_passages import without_repeats
from adoptlens.llm.staging import staged


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model accepts; those without an id stay.

    Without usable labels there is no model, and nothing is rejected.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rejected = quality_scores(docs, labels, unlearned=1.0).where("predicted = 0").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_each(docs).select(docs.columns)


def repeats_removed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with repeated passages cut out after their first occurrence."""
    return (without_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def decontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's tokens in the training sequences."""
    return packing_places(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each),
    ("repeated passages", repeats_removed),
    ("benchmark decontamination", decontaminated),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

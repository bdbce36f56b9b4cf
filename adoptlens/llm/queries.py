"""The operators applied to the whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adoptlens.llm.byte_tokens import decoded, encoded
from adoptlens.llm.contamination import benchmark_leaks
from adoptlens.llm.main_text import main_text
from adoptlens.llm.near_duplicates import near_duplicates
from adoptlens.llm.packing import packed, token_pieces
from adoptlens.llm.quality import quality_scores
from adoptlens.llm.repeated_passages import without_repeats
from adoptlens.llm.similar_vectors import near_duplicate_vectors
from adoptlens.llm.tokens import token_counts
from adoptlens.llm.toxicity import toxicity_scores


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents whose five-word shingles overlap by 85 %."""
    return near_duplicates(_table(spark, data_dir, "documents"), percent=85)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts(_table(spark, data_dir, "documents"))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 1024 ids."""
    return packing_places(_table(spark, data_dir, "documents"))


def packing_places(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` with their sequences; the ids themselves as a checksum."""
    pieces = token_pieces(docs.select("doc_id", "text")).select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"))
    return packed(pieces)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones."""
    return quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones."""
    return toxicity_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(_table(spark, data_dir, "pages"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents, with passages that repeat left only where they occur first."""
    return without_repeats(_table(spark, data_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of embeddings with the same label."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def document_byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the bytes they decode to."""
    tokens = decoded(encoded(_table(spark, data_dir, "documents")))
    return tokens.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2("bytes", 256).alias("decoded_sha256"))

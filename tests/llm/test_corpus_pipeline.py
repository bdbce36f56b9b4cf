"""The corpus pipeline: what each stage drops, and that the end holds the rest."""

import corpus_pipeline
from adoptlens.llm.staging import staged


def test_stages_on_the_odd_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, kept = docs.columns, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        following = staged(stage(spark, kept, odd), "stage")
        assert following.columns == columns
        assert following.join(kept, "doc_id", "left_anti").where("doc_id is not null").count() == 0, name
        assert 0.7 * kept.count() < following.count() <= kept.count(), name
        kept = following
    places = corpus_pipeline.sequences(spark, kept, odd)
    assert places.select("doc_id").distinct().count() == kept.select("doc_id").distinct().count()


def test_no_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd)
        assert docs.count() == 0


def test_without_labels_no_document_is_rejected(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    spark.read.parquet(f"{odd}/labels.parquet").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.good_quality(spark, docs, str(tmp_path)).count() == docs.count()

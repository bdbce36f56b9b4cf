"""Quality and toxicity scores: held-out accuracy, restored words and odd rows.

The insults and the garbled texts are made up for the tests.
"""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from adoptlens.llm.quality import FEATURES, fit_additive, measures, quality_scores
from adoptlens.llm.toxicity import Reader, character_model, forms, restore, toxicity_scores


@pytest.mark.parametrize("scores, label, least", [(quality_scores, "quality", 0.98), (toxicity_scores, "toxic", 0.95)])
def test_held_out_accuracy(spark, sf01, scores, label, least):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    got = scores(docs, labels)
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    assert got.count() == docs.count()
    assert got.where("score is null or score < 0 or score > 1").count() == 0
    judged = got.join(labels, "doc_id").where("held_out")
    right, n = judged.agg(F.avg((F.col("predicted") == F.col(label)).cast("int")), F.count("*")).first()
    assert n > 500 and right >= least


@pytest.mark.parametrize("scores, label", [(quality_scores, "quality"), (toxicity_scores, "toxic")])
def test_odd_rows_and_labels(spark, scores, label):
    rows = [(i, f"some good words number {i} here", "x") for i in range(40)]
    rows += [(100, None, None), (101, "", "y"), (102, "z" * 50_000, "y"), (None, "no id", "y"), (1, "again", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([*((i, i % 2) for i in range(40)), (5, None), (6, 7), (999, 1), (None, 1)],
                                   f"doc_id long, {label} int")
    assert scores(docs, labels).where("score between 0 and 1").count() == len(rows)
    assert {r.score for r in scores(docs, labels.limit(0)).collect()} == {0.5}
    assert scores(docs.limit(0), labels).count() == 0


def test_held_out_labels_are_not_used(spark):
    docs = spark.createDataFrame([(i, "ab " * (i + 1)) for i in range(200)], "doc_id long, text string")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = docs.select("doc_id", (F.col("doc_id") > 100).cast("int").alias("quality"))
    changed = labels.withColumn("quality", F.when(held, 1 - F.col("quality")).otherwise(F.col("quality")))
    first, second = ({r.doc_id: r.score for r in quality_scores(docs, x).collect()} for x in (labels, changed))
    assert first == second


def test_pairs_learn_what_no_single_feature_tells():
    rng = np.random.default_rng(0)
    rows = rng.random((4000, 3)).astype(np.float32)
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)
    model = fit_additive(rows, labels)
    assert ((model.scores(rows) > 0.5) == labels).mean() > 0.95


def test_measures_of_plain_and_garbled_text():
    plain, garbled = (dict(zip(FEATURES, measures(t))) for t in (b"One two three, four.", b"ONE!! ONE!! ONE$$$ ONE$$$"))
    assert plain["symbols"] == 0 < garbled["symbols"] and plain["capitals"] < garbled["capitals"]
    assert measures(None) == measures(b" ") == [0.0] * len(FEATURES)


def test_disguised_words_are_restored(spark):
    model = character_model(spark.createDataFrame(
        [("you stupid loser, what an idiot you are in the world",)] * 50 + [(None,)], "text string"))
    for written, meant in {"1d1ot": "idiot", "s t u p i d": "stupid", "l00ser": "loser", "st.up.id": "stupid",
                           "stuuuupid": "stupid", "w0rld": "world"}.items():
        assert restore(written, model) == meant


def test_words_disguised_at_an_end_or_by_a_doubled_letter_are_restored(spark):
    model = character_model(spark.createDataFrame(
        [("you stupid loser, what an ass and idiot you are in the world",)] * 50, "text string"))
    for written, meant in {"$tupid": "stupid", "a$$": "ass", "@$$": "ass", "!diot": "idiot", "iddiot": "idiot",
                           "stuppid,": "stupid", "(idiot)": "idiot", "idiot!": "idiot"}.items():
        assert meant in forms(written, model), written
    for written in ("ídiot", "іdiot", "ｉｄｉｏｔ", "1dïot"):
        assert "idiot" in forms(written, model), written
    assert forms("world.", model) == ["world"] and forms("1998", model) == []
    assert "letter" in forms("letter", model)


@pytest.mark.parametrize("text", ["-" * 100_000 + "word", "*" * 100_000 + " a", "_ " * 100_000 + "word", "a." * 100_000 + "word",
                                  "A1b2C3d4e5+/" * 100_000])
def test_rows_of_marks_and_encoded_data_are_read_in_time(text):
    reader = Reader(np.zeros(27 ** 4, np.float32))
    begun = time.perf_counter()
    assert reader.read(text + " plain") >= reader.read("plain")
    assert time.perf_counter() - begun < 60

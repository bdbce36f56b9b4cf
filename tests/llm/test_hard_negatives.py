"""Mined negatives against a ranking of all rows for every anchor."""

import math

import numpy as np
import pytest

from adoptlens.llm import hard_negatives as module
from adoptlens.llm.hard_negatives import bit_planes, hard_negatives, scores


def plain(rows, every, positives, negatives):
    """Every anchor's rows ranked one by one."""
    rows = [(i, label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows]
    out = []
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, other)), i, its) for i, its, other in rows
                        if i != anchor and len(other) == len(vector))
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            near = [(i, -s) for s, i, its in ranked if its != label and 30 * -score <= -100 * s <= 90 * -score]
            out += [(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(near[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("width", [1, 7, 8, 19])
@pytest.mark.parametrize("low, high", [(-200, 200), (5, 6), (-2**40, 2**40), (3 * 2**30, 3 * 2**30 + 9)])
def test_scores_are_exact(width, low, high):
    rng = np.random.default_rng(1)
    anchors, others = rng.integers(low, high, (3, width)), rng.integers(low, high, (50, width))
    if high > 2**31:
        anchors = anchors >> 24
    planes = bit_planes((others - low).view(np.uint64), int(high - low).bit_length())
    assert scores(anchors, planes, low).tolist() == (anchors @ others.T).tolist()


@pytest.mark.parametrize("blocks", [(256, 16384), (3, 20)])
def test_negatives_of_all_anchors(spark, monkeypatch, blocks):
    monkeypatch.setattr(module, "ANCHORS", blocks[0])
    monkeypatch.setattr(module, "CANDIDATES", blocks[1])
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 12))
    rows = [(i, int(rng.choice([0, 0, 0, 1, 2, 3])), (centres[i % 4] + rng.normal(size=12) * 0.6).round(1).tolist())
            for i in range(300)]
    rows += [(i, 1, rows[i - 300][2]) for i in range(300, 320)]                     # equal vectors: ties
    rows += [(i, 2, [1.0, 0.5, 0.25][:2 + i % 2]) for i in range(320, 330)]          # other lengths
    odd = [(400, 1, None), (401, None, [1.0] * 12), (410, 1, []), (420, 1, [None] + [1.0] * 11),
           (430, 1, [math.nan] * 12), (440, 1, [math.inf] * 12), (None, 1, [9.0] * 12), rows[10], rows[20]]
    table = spark.createDataFrame([(*row, 0) for row in rows + odd],
                                  "key long, kind int, vector array<double>, label int").repartition(5)
    got = hard_negatives(table, "key", "vector", "kind", every=10, positives=3, negatives=4)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = plain(rows, 10, 3, 4)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 100


def test_nothing_to_mine(spark):
    kind = "vec_id long, embedding array<float>, label string"
    assert hard_negatives(spark.createDataFrame([], kind)).count() == 0
    assert hard_negatives(spark.createDataFrame([(0, [1.0], "a"), (1, [1.0], "b")], kind)).count() == 0
    assert hard_negatives(spark.createDataFrame([(0, [0.0], "a"), (1, [0.0], "a"), (2, [0.0], "b")], kind)).count() == 1

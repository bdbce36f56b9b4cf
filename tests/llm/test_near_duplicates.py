"""Near-duplicate documents against all pairs, on rows made for the test."""

import random

import pytest
from pyspark.sql import functions as F

from adoptlens.llm.near_duplicates import keep_one_each, matches_needed, near_duplicates


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def by_all_pairs(rows, percent):
    sets = [shingle_set(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    lowest = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            lowest[find(i)] = min(lowest.get(find(i), key), key)
    return sorted((key, len(s), lowest.get(find(i))) for i, ((key, _), s) in enumerate(zip(rows, sets)) if key is not None)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.choice([3, 5, 40, 200]))
        texts.append(base)
        for _ in range(rng.choice([0, 1, 6])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(copy)
    rows = [(1000 - i, " ".join(words)) for i, words in enumerate(texts)]
    rows += [(i, rows[0][1].upper()) for i in range(2000, 2030)]
    rows += [(3000, None), (3001, ""), (3002, " \n\t"), (3003, "x" * 100_000), (3004, "a b " * 30_000)]
    return rows + [rows[5], rows[5], (None, rows[0][1]), (None, None)]


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_all_pairs(spark, rows, percent):
    docs = spark.createDataFrame([(*r, "same", 1) for r in rows], "doc_id long, text string, class_id string, id int")
    got = near_duplicates(docs, percent=percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    found = got.collect()
    assert len(found) == len(rows)
    assert sorted(tuple(r)[:3] for r in found if r.doc_id is not None) == by_all_pairs(rows, percent)
    assert all(r.kept == (r.doc_id is not None and r.doc_id == r.component_id) for r in found)


def test_one_document_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit("own column"))
    stays = keep_one_each(docs)
    assert stays.columns == docs.columns
    ids = [r.doc_id for r in stays.collect() if r.doc_id is not None]
    assert sorted(ids) == sorted({key for key, _, lowest in by_all_pairs(rows, 80) if key == lowest})


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pruning_needs_more_matches_for_more_similar_texts():
    strict, loose = matches_needed(0.9, 1e-6), matches_needed(0.5, 1e-6)
    assert all(a > b for a, b in zip(strict, loose)) and strict == sorted(strict)

"""Benchmark leaks and repeated passages, on texts made for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adoptlens.llm import contamination
from adoptlens.llm.contamination import ItemIndex, benchmark_leaks, without_leaks
from adoptlens.llm.shingles import shingle_hashes, word_hashes
from adoptlens.llm.repeated_passages import units, without_repeats

RNG = random.Random(7)
VOCABULARY = [f"{a}{b}{c}" for a in "bdfgklmn" for b in "aeiou" for c in ("", "ra", "ti", "sol", "n")]


def prose(words, rng=RNG):
    out = [rng.choice(VOCABULARY) for _ in range(words)]
    for i in range(0, words, 9):
        out[i] = out[i].capitalize()
        out[i - 1] += "."
    return " ".join(out)


@pytest.fixture(scope="module")
def items():
    return [(k, prose(n)) for k, n in enumerate([5, 9, 20, 40, 70, 300])] + [(50, "two words"), (51, None), (52, "")]


def test_leaks_are_found_and_clean_documents_are_not(spark, items):
    docs, want = [], set()
    for k in range(120):
        text = prose(RNG.choice([0, 3, 60, 400]))
        if k % 3 == 0:
            item, passage = items[k // 3 % 6]
            words = passage.split()
            if k % 2 and len(words) > 60:
                words[len(words) // 3] = "changed"
            text = f"{text} {'  '.join(words).upper()}\n{prose(30)}"
            want.add((k, item))
        docs.append((k, text, "own"))
    docs += [(500, None, ""), (501, "", ""), (502, "two words", "")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = benchmark_leaks(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want
    assert got.where("similarity < 0.8 or similarity > 1").count() == 0
    clean = without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == docs.count() - len({d for d, _ in want})


def test_leak_in_a_very_long_document(spark, items):
    text = " ".join([prose(90_000), items[3][1], prose(50_000)])
    got = benchmark_leaks(spark.createDataFrame([(1, text)], "doc_id long, text string"),
                          spark.createDataFrame(items, "item_id int, text string")).collect()
    assert [(r.item_id, r.first_word, r.n_words) for r in got] == [(3, 90_000, 40)]


@pytest.mark.parametrize("size", [55, 100, 200, 500, 1000])
def test_items_with_a_replaced_phrase_are_found(size):
    rng = random.Random(size)
    texts = [[f"w{rng.randrange(10**9)}" for _ in range(size)] for _ in range(40)]
    index = ItemIndex(pa.array(range(40)), [" ".join(t) for t in texts], 5, 0.8)
    replaced = (size - 4) // 9 - 4  # the most that leaves a similarity of 0.8
    for number, words in enumerate(texts):
        at = size // 2 - replaced // 2 + rng.randint(-size // 20, size // 20)
        words = [*words[:at], *(f"new{i}" for i in range(replaced)), *words[at + replaced:]]
        before = [f"b{i}" for i in range(rng.randrange(200))]
        found = word_hashes(" ".join([*before, *words, "after", "it"]).encode())
        assert list(index.hits(found, np.array([len(found)]))) == [(0, number)]


@pytest.mark.parametrize("size", [4, 255, 256, 700])
def test_fingerprints_hold_the_majority_of_every_bit(size):
    words = np.random.default_rng(size).integers(0, 1 << 64, 2_500, np.uint64)
    words[:1_200] |= np.uint64(0xFF << 20)  # bits that all words of a window have
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1)
    want = [np.packbits(bits[at:at + size].sum(0) > size // 2).view(np.uint64)[0] for at in range(0, 2_501 - size, 3)]
    assert contamination.fingerprints(words, size, 3).tolist() == want


def test_passages_without_a_common_shingle_are_not_compared_further(monkeypatch):
    index = ItemIndex(pa.array([0]), ["one two three four five six seven eight"], 5, 0.8)
    near, other = (shingle_hashes(word_hashes(text), 5) for text in (
        b"one two three four five six seven eight", b"eight seven six five four three two one"))
    assert index._similarity(0, near) == 1.0
    monkeypatch.setattr(np, "isin", lambda *_, **__: pytest.fail("compared in full"))
    assert index._similarity(0, other) == 0.0


def test_similarity_depends_on_neither_repeated_items_nor_blocks(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"w{rng.randrange(10**9)}" for _ in range(55)]
    changed = [*words[:27], "changed", *words[28:]]
    shared = " ".join([*words[:12], *(f"other{i}" for i in range(30))])
    docs = spark.createDataFrame([(1, " ".join(changed))], "doc_id long, text string")
    once, twice = ([(k, " ".join(words)) for k in range(n)] for n in (1, 2))

    def similarities(items):
        return {r.item_id: r.similarity for r in
                benchmark_leaks(docs, spark.createDataFrame(items, "item_id int, text string").coalesce(1)).collect()}

    assert similarities(once) == {0: pytest.approx(46 / 56)}
    assert similarities(twice) == {0: pytest.approx(46 / 56), 1: pytest.approx(46 / 56)}
    whole = similarities([*once, (5, shared)])
    monkeypatch.setattr(contamination, "ITEM_WORDS", 10)
    assert similarities([*once, (5, shared)]) == whole != {}


def test_empty_benchmark(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    assert benchmark_leaks(docs, spark.createDataFrame([], "item_id int, text string")).count() == 0


def test_repeated_passages_stay_once(spark):
    passage = prose(60)
    rows = [(k, f"{prose(20).lower()} {passage if k % 2 else ''} {prose(25).lower()}\n{prose(30)}") for k in range(30)]
    rows += [(100, None), (101, ""), (102, "short"), (103, "short"), (7, rows[7][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("removed", F.lit(1)).withColumn("row_key", F.lit(2))
    got = without_repeats(docs).collect()
    assert len(got) == len(rows) and got[0].__fields__ == ["doc_id", "text", "row_key", "removed"]
    original = dict(rows)
    assert [r.doc_id for r in got if r.text and passage in r.text] == [1]
    for r in got:
        text, spans = original[r.doc_id], r.removed
        assert bool(spans) == (r.doc_id % 2 == 1 and 1 < r.doc_id < 30 or r.doc_id == 103)
        if text is not None:
            edges = [0, *(x for s in spans for x in (s.start, s.end)), len(text)]
            assert r.text == "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def test_each_line_stays_once_however_short(spark):
    rng = random.Random(17)
    shared = [" ".join(rng.choice(VOCABULARY) for _ in range(rng.randint(1, 30))) for _ in range(60)] + ["}", "* * *"]
    texts = []
    for _ in range(80):
        lines = [rng.choice(shared) if rng.random() < 0.5 else f"own {rng.randrange(10**9)} {rng.randrange(10**9)}"
                 for _ in range(rng.randint(1, 12))]
        texts.append("\n".join(rng.choice([line, line.upper(), f"  {line} "]) for line in lines))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in without_repeats(docs).collect()}
    seen = set()
    for number, text in enumerate(texts):
        left = []
        for line in (" ".join(line.split()).lower() for line in text.split("\n")):
            if line not in seen:
                left.append(line)
            seen.add(line)
        assert [" ".join(line.split()).lower() for line in got[number].text.split("\n") if line.strip()] == left
        edges = [0, *(x for s in got[number].removed for x in (s.start, s.end)), len(text)]
        assert got[number].text == "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def test_runs_without_marks_or_capitals_hold_a_passage():
    rng = random.Random(11)

    def plain(words):
        return " ".join(rng.choice(VOCABULARY) for _ in range(words))

    for _ in range(300):
        run = plain(50)
        first, second = (units(f"{plain(40)} {run} {plain(40)}".encode(), 25)[0] for _ in range(2))
        assert np.intersect1d(first, second).size


def test_repeats_within_one_document(spark):
    line = "É" + prose(40)
    got = without_repeats(spark.createDataFrame([(1, "\n".join(["é ü", line, line, line, "end"]))], "doc_id long, text string"))
    assert got.first().text == f"é ü\n{line}\nend"
    assert got.limit(0).count() == without_repeats(got.limit(0)).count() == 0

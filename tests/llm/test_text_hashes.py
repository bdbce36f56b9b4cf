"""Word and shingle hashes, and connected components, against plain Python."""

import numpy as np
from hypothesis import given, settings, strategies as st

from adoptlens.llm import shingles
from adoptlens.llm.components import connected_components


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["a", "B", "bb", "é", "\x1c", " ", "\n", "\t\t", "x" * 40]), max_size=60).map("".join))
def test_equal_hashes_mean_equal_words(text):
    data = text.encode()
    words = data.lower().split()
    hashes, starts, ends = shingles.located_words(data)
    assert [data[a:b].lower() for a, b in zip(starts, ends)] == words
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))


def test_long_texts_are_cut_between_words(monkeypatch):
    text = " ".join(["word", "x" * 500, "end"] * 50).encode()
    whole = shingles.word_hashes(text)
    monkeypatch.setattr(shingles, "_PIECE", 64)
    assert (shingles.word_hashes(text) == whole).all() and len(whole) == 150


def test_short_and_empty_texts():
    assert len(shingles.shingle_set(None, 5)) == len(shingles.shingle_set(b" \n", 5)) == 0
    assert len(shingles.shingle_set(b"one two", 5)) == 1
    assert shingles.shingle_set(b"one two", 5) == shingles.shingle_set(b" ONE\ntwo ", 5)


def test_components_match_union_find(spark):
    rng = np.random.default_rng(0)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 400, (300, 2))]
    links += [(1000, k) for k in range(1001, 1300)] + [(k, k + 1) for k in range(2000, 2040)] + [(5, 5), (None, 7)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: find(x) for x in root if find(x) != x}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0

"""Runs of repeated words against a search of every period."""

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from adoptlens.llm.repetitions import lyndon_lengths, repetitions, word_runs


def plain_runs(words, least, times):
    """All runs, by trying every period at every place."""
    found = set()
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(words[i] == words[i + d] for i in range(start, start + length - d)) for d in range(1, period))
            if end > start and length >= max(least, times * period) and not smaller:
                found.add((start, length, period))
            start = max(end, start + 1)
    return found


@settings(max_examples=300, deadline=None)
@given(letters=st.lists(st.integers(0, 3), min_size=1, max_size=30))
def test_longest_lyndon_words(letters):
    want = []
    for i in range(len(letters)):
        end = i + 1
        while end < len(letters) and letters[i:] < letters[end:]:
            end += 1
        want.append(end - i)
    assert lyndon_lengths(letters) == want


repeated = st.lists(st.tuples(st.lists(st.sampled_from("abcd"), min_size=1, max_size=5), st.integers(1, 6)), max_size=6)


def joined(parts):
    return [word for part, times in parts for word in part * times]


@settings(max_examples=200, deadline=None)
@given(parts=repeated)
@pytest.mark.parametrize("least, times", [(6, 4), (3, 3)])
def test_all_runs_are_found(parts, least, times):
    words = joined(parts)
    if words:
        assert repetitions(np.array([ord(w) for w in words]), least, times) == plain_runs(words, least, times)


def test_runs_of_texts(spark):
    rng = np.random.default_rng(5)
    texts = []
    for _ in range(60):
        words = [str(w) for w in rng.integers(0, 40, 80)]
        for _ in range(3):
            start, period = int(rng.integers(0, len(words))), int(rng.integers(1, 9))
            words[start:start] = words[start:start + period] * int(rng.integers(2, 7))
        texts.append(" \t\n"[int(rng.integers(3))].join(words))
    texts += [None, "", " \n", "a " * 20_000, "           ", texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumnRenamed("doc_id", "runs")
    got = word_runs(docs, "runs").toDF("doc_id", "runs", "collapsed").orderBy("doc_id").collect()
    for row, text in zip(got, texts, strict=True):
        # The six characters of ASCII white space end a word; others, such as a hard space, do not.
        words = [w.decode() for w in (text or "").encode().split()]
        want = {(0, 20_000, 1)} if len(words) == 20_000 else plain_runs(words, 6, 4)
        assert [tuple(run) for run in row.runs] == sorted(want, key=lambda run: (run[0], run[2]))
        left_out = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in left_out)
    assert word_runs(docs.limit(0), "runs").count() == 0
    with pytest.raises(ValueError, match="three periods"):
        word_runs(docs, "runs", least_periods=2)

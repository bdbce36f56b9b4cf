"""Token ids against the tokenizer itself, and packing as an exact round trip."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from adoptlens.llm.packing import bin_completion, packed, token_pieces
from adoptlens.llm.tokens import Encoder, token_counts, tokenizer_text

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

PARTS = ["a", "word", " ", "  ", "\n", "'s", "<|endoftext|>", "<|end", "12", "é", "日本", "!?", "\t ", "\x1c", "😀"]


@pytest.fixture(scope="module")
def definition():
    return tokenizer_text()


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=120).map("".join))
def test_spliced_chunks_equal_the_whole(text):
    encoder = _small()
    assert encoder.ids(text) == encoder.direct(text)


_made = []


def _small():
    if not _made:
        _made.append(Encoder(tokenizer_text(), chunk=60, overlap=4))
    return _made[0]


def test_texts_without_a_common_boundary(definition):
    encoder = Encoder(definition, chunk=100, overlap=4)
    for text in ("x" * 2_000, " " * 2_000 + "a", "a " * 1_000, "<|endoftext|>" * 200):
        assert encoder.ids(text) == encoder.direct(text)


def test_counts(spark, definition):
    texts = [None, "", "plain words", "a<|endoftext|>b", "é" * 10, "long text " * 9_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    encoder = Encoder(definition)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(docs).collect()}
    sizes = [len(encoder.direct(t or "")) // 4 for t in texts]
    assert got == {i: (len((t or "").encode()), n, n > 1024) for i, (t, n) in enumerate(zip(texts, sizes))}


def best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - length)
    return len(rooms)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 60), max_size=60))
def test_search_places_everything_and_is_no_worse_than_best_fit(lengths):
    plan = bin_completion(dict(Counter(lengths)), 60)
    placed = Counter()
    for times, filling in plan:
        assert sum(filling) <= 60
        for length in filling:
            placed[length] += times
    assert placed == Counter(lengths)
    assert sum(times for times, _ in plan) <= best_fit(lengths, 60)


def test_search_finds_the_optimum_that_best_fit_misses():
    lengths = [6, 5, 5, 4, 4, 3, 3]  # best fit opens a fourth sequence of 10
    assert sum(times for times, _ in bin_completion(dict(Counter(lengths)), 10)) == 3


@pytest.mark.parametrize("counts", [{1: 1_000_000}, {1: 3_000, 2: 3_000}, {2: 5_000, 1: 1}, {600: 10, 1: 9_000, 2: 40}])
def test_very_short_documents_fill_whole_sequences(counts):
    plan = bin_completion(counts, 1024)
    placed = Counter()
    for times, filling in plan:
        assert sum(filling) <= 1024
        placed.update({length: times * n for length, n in Counter(filling).items()})
    assert placed == counts
    assert sum(times for times, _ in plan) == -(-sum(n * k for n, k in counts.items()) // 1024)


def test_pieces_and_sequences_give_back_the_documents(spark, definition):
    rng = random.Random(1)
    texts = [None, "", *(" ".join(rng.choices(["some", "words", "here"], k=rng.choice([1, 50, 700, 3_000])))
                         for _ in range(60)), *["same text"] * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "rank")
    pieces = token_pieces(docs, "rank")
    got = packed(pieces.selectExpr("*", "cast(length(ids) / 4 as int) length")).collect()
    encoder = Encoder(definition)
    by_document, by_sequence = defaultdict(dict), defaultdict(dict)
    for r in got:
        by_document[r["rank"]][r.piece] = (r.start, np.frombuffer(r.ids, "<u4"))
        by_sequence[r.sequence_id][r.offset] = r.length
    for i, text in enumerate(texts):
        parts = [by_document[i][k] for k in range(len(by_document[i]))]
        ids = np.concatenate([p for _, p in parts])
        assert ids.tobytes() == encoder.direct(text or "") + np.array([2], "<u4").tobytes()
        assert [start for start, _ in parts] == np.cumsum([0, *(len(p) for _, p in parts)])[:-1].tolist()
        assert all(len(p) == 1024 for _, p in parts[1:])
    for places in by_sequence.values():
        end = 0
        for offset in sorted(places):
            assert offset == end
            end += places[offset]
        assert end <= 1024
    assert len(by_sequence) <= best_fit([r.length for r in got], 1024)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts(docs).count() == 0
    assert packed(token_pieces(docs).selectExpr("*", "cast(length(ids) / 4 as int) length")).count() == 0

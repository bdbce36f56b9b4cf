"""Texts encoded by a rank table and decoded again, against the library on the whole text."""

import base64
import os

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from adoptlens.llm.byte_tokens import RankCodec, decoded, encoded, rank_table
from adoptlens.llm.tokens import PARTS


@pytest.fixture(scope="module")
def table():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return rank_table()


@pytest.fixture(scope="module")
def whole(table):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, table.splitlines())}
    return tiktoken.Encoding("whole", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def short(table):
    """A codec that cuts texts wherever it may."""
    return RankCodec(table, chunk=1)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from("ab'st1 2\n\t 　\x1c\u0085-é漢😀"), max_size=40))
def test_cut_texts_get_the_ids_of_the_whole(short, whole, text):
    ids = np.frombuffer(short.encode(text), "<u4").tolist()
    assert ids == whole.encode_ordinary(text)
    assert short.decode(short.encode(text)) == text.encode()


@pytest.mark.parametrize("blank", [" ", "\n", "　"])
@pytest.mark.parametrize("after", ["", "x", "1", "'s"])
def test_long_white_space(short, whole, blank, after):
    text = "word" + blank * 20_000 + after
    assert np.frombuffer(short.encode(text), "<u4").tolist() == whole.encode_ordinary(text)
    longer = "word" + blank * 2_000_000 + after  # too long for the split pattern itself
    assert short.decode(short.encode(longer)) == longer.encode()


def test_long_text_without_white_space(short, whole):
    text = "ab1-" * 100_000
    assert np.frombuffer(short.encode(text), "<u4").tolist() == whole.encode_ordinary(text)


def test_tables_with_odd_rows(spark, whole):
    texts = ["Some words, <|endoftext|> too.", None, "", "a\x00b", "a\x00b", "x " * 100_000]
    docs = spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)], "key int, text string, ids string")
    got = decoded(encoded(docs, "key")).orderBy("key").collect()
    assert got[0].asDict().keys() == {"key", "n_tokens", "ids", "bytes"}
    for row, text in zip(got, texts, strict=True):
        assert row.n_tokens == len(whole.encode_ordinary(text or "")) == len(row.ids) // 4
        assert row.bytes == (text or "").encode()
    assert encoded(docs.limit(0), "key").count() == 0
    assert decoded(docs.select("key", F.lit(None).cast("binary").alias("ids"))).first().bytes is None

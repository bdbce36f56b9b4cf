"""Texts to the ids of a byte-level rank table, and ids back to bytes."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from adoptlens.llm.tokens import PARTS

#: About so many characters of a long text are encoded at a time.
CHUNK = 1 << 16
#: A text can be cut where white space follows something else: no part of the split
#: pattern holds white space after another character, or looks back.
SAFE = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")
#: White space that is too long for the split pattern, which keeps a way back for each character.
BLANK = regex.compile(r"\p{White_Space}{10000,}+")


def rank_table(path: str | None = None) -> bytes:
    """The rank file at ``path``, or ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


class RankCodec:
    """Encodes texts by the ranks of a table, each match of the split pattern by itself,
    and decodes ids to bytes.  There are no special tokens."""

    def __init__(self, table: bytes, pattern: str = PARTS, chunk: int = CHUNK):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, table.splitlines()) if token}
        self.split = tiktoken.Encoding("parts", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("one part", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.chunk = chunk

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian 32-bit words."""
        if len(text) <= self.chunk:
            return self._ids(self.split, text)
        return b"".join(self._long(text))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for; they need not be valid UTF-8."""
        return self.split.decode_bytes(np.frombuffer(ids, "<u4").tolist())

    @staticmethod
    def _ids(encoding, text: str) -> bytes:
        return encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()

    def _long(self, text: str) -> Iterator[bytes]:
        start = 0
        for blank in BLANK.finditer(text):
            yield from self._chunks(text, start, blank.start())
            # Before other text the last character is not part of the white space's match.
            start = blank.end() - (blank.end() < len(text))
            yield self._ids(self.whole, text[blank.start():start])
        yield from self._chunks(text, start, len(text))

    def _chunks(self, text: str, start: int, end: int) -> Iterator[bytes]:
        while start < end:
            cut = SAFE.search(text, start + self.chunk, end) if end - start > self.chunk else None
            stop = cut.start() if cut else end
            yield self._ids(self.split, text[start:stop])
            start = stop


@lru_cache(maxsize=2)
def codec(table: bytes) -> RankCodec:
    """One codec per worker and table."""
    return RankCodec(table)


def encoded(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, ranks: str | None = None) -> DataFrame:
    """The token ids of every text.

    Returns per row of ``docs`` the id column, ``n_tokens`` and ``ids``: the ids of the
    whole text as one binary value of little-endian unsigned 32-bit integers.  A NULL
    text counts as empty and has no ids; repeated rows stay repeated and other columns
    are ignored.

    ``ranks`` is the path of a rank file on the submitting machine; executors get it by
    broadcast (under a megabyte, whatever the data).  Long texts are cut before white
    space, where the split pattern cannot reach across, and encoded piece by piece, so a
    task holds the ids of one text only.
    """
    table = docs.sparkSession.sparkContext.broadcast(rank_table(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(table.value).encode
        for batch in batches:
            for part in _slices(batch):
                ids = [encode(text.as_py() or "") for text in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=["id", "n_tokens", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_tokens long, ids binary").withColumnRenamed("id", id_col)


def decoded(tokens: DataFrame, ids_col: str = "ids", out: str = "bytes", *, ranks: str | None = None) -> DataFrame:
    """``tokens`` with the bytes that its ids stand for in a new binary column ``out``.

    ``ids_col`` holds ids as :func:`encoded` gives them.  NULL stays NULL and no ids give
    no bytes.  An id that the table lacks, or a value that is no sequence of 32-bit
    words, ends the job with an error.
    """
    table = tokens.sparkSession.sparkContext.broadcast(rank_table(ranks))
    names = [*tokens.columns, out]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = codec(table.value).decode
        place = names.index(ids_col)
        for batch in batches:
            for part in _slices(batch):
                texts = [None if ids is None else decode(ids) for ids in part.column(place).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=names)

    schema = tokens.withColumn(out, F.lit(None).cast("binary")).schema
    return tokens.mapInArrow(run, schema)


def _slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """A batch in parts of a few rows, so that results leave a task in small portions."""
    return (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))

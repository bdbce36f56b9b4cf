"""Token ids and token counts of whole texts, huge ones included."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Characters of one chunk of a huge text, and by how many neighbours first overlap.
CHUNK, OVERLAP = 1 << 15, 256
#: How byte-level definitions split a text into parts, each of which gets ids of its own.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_text(path: str | None = None) -> str:
    """The definition of a tokenizer: ``path`` or ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Ids that a ``tokenizers`` definition gives to texts, as little-endian 32-bit words.

    Special strings inside a text are handled as the definition says, and no
    begin, end or padding token is added.
    """

    def __init__(self, definition: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        parts = json.loads(definition)
        self.margin = 2 + max((len(x["content"]) for x in parts["added_tokens"]), default=0)
        self.merger = _merger(parts)

    def ids(self, text: str) -> bytes:
        """The ids of a whole text."""
        if len(text) > self.chunk:
            return b"".join(self._spliced(text))
        if self.merger:
            return self.merger.encode_to_numpy(text, allowed_special="all").tobytes()
        return self.direct(text)

    def direct(self, text: str) -> bytes:
        """The ids of a text encoded in one go."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _chunk(self, text: str, start: int, end: int) -> tuple[np.ndarray, dict[int, int]]:
        """The ids of ``text[start:end]``, and the first token of each part by its place in the text."""
        found = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        words = np.array([-1 if w is None else w for w in found.word_ids], np.int64)
        firsts = np.flatnonzero(np.diff(words, prepend=-2))
        offsets = found.offsets
        return np.array(found.ids, "<u4"), {start + offsets[i][0]: int(i) for i in firsts}

    def _spliced(self, text: str) -> Iterator[bytes]:
        """Ids of a huge text from overlapping chunks.

        Where a part of the text begins in both of two overlapping chunks, their
        ids agree with the whole text's: what precedes was split with its true
        beginning and with enough text after it, and what follows does not depend
        on what precedes.  The ids are spliced there.  If two chunks have no such
        place in common, as inside one very long word, the overlap is doubled.
        """
        start, end = 0, min(len(text), self.chunk)
        ids, parts = self._chunk(text, start, end)
        overlap = self.overlap
        while end < len(text):
            again = max(start, end - overlap)
            until = min(len(text), again + max(self.chunk, 2 * overlap))
            next_ids, next_parts = self._chunk(text, again, until)
            if again == start:  # the overlap has grown over the whole chunk
                ids, parts, end, overlap = next_ids, next_parts, until, self.overlap if end < until else overlap * 2
                continue
            common = [p for p in next_parts if again < p <= end - self.margin and p in parts]
            if not common:
                overlap *= 2
                continue
            cut = max(common)
            yield ids[:parts[cut]].tobytes()
            skipped = next_parts[cut]
            ids = next_ids[skipped:]
            parts = {p: i - skipped for p, i in next_parts.items() if p >= cut}
            start, end, overlap = cut, until, self.overlap
        yield ids.tobytes()


def _merger(parts: dict):
    """The same encoding as a ``tiktoken`` table, which is several times as fast.

    None where the definition is no plain byte-level one whose ids follow its
    merges, which such a table takes for granted.
    """
    split, model, added = parts["pre_tokenizer"] or {}, parts["model"], parts["added_tokens"]
    if (split.get("type") != "ByteLevel" or not split.get("use_regex", True) or split.get("add_prefix_space")
            or parts["normalizer"] or model.get("type", "BPE") != "BPE" or model.get("ignore_merges")
            or any(x["lstrip"] or x["rstrip"] or x["single_word"] for x in added)):
        return None
    import tiktoken

    special = {x["content"]: x["id"] for x in added}
    # Printable bytes stand for themselves, the others for the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in model["vocab"].items() if token not in special}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged) or len(ranks) != 256 + len(merged):
        return None
    return tiktoken.Encoding("byte_level", pat_str=PARTS, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder per worker and definition."""
    return Encoder(definition)


def token_counter(definition) -> Callable:
    """Rows of ``id, text`` to the byte and token counts; ``definition`` is a broadcast variable."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value)
        for batch in batches:
            texts = (x.as_py() or "" for x in batch.column("text"))
            sizes = [(len(text.encode()), len(encode.ids(text)) // 4) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array([x[i] for x in sizes], pa.int64()) for i in (0, 1))],
                names=["id", "n_bytes", "n_tokens"])

    return run


def token_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                 tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every text.

    Returns per row of ``docs``: the id column, ``n_bytes`` (of the text in
    UTF-8), ``n_tokens`` as the tokenizer gives them for the whole text, and
    ``over_limit`` (more than ``limit`` tokens).  NULL texts count as empty: no
    bytes, no tokens.  Other columns are ignored; repeated rows stay repeated.

    ``tokenizer`` is the path of a ``tokenizers`` definition on the submitting
    machine; executors get its text by broadcast (some MB, whatever the data).
    Texts of more than ``CHUNK`` characters are encoded in overlapping chunks and
    spliced (:meth:`Encoder._spliced`), so a task holds the ids of one text only.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(token_counter(definition), f"id {kind}, n_bytes long, n_tokens long")
            .withColumnRenamed("id", id_col)
            .withColumn("over_limit", F.col("n_tokens") > limit))

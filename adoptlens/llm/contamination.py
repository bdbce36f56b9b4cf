"""Documents that contain benchmark items, by SimHash windows of the items' size."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from adoptlens.llm.shingles import shingle_hashes, word_hashes
from adoptlens.llm.staging import staged

#: Bits that two fingerprints may differ in.  Fingerprints are cut into four blocks of
#: 16 bits; of two within this radius, one block differs in at most one bit.
RADIUS = 7
BLOCKS, BLOCK_BITS = 4, 16
#: Words of benchmark items that one pass over the documents looks for.
ITEM_WORDS = 2_000_000
#: Words that are fingerprinted together, and those of them whose bits are counted at a time.
RUN, PART = 1 << 16, 1 << 10


def fingerprints(words: np.ndarray, size: int, stride: int) -> np.ndarray:
    """The SimHash of every ``stride``-th window of ``size`` words.

    Each bit is the majority of that bit over the window's word hashes, so windows
    with most words in common have fingerprints with most bits in common.
    """
    return _majorities(_bit_sums(words, size), size, stride)


def _bit_sums(words: np.ndarray, longest: int) -> np.ndarray:
    """Running counts of each bit, for windows of up to ``longest`` words.

    Several counts are added as one number: eight of 8 bits, or four of 16 bits if there
    are longer windows.  The counts run over, but the difference of two rows is right as
    long as the words between them can be counted in so many bits.
    """
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1)
    bits = bits.astype(np.uint8 if longest < 1 << 8 else np.uint16, copy=False).view(np.uint64)
    sums = np.zeros((len(words) + 1, bits.shape[1]), np.uint64)
    for start in range(0, len(words), PART):
        part = sums[start + 1:start + 1 + PART]
        np.cumsum(bits[start:start + PART], axis=0, out=part)
        part += sums[start]
    return sums


def _majorities(sums: np.ndarray, size: int, stride: int) -> np.ndarray:
    counts = (sums[size::stride] - sums[:-size:stride]).view(np.uint8 if sums.shape[1] == 8 else np.uint16)
    return np.packbits(counts > size // 2, axis=1).view(np.uint64).ravel()


def _longest_window(most: float) -> int:
    """The longest of a fixed row of window lengths within ``most`` words."""
    size = 4
    while (longer := size + size // 4) <= min(most, 50_000):
        size = longer
    return size


def window_sizes(item_words: int, words: int, least: float) -> set[int]:
    """The windows for an item: one of up to four fifths of it, and one that changes leave whole.

    Each changed place takes at least ``words - 1`` shingles from the item and adds as
    many, so a similarity of ``least`` limits the number of places.  The longest run of
    words between them then holds a whole window, wherever the windows begin.
    """
    shingles = item_words - words + 1
    changes = int(shingles * (1 - least) / (1 + least) / max(words - 1, 1))
    unchanged = -int(-least * shingles // (changes + 1)) + words - 1
    return {_longest_window(item_words * 4 // 5), _longest_window(unchanged * 4 // 5)}


class _Windows:
    """The fingerprints of all items that share a window size, with a table for each block."""

    def __init__(self, size: int, items: list[tuple[int, np.ndarray]]):
        self.size, self.stride = size, size // 4 + 1
        prints = [fingerprints(words, size, 1) for _, words in items]
        self.prints = np.concatenate(prints)
        self.item = np.repeat([number for number, _ in items], [len(x) for x in prints])
        self.offset = np.concatenate([np.arange(len(x)) for x in prints])
        near = np.array([0, *(1 << b for b in range(BLOCK_BITS))], np.uint64)
        self.tables = []
        for block in range(BLOCKS):
            keys = (_block(self.prints, block)[:, None] ^ near).ravel()
            order = np.argsort(keys, kind="stable")
            starts = np.searchsorted(keys[order], np.arange((1 << BLOCK_BITS) + 1, dtype=np.uint64))
            self.tables.append((starts, (order // len(near)).astype(np.int32)))

    def near(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a document's and an item's fingerprint within the radius."""
        pairs = []
        for block, (starts, postings) in enumerate(self.tables):
            keys = _block(found, block).astype(np.int64)
            first, count = starts[keys], starts[keys + 1] - starts[keys]
            at = np.repeat(np.arange(len(found)), count)
            entry = postings[np.repeat(first + count - np.cumsum(count), count) + np.arange(len(at))]
            close = np.bitwise_count(found[at] ^ self.prints[entry]) <= RADIUS
            pairs.append(at[close] * len(self.prints) + entry[close])
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.prints))


def _block(prints: np.ndarray, block: int) -> np.ndarray:
    return (prints >> np.uint64(BLOCK_BITS * block)) & np.uint64((1 << BLOCK_BITS) - 1)


class ItemIndex:
    """Benchmark items, ready to be looked for in runs of words.

    A shingle weighs 1 divided by the number of different items it occurs in, so wording
    that many items share says little about any of them.  What a passage has besides an
    item's shingles weighs as much as these do on average.
    """

    def __init__(self, ids: pa.Array, texts: Iterable[str | None], words: int, least: float):
        self.ids, self.words, self.least = ids, words, least
        hashes = [word_hashes((text or "").encode()) for text in texts]
        self.lengths = np.array([len(h) for h in hashes], np.int64)
        self.shingles = [np.unique(shingle_hashes(h, words)) for h in hashes]
        self.weights = [np.ones(len(s)) for s in self.shingles]
        groups = defaultdict(list)
        for number, h in enumerate(hashes):
            if len(h) >= words:
                for size in window_sizes(len(h), words, least):
                    groups[size].append((number, h))
        self.groups = [_Windows(size, items) for size, items in groups.items()]
        self.longest = int(self.lengths.max(initial=0))
        self.longest_window = max(groups, default=0)

    def weigh(self, shared: np.ndarray, counts: np.ndarray) -> None:
        """Take in how many items hold each of the ``shared`` shingles (ascending); others are in one only."""
        for own, weights in zip(self.shingles, self.weights):
            at = np.searchsorted(shared, own)
            found = at < len(shared)
            found[found] = shared[at[found]] == own[found]
            weights[found] = 1 / counts[at[found]]

    def _similarity(self, item: int, shingles: np.ndarray) -> float:
        own, weights = self.shingles[item], self.weights[item]
        # Most passages with a near fingerprint have nothing in common with the item.
        if not (own.take(own.searchsorted(shingles), mode="clip") == shingles).any():
            return 0.0
        other = np.unique(shingles)
        common = np.isin(own, other, assume_unique=True)
        total = weights.sum()
        return float(weights[common].sum() / (total + (len(other) - common.sum()) * total / len(own)))

    def hits(self, words: np.ndarray, ends: np.ndarray) -> dict[tuple[int, int], tuple[float, int]]:
        """The best match of each document and item: similarity and first word.

        ``words`` are those of several documents, which end at ``ends``.
        """
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for start in range(0, len(words), RUN):
            run = words[start:start + RUN + self.longest]
            sums = _bit_sums(run, self.longest_window)
            places = set()
            for group in self.groups:
                if len(run) >= group.size:
                    at, entry = group.near(_majorities(sums, group.size, group.stride))
                    first = start + at * group.stride
                    inside = np.searchsorted(ends, first, "right")
                    whole = first + group.size <= ends[inside]
                    places.update(zip(inside[whole].tolist(), group.item[entry[whole]].tolist(),
                                      (first - group.offset[entry])[whole].tolist()))
            # Passages begin up to an item's length before their window, and end as far behind it.
            before = max(0, start - self.longest)
            shingles = shingle_hashes(words[before:start + len(run) + self.longest], self.words)
            for document, item, first in places:
                begin = int(ends[document - 1]) if document else 0
                first = max(begin, first)
                end = min(first + int(self.lengths[item]), int(ends[document]))
                similarity = self._similarity(item, shingles[first - before:end - before - self.words + 1]
                                              if end - first >= self.words else shingle_hashes(words[first:end], self.words))
                if similarity >= self.least:
                    key = document, item
                    best[key] = max(best.get(key, (0.0, 0)), (similarity, begin - first))
        return {key: (similarity, -at) for key, (similarity, at) in best.items()}


def _search(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        for batch in batches:
            waiting, first, total = [], 0, 0
            for row, text in enumerate(batch.column("text")):
                waiting.append(word_hashes(text.as_py()))
                total += len(waiting[-1])
                if total < RUN and row < len(batch) - 1:
                    continue
                found = items.hits(np.concatenate(waiting), np.cumsum([len(w) for w in waiting]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array([first + d for d, _ in found], pa.int64())),
                     items.ids.take(pa.array([i for _, i in found], pa.int64())),
                     pa.array([s for s, _ in found.values()], pa.float64()),
                     pa.array([at for _, at in found.values()], pa.int64()),
                     pa.array([int(items.lengths[i]) for _, i in found], pa.int64())],
                    names=["id", "item", "similarity", "first_word", "n_words"])
                waiting, first, total = [], row + 1, 0

    return run


def _item_shingles(words: int):
    """The shingles of each item, beside a hash of all its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text"):
                hashes = word_hashes((text.as_py() or "").encode())
                shingles = np.unique(shingle_hashes(hashes, words)).view(np.int64)
                digest = int.from_bytes(blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(shingles), digest)), pa.array(shingles)],
                                                 names=["item", "shingle"])

    return run


def _among(known):
    """Rows whose shingle is one of ``known`` (ascending)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(np.isin(batch.column("shingle").to_numpy(), known.value)))

    return run


def _index(ids: pa.Array, texts: list[str], words: int, least: float, shared: DataFrame) -> ItemIndex:
    """The index of a block of items, weighted by the ``shared`` shingles of the whole benchmark."""
    index = ItemIndex(ids, texts, words, least)
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *index.shingles])).view(np.int64)
    counts = shared.mapInArrow(_among(shared.sparkSession.sparkContext.broadcast(known)), shared.schema).toArrow()
    shingles = counts.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    index.weigh(shingles[order], counts.column("count").to_numpy()[order])
    return index


def _item_blocks(benchmark: DataFrame) -> Iterator[tuple[list, list[str]]]:
    ids, texts, words = [], [], 0
    for item, text in benchmark.toLocalIterator():
        ids.append(item)
        texts.append(text)
        words += len((text or "").split())
        if words >= ITEM_WORDS:
            yield ids, texts
            ids, texts, words = [], [], 0
    if ids:
        yield ids, texts


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", *,
                    words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The benchmark items that documents contain, whole or nearly so.

    Returns one row per document and item: their id columns, ``similarity`` (the
    weight of the ``words``-word shingles that the item and the passage share, over
    that of all shingles in either; at least ``similarity``), ``first_word`` (words of
    the document before the passage) and ``n_words``.

    Shingles are counted over all different items of the benchmark, so a similarity does
    not depend on items listed twice nor on the blocks below.

    Every document is cut into overlapping windows sized after the items, and each
    window's SimHash is looked up among the items' fingerprints.  Tables over four
    blocks of bits find every fingerprint within ``RADIUS`` bits; what they find is
    verified on the shingles.  The items are broadcast in blocks of at most about
    ``ITEM_WORDS`` words, with one pass over the documents for each block.

    Case and white space do not matter.  Items of fewer than ``words`` words are too
    short to tell a leak and match nothing, nor do NULL texts on either side.
    Repeated documents or items give repeated rows; an empty benchmark gives none.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text"))
    schema = (T.StructType().add("id", rows.schema["id"].dataType).add("item", items.schema["item"].dataType)
              .add("similarity", "double").add("first_word", "long").add("n_words", "long"))
    kind = items.select("item").limit(0).toArrow().schema.field("item").type
    shared = staged(items.select("text").mapInArrow(_item_shingles(words), "item long, shingle long").distinct()
                    .groupBy("shingle").count().where("count > 1"), "shared-shingles")
    found = [rows.mapInArrow(_search(spark.sparkContext.broadcast(
                 _index(pa.array(ids, kind), texts, words, similarity, shared))), schema)
             for ids, texts in _item_blocks(items)]
    leaks = reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)
    return leaks.withColumnsRenamed({"id": id_col, "item": item_col})


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; all columns unchanged."""
    leaks = benchmark_leaks(docs, benchmark, id_col, **settings).select(id_col).distinct()
    return docs.join(leaks, id_col, "left_anti").select(docs.columns)

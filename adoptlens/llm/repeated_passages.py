"""Removal of passages that repeat across documents, by hashing lines and sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from adoptlens.llm.shingles import located_words, mix, run_hashes
from adoptlens.llm.staging import staged

_SPACES = re.compile(rb"\s*")
_ENDS = np.isin(np.arange(256), list(b".!?"))


def units(text: bytes, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The passages of a text: their hashes, and the bytes where each starts and ends.

    Every line is one, however short, and with it every paragraph.  Longer passages need
    not follow lines.  For them texts are cut at each line, each sentence and each capitalised word, and between
    them where the words themselves tell (:func:`_fill`), so that every run of twice
    ``least_words`` words holds a passage whatever surrounds it.  From every
    such place a passage takes in as many parts as make ``least_words`` words, and so
    does one up to every such place.  What surrounds a copied text therefore does not
    change the passages within it, and they cover it from its first to its last place.  Letter case of
    A-Z and the kind of white space do not change a hash.
    """
    words, starts, ends = located_words(text)
    if not len(words):
        return words, starts, ends
    codes = np.frombuffer(text, np.uint8)
    first, second = codes[starts], codes[np.minimum(starts + 1, len(codes) - 1)]
    capital = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    line = np.flatnonzero(codes == 10)
    begins_line = np.diff(np.searchsorted(line, starts), prepend=-1) > 0
    opens = capital | begins_line
    opens[1:] |= _ENDS[codes[ends[:-1] - 1]]
    _fill(opens, words, max(1, (least_words + 2) // 3 - 1))
    bounds = np.append(np.flatnonzero(opens), len(words))
    place = np.arange(len(bounds))
    # The shortest passage from each place on, and the shortest one up to each place.
    until = np.searchsorted(bounds, bounds + least_words)
    since = np.searchsorted(bounds, bounds - least_words, "right") - 1
    ahead, back = until < len(bounds), since >= 0
    lines = np.searchsorted(bounds, np.append(np.flatnonzero(begins_line), len(words)))
    pairs = np.unique(np.concatenate([place[ahead] * len(bounds) + until[ahead], since[back] * len(bounds) + place[back],
                                      lines[:-1] * len(bounds) + lines[1:]]))
    begin, end = (bounds[x] for x in np.divmod(pairs, len(bounds)))
    return run_hashes(words, begin, end), starts[begin], ends[end - 1]


def _fill(opens: np.ndarray, words: np.ndarray, width: int) -> None:
    """Open a place in each run of ``width`` words without any: at its pair of words with the lowest hash."""
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    if len(pairs) < width:
        return
    lowest = np.lib.stride_tricks.sliding_window_view(pairs, width).argmin(axis=1) + np.arange(len(pairs) - width + 1)
    before = np.concatenate([[0], np.cumsum(opens)])
    opens[lowest[before[width:-1] == before[:-width - 1]]] = True


def _occurrences(least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                rows, digests, places, again = [], [], [], []
                for row, text in enumerate(batch.column("text").slice(at, 512), at):
                    hashes, _, _ = units(text.as_py() or b"", least_words)
                    repeated = np.ones(len(hashes), bool)
                    repeated[np.unique(hashes, return_index=True)[1]] = False
                    rows.append(np.full(len(hashes), row))
                    digests.append(hashes.view(np.int64))
                    places.append(np.arange(len(hashes)))
                    again.append(repeated)
                rows, digests, places, again = map(np.concatenate, (rows, digests, places, again))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests), batch.column("rank").take(pa.array(rows)),
                     batch.column("row_key").take(pa.array(rows)), pa.array(places), pa.array(again)],
                    names=["digest", "rank", "row_key", "place", "again"])

    return run


def cut(text: bytes, places: set[int], least_words: int) -> tuple[bytes, list[tuple[int, int]]]:
    """``text`` without those of its passages that ``places`` numbers, and the spans cut out, in characters of ``text``."""
    _, begins, ends = units(text, least_words)
    spans: list[list[int]] = []
    for place, (begin, end) in enumerate(zip(begins.tolist(), ends.tolist())):
        if place not in places:
            continue
        if spans and begin <= _SPACES.match(text, spans[-1][1]).end():
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([begin, end])
    for span in spans:
        # White space up to the next word goes too, but a line that began before keeps its end.
        begin, end = span
        span[1] = _SPACES.match(text, end).end()
        if begin and text[begin - 1:begin] != b"\n" and (feed := text.find(b"\n", end, span[1])) >= 0:
            span[1] = feed
    kept, out, at, characters = [], [], 0, 0
    for begin, end in spans:
        kept.append(text[at:begin])
        first = characters + len(kept[-1].decode())
        characters = first + len(text[begin:end].decode())
        out.append((first, characters))
        at = end
    return b"".join([*kept, text[at:]]), out


def _remove(least_words: int, text_col: str, spans_type: pa.DataType):
    """Rows of ``row, places`` to the row's columns, with the passages cut out of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            columns = dict(zip((field.name for field in row.type), row.flatten()))
            texts, spans = [], []
            for text, places in zip(columns[text_col], batch.column("places")):
                cleaned, removed = text.as_py(), []
                if places.is_valid and text.is_valid:
                    data, removed = cut(cleaned.encode(), set(places.as_py()), least_words)
                    cleaned = data.decode()
                texts.append(cleaned)
                spans.append([{"start": a, "end": b} for a, b in removed])
            columns.pop("removed", None)
            columns |= {text_col: pa.array(texts, pa.string()), "removed": pa.array(spans, spans_type)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return run


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                    least_words: int = 25) -> DataFrame:
    """``docs`` with each repeated line or passage left only where it occurs first.

    Lines count whatever their length, and so do passages of ``least_words`` words or more
    that are made of sentences or parts of them (:func:`units`).  They are hashed and grouped over all documents; the occurrence
    in the document with the lowest id, and there the first, stays, and all others
    are cut out of their texts.  All columns of ``docs`` are returned, with ``removed``
    added (or replaced): the spans cut out, as ``start`` and ``end`` characters of the
    original text.

    Only the lowest id of each hash is aggregated, partly before the shuffle, so a
    passage in very many documents is never gathered.  Texts without repeats, NULL
    and empty ones included, stay as they are.  Rows that repeat an id do not count as
    repeats of each other.  A row without an id loses only what it repeats itself.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(id_col, text_col).alias("row_key"))
    rows = keyed.select(F.col("row")[id_col].alias("rank"), "row_key",
                        F.col("row")[text_col].cast("binary").alias("text"))
    kind = rows.schema["rank"].dataType.simpleString()
    found = staged(rows.mapInArrow(
        _occurrences(least_words), f"digest long, rank {kind}, row_key long, place long, again boolean"), "passages")
    # Stored by itself, so that Spark can split the join of a digest that very many texts share.
    firsts = staged(found.groupBy("digest").agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
                    .where("first < last").select("digest", "first"), "first-occurrences")
    later = found.join(firsts, "digest").where(F.col("rank") > F.col("first")).select("row_key", "place")
    places = (later.unionByName(found.where("again").select("row_key", "place"))
              .groupBy("row_key").agg(F.collect_set("place").alias("places")))
    spans = T.ArrayType(T.StructType().add("start", "long").add("end", "long"))
    schema = T.StructType([f for f in docs.schema.fields if f.name != "removed"]).add("removed", spans)
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return (keyed.join(places, "row_key", "left").select("row", "places")
            .mapInArrow(_remove(least_words, text_col, spans_type), schema))

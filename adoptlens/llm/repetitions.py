"""Runs: stretches of a text that say the same words over and over.

A run has a smallest period, and under one of two opposite orders of the words each of
its periods is a Lyndon word, the longest that begins there.  So all runs are found from
two tables that give, for every place, the length of that longest Lyndon word.  The first
phase of Baier's suffix sorter yields such a table directly: it puts the suffixes into
groups by what they begin with, and a group's common beginning grows to be that word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def lyndon_lengths(letters: list[int]) -> list[int]:
    """For every place of ``letters``, the length of the longest Lyndon word that begins there.

    Suffixes start in groups by first letter.  From the highest group down, each suffix
    of a group looks left for the nearest one in a lower group.  A suffix that ``times``
    others point to is followed by their common beginning that often: it moves to a new
    group just above its own, whose beginning is longer by as much.  A group's beginning
    no longer changes once its turn has come.
    """
    size = len(letters)
    order = sorted(set(letters))
    rank = {letter: group for group, letter in enumerate(order)}
    group_of = [rank[letter] for letter in letters]
    members: list[list[int]] = [[] for _ in order]
    for place, group in enumerate(group_of):
        members[group].append(place)
    begins = [1] * len(order)             # the length of each group's common beginning
    lower = list(range(-1, len(order)))   # the next lower group of each; the last is that above all
    top = len(order)
    members.append([])
    begins.append(0)
    higher = list(range(1, len(order) + 1)) + [-1]
    # The nearest place at or before each one whose group's turn is still to come; -1 for none.
    waiting = list(range(size)) + [-1]
    lengths = [1] * size

    group = lower[top]
    while group >= 0:
        own = [place for place in members[group] if group_of[place] == group]
        members[group] = []
        length = begins[group]
        for place in own:
            waiting[place] = place - 1
            lengths[place] = length
        pointed: dict[int, int] = {}
        for place in own:
            left = place - 1
            while waiting[left] != left:
                waiting[left] = left = waiting[waiting[left]]
            waiting[place] = left
            if left >= 0:
                pointed[left] = pointed.get(left, 0) + 1
        if pointed:
            moved = defaultdict(list)
            for place, times in pointed.items():
                moved[times, group_of[place]].append(place)
            for times, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
                new, above = len(begins), higher[old]
                begins.append(begins[old] + times * length)
                members.append(moved[times, old])
                lower.append(old)
                higher.append(above)
                lower[above] = higher[old] = new
                for place in moved[times, old]:
                    group_of[place] = new
        group = lower[group]
    return lengths


def _common(words: np.ndarray, left: int, right: int, step: int) -> int:
    """How many words agree from ``left`` and ``right`` on, forwards (1) or backwards (-1)."""
    found, block = 0, 16
    limit = len(words) - right if step > 0 else left + 1
    while found < limit:
        block = min(block, limit - found)
        if step > 0:
            a, b = left + found, right + found
            differ = words[a:a + block] != words[b:b + block]
        else:
            a, b = left - found + 1, right - found + 1
            differ = (words[a - block:a] != words[b - block:b])[::-1]
        if differ.any():
            return found + int(differ.argmax())
        found += block
        block *= 2
    return found


def repetitions(words: np.ndarray, least: int = 6, times: int = 4) -> set[tuple[int, int, int]]:
    """All runs of ``words`` as (start, length, period) that last ``least`` words and ``times`` periods."""
    runs = set()
    for letters in (words.tolist(), (-words).tolist()):
        lengths = np.array(lyndon_lengths(letters))
        places = np.arange(len(words) - 1)
        # A run of three periods or more holds the same length twice, one period apart.
        follower = places + lengths[:-1]
        inside = follower < len(words)
        places = places[inside]
        places = places[lengths[follower[inside]] == lengths[places]]
        covered: dict[int, int] = {}  # by period, where the last run found ends
        for place, period in zip(places.tolist(), lengths[places].tolist()):
            if place + period <= covered.get(period, 0):
                continue  # a root of that same run
            after = _common(words, place, place + period, 1)
            before = _common(words, place - 1, place + period - 1, -1)
            length = before + period + after
            if length >= 2 * period:
                covered[period] = place + period + after
                if length >= max(least, times * period):
                    runs.add((place - before, length, period))
    return runs


def frequent_stretches(words: np.ndarray, text: np.ndarray, least: int, times: int) -> np.ndarray:
    """The places that runs can cover, as one array; a gap or a new text ends a stretch.

    In a run of ``times`` periods every word occurs that often.  So a text falls apart at
    words that occur less often in it, and so do the stretches between them, until every
    word of each is frequent there.
    """
    places = np.arange(len(words))
    while len(places):
        fresh = np.empty(len(places), bool)
        fresh[0] = True
        fresh[1:] = (np.diff(places) != 1) | (np.diff(text[places]) != 0)
        stretch = np.cumsum(fresh) - 1
        _, kind, counts = np.unique(stretch * (int(words.max()) + 1) + words[places], return_inverse=True, return_counts=True)
        keep = (counts[kind] >= times) & (np.bincount(stretch)[stretch] >= least)
        if keep.all():
            break
        places = places[keep]
    return places


def _found(texts: list[list[bytes]], least: int, times: int) -> list[list[tuple[int, int, int]]]:
    """The runs of several texts, by start and period."""
    sizes = np.array([len(words) for words in texts])
    starts = np.cumsum(sizes) - sizes
    coded = pa.array(list(chain.from_iterable(texts)), pa.binary()).dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    places = frequent_stretches(codes, text, least, times)
    if len(places):
        breaks = np.flatnonzero((np.diff(places) != 1) | (np.diff(text[places]) != 0)) + 1
        for stretch in np.split(places, breaks):
            owner = int(text[stretch[0]])
            shift = int(stretch[0] - starts[owner])
            runs[owner] += [(shift + start, length, period)
                            for start, length, period in repetitions(codes[stretch], least, times)]
    return [sorted(found, key=lambda run: (run[0], run[2])) for found in runs]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, of each run only the first period."""
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
        words = [words[place] for place in kept.tolist()]
    return b" ".join(words)


def _portions(texts: Iterator[bytes], size: int = 1 << 20) -> Iterator[list[bytes]]:
    """Consecutive texts of about ``size`` bytes together."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text)
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part


def _scan(batches: Iterator[pa.RecordBatch], least: int, times: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        texts = (text.as_py() or b"" for text in batch.column("text"))
        for part in _portions(texts):
            # Without an argument, bytes are split at the six ASCII characters of white space.
            words = [text.split() for text in part]
            runs = _found(words, least, times)
            flat = np.array(list(chain.from_iterable(runs)), np.int64).reshape(-1, 3)
            items = pa.StructArray.from_arrays([pa.array(column) for column in flat.T], ["start", "length", "period"])
            offsets = np.cumsum([0, *map(len, runs)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(done, len(part)), pa.ListArray.from_arrays(offsets, items),
                 pa.array(list(map(_collapsed, words, runs)), pa.binary())], names=["id", "runs", "collapsed"])
            done += len(part)


def word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
              least_words: int = 6, least_periods: int = 4) -> DataFrame:
    """Where texts repeat themselves without a break, and the texts without that.

    Words are what stands between ASCII white space, numbered from 0.  A run is a stretch
    in which words one ``period`` apart are the same, for the smallest such period, that
    no neighbouring word extends.  Runs of at least ``least_words`` words and
    ``least_periods`` periods (three or more) count.

    Returns per row of ``docs``: the id column, ``runs`` (an array of start, length and
    period in words, by start and then period) and ``collapsed``: the words joined by one
    space, leaving out those that lie in any run after its first period.  NULL texts count
    as empty and have no runs; repeated rows stay repeated and other columns are ignored.
    Each text is read whole by one task, which needs some 200 bytes per word of it.
    """
    if least_periods < 3:
        raise ValueError("runs of fewer than three periods are not looked for")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(partial(_scan, least=least_words, times=least_periods),
                            f"id {kind}, runs array<{RUN}>, collapsed binary")
            .select(F.col("id").alias(id_col), "runs", F.col("collapsed").cast("string").alias("collapsed")))

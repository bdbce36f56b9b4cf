"""Packing of tokenised documents into sequences of a fixed length.

Lengths are whole numbers up to the capacity, so the packing problem is a
histogram of at most that many entries, whatever the number of documents.  Spark
counts it, the bin completion search solves it once, and the documents of each
length take the places that the solution gives to that length, in parallel.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from adoptlens.llm.staging import staged
from adoptlens.llm.tokens import encoder, tokenizer_text

#: Fillings tried for one sequence, and sequences' fillings tried in all.
FILLINGS, NODES = 400, 3000
#: Documents of one length that one task ranks.
RANKED = 20_000


def _completions(counts: np.ndarray, stock: np.ndarray, room: int, top: int,
                 chosen: tuple[int, ...] = ()) -> Iterator[tuple[int, tuple[int, ...]]]:
    """Ways to fill ``room`` from lengths up to ``top`` until none fits, as ``(waste, lengths)``.

    Long documents come first, and as many of a length as fit are taken at once.
    """
    fits = stock[:np.searchsorted(stock, min(room, top), "right")][::-1][:12].tolist()
    if not fits or fits[0] == room:
        yield (0, (*chosen, room)) if fits else (room, chosen)
        return
    for length in fits:
        most = min(int(counts[length]), room // length)
        # Fewer than fit leave room for shorter ones only.
        for times in range(most, 0 if length > stock[0] else most - 1, -1):
            yield from _completions(counts, stock, room - times * length, length - 1, chosen + (length,) * times)


def fillings(counts: np.ndarray, room: int, most: int = FILLINGS) -> list[tuple[int, tuple[int, ...]]]:
    """Undominated ways to fill ``room`` from the lengths in stock, as ``(waste, lengths)``.

    A filling is dominated when another length in stock still fits beside it or in
    the place of a shorter one; whatever can be done after it can be done after the
    larger one.  The search takes long documents first and ends at a filling
    without waste, or after ``most`` complete fillings, then with the best ones found.
    """
    found: dict[tuple[int, ...], int] = {}
    stock = np.flatnonzero(counts[:room + 1])
    for waste, chosen in islice(_completions(counts, stock, room, room), most):
        if waste == 0:
            return [(0, chosen)]
        if not found or not any(((stock > x) & (stock <= x + waste)).any() for x in set(chosen)):
            found[chosen] = waste
    return sorted((waste, chosen) for chosen, waste in found.items())[:3]


def bin_completion(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Sequences for documents of given lengths, as ``(times, lengths)``.

    Branch and bound over the largest document left: every branch completes its
    sequence by one undominated filling and repeats that while the stock lasts.
    The first descent takes the fullest (best-fit) filling everywhere and is the
    first incumbent.  A branch ends when the waste it has made rules out fewer
    sequences than the incumbent has; the search ends at the lower bound, or
    after ``NODES`` fillings with the incumbent.
    """
    stock = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        stock[length] = count
    total = int((stock * np.arange(capacity + 1)).sum())
    bound = -(-total // capacity)
    best, plan, nodes = None, [], 0
    stack = [(stock, 0, 0, None)]
    while stack and nodes < NODES and best != bound:
        stock, waste, bins, steps = stack.pop()
        if best is not None and waste > (best - 1) * capacity - total:
            continue
        left = np.flatnonzero(stock)
        if not len(left):
            if best is None or bins < best:
                best, plan = bins, []
                while steps:
                    steps, *step = steps
                    plan.append(tuple(step))
            continue
        nodes += best is not None
        largest = int(left[-1])
        stock[largest] -= 1
        ways = fillings(stock, capacity - largest)
        stock[largest] += 1
        for lost, filling in reversed(ways):
            used = Counter((largest, *filling))
            times = min(int(stock[x]) // n for x, n in used.items())
            after = stock.copy()
            for x, n in used.items():
                after[x] -= times * n
            stack.append((after, waste + times * lost, bins + times, (steps, times, (largest, *filling))))
    return plan[::-1]


def places(plan: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """The plan by length: rows of ``length, first rank, first sequence, offset``, ascending.

    The documents of a length from one rank to the next go to consecutive
    sequences, at the same offset in each.
    """
    rows, ranked, sequence = [], Counter(), 0
    for times, lengths in plan:
        offset = 0
        for length in lengths:
            rows.append((length, ranked[length], sequence, offset))
            ranked[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _piece_maker(definition, capacity: int, end_id: int) -> Callable:
    """Rows of ``id, text`` to the pieces of their ids."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows, pieces, starts, cuts = [], [], [], []
                for row, text in enumerate(batch.column("text").slice(at, 256), at):
                    ids = encode.ids(text.as_py() or "") + end
                    size = len(ids) // 4
                    edges = [0, *range(size % capacity or capacity, size + 1, capacity)]
                    rows += [row] * (len(edges) - 1)
                    pieces += range(len(edges) - 1)
                    starts += edges[:-1]
                    cuts += [ids[4 * a:4 * b] for a, b in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(cuts, pa.binary())],
                    names=["id", "piece", "start", "ids"])

    return run


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                 tokenizer: str | None = None, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """The token ids of each document, closed by ``end_id``, in pieces of at most ``capacity``.

    Returns the id column, ``piece`` (from 0), ``start`` (the document's ids before
    it) and ``ids`` (little-endian 32-bit words).  Only documents of more than
    ``capacity`` ids are cut; all but the first piece are then full.  NULL and
    empty texts are the end id alone.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_piece_maker(definition, capacity, end_id),
                           f"id {kind}, piece int, start long, ids binary").withColumnRenamed("id", id_col)


def packed(pieces: DataFrame, length_col: str = "length", capacity: int = 1024) -> DataFrame:
    """``pieces`` with the sequence and the place in it that each row gets.

    Adds (or replaces) ``sequence_id`` and ``offset``; the rows of a sequence follow each other
    without gaps from 0 and take at most ``capacity``.  ``length_col`` holds whole
    numbers from 1 to ``capacity``.  Which of several rows of one length takes
    which place follows their columns' hash.  An empty table stays empty.

    The counts by length (at most ``capacity`` numbers) are all that the search
    sees.  Rows of a length are ranked in groups of about ``RANKED``, with running
    totals over the groups, so a very common length is spread over many tasks.
    """
    rows = staged(pieces.select(F.struct(*pieces.columns).alias("row"), F.col(length_col).cast("int").alias("length"),
                                F.xxhash64(*pieces.columns).alias("order")), "pieces")
    counts = {n: k for n, k in rows.groupBy("length").count().collect()}
    table = places(bin_completion(counts, capacity))
    groups = F.array(*(F.lit(-(-counts.get(n, 1) // RANKED)) for n in range(1, capacity + 1)))
    rows = rows.withColumn("group", F.pmod("order", F.element_at(groups, F.col("length"))))
    before = (rows.groupBy("length", "group").agg(F.count("*").alias("count"))
              .select("length", "group", (F.sum("count").over(
                  Window.partitionBy("length").orderBy("group")) - F.col("count")).alias("before")))
    ranked = (rows.withColumn("rank", F.row_number().over(Window.partitionBy("length", "group").orderBy("order")) - 1)
              .join(before, ["length", "group"])
              .select("row", "length", (F.col("rank") + F.col("before")).alias("rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            row, rank = batch.column("row"), batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (batch.column("length").to_numpy().astype(np.int64) << 48) + rank, "right") - 1
            columns = dict(zip((field.name for field in row.type), row.flatten()))
            for name in ("sequence_id", "offset"):
                columns.pop(name, None)
            columns |= {"sequence_id": pa.array(table[at, 2] + rank - table[at, 1]), "offset": pa.array(table[at, 3])}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    own = [f for f in pieces.schema.fields if f.name not in ("sequence_id", "offset")]
    return ranked.mapInArrow(place, T.StructType(own).add("sequence_id", "long").add("offset", "long"))

"""Near-duplicate embeddings by an inverted multi-index."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

from adoptlens.llm.components import connected_components
from adoptlens.llm.staging import staged

#: Vectors that the codebooks are fitted on, at most.
SAMPLE = 20_000
#: Vectors to a pair of codebook entries, about, and sampled vectors to an entry at least.
PER_CELL, PER_ENTRY = 200, 8
#: Vectors that one task compares with as many others, about.
BLOCK = 2_000


@dataclass
class MultiIndex:
    """A codebook for each half of a vector, and how many cells of their grid a search visits."""

    halves: tuple[np.ndarray, np.ndarray]
    visits: int = 1

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Squared distances of the halves of ``vectors`` to all entries."""
        middle = self.halves[0].shape[1]
        return [(part ** 2).sum(1)[:, None] - 2 * part @ book.T + (book ** 2).sum(1)
                for part, book in zip((vectors[:, :middle], vectors[:, middle:]), self.halves)]

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry for each half."""
        first, second = self.distances(vectors)
        return first.argmin(1), second.argmin(1)

    def nearest(self, vectors: np.ndarray, visits: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The cells that a search for each vector visits, nearest first.

        Both halves' entries are sorted by distance.  A cell at ranks ``r`` and ``s`` can
        only be among the first ``n`` if ``(r + 1) * (s + 1) <= n``, so the two sequences
        are walked along that staircase instead of over the whole grid.
        """
        visits = visits or self.visits
        first, second = self.distances(vectors)
        orders = [np.argsort(d, axis=1, kind="stable") for d in (first, second)]
        steps = np.array([(r, s) for r in range(min(visits, first.shape[1]))
                          for s in range(min(visits // (r + 1), second.shape[1]))])
        a, b = orders[0][:, steps[:, 0]], orders[1][:, steps[:, 1]]
        rows = np.arange(len(vectors))[:, None]
        order = np.argsort(first[rows, a] + second[rows, b], axis=1, kind="stable")[:, :visits]
        return a[rows, order], b[rows, order]


def _codebook(points: np.ndarray, entries: int, rng: np.random.Generator) -> np.ndarray:
    """Centres of a k-means clustering."""
    book = points[rng.choice(len(points), entries, replace=False)]
    for _ in range(10):
        nearest = ((book ** 2).sum(1) - 2 * points @ book.T).argmin(1)
        for entry in range(entries):
            own = points[nearest == entry]
            book[entry] = own.mean(0) if len(own) else points[rng.integers(len(points))]
    return book


def fit_index(sample: np.ndarray, middle: int, total: int, cosine: float, recall: float) -> MultiIndex:
    """Codebooks for unit vectors cut at ``middle``, with enough visits for the target recall.

    The visits are measured: from vectors of the sample, neighbours are made at
    exactly the cosine ``cosine`` in random directions, which are harder to find
    than any nearer ones; the fewest visits that reach ``recall`` of them count.
    """
    rng = np.random.default_rng(11)
    entries = int(np.clip(np.sqrt(total / PER_CELL), 1, max(1, len(sample) // PER_ENTRY)))
    index = MultiIndex(tuple(_codebook(half.copy(), entries, rng)
                             for half in (sample[:, :middle], sample[:, middle:])))
    probes = sample[rng.choice(len(sample), min(len(sample), 2_000), replace=False)]
    aside = rng.normal(size=probes.shape)
    aside -= (aside * probes).sum(1)[:, None] * probes
    aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-12)[:, None]
    cells = index.cells(cosine * probes + np.sqrt(1 - cosine ** 2) * aside)
    visits = 1
    while visits < entries ** 2:
        a, b = index.nearest(probes, visits)
        if ((a == cells[0][:, None]) & (b == cells[1][:, None])).any(1).mean() >= recall:
            break
        visits = visits * 3 // 2 + 1
    index.visits = min(visits, entries ** 2)
    return index


def _unit(column: pa.Array, width: int) -> np.ndarray:
    """Vectors scaled to length 1, with zeros up to ``width`` components, which change no cosine."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    vectors = np.zeros((len(column), width))
    vectors[np.arange(width) < pc.list_value_length(column).to_numpy()[:, None]] = values
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _place(index: MultiIndex, width: int) -> Callable:
    """Each vector with the number of its own cell and of those that it searches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = len(index.halves[1])
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, len(batch), 1000)):
                vectors = _unit(part.column("embedding"), width)
                own, visited = (a.astype(np.int64) * entries + b for a, b in (index.cells(vectors), index.nearest(vectors)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(own), pa.array(list(visited), pa.list_(pa.int64()))],
                    names=[*part.schema.names, "own", "visited"])

    return run


def _compare(cosine: float, width: int) -> Callable:
    """Links between the vectors of one cell and those that search it, a block of each.

    Returns ``a, b, links``: for each vector the number of vectors it is found to be
    linked to (``a`` is ``b``), and links that hold each linked group together.  A link
    found from one side counts for the vector in the cell too, unless that one
    searches the other's cell and so counts it there.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("links", pa.int64())])
    most = np.iinfo(np.int64).max

    def run(table: pa.Table) -> pa.Table:
        stored = table.column("visited").is_valid().to_numpy()
        ids, copies, own = (table.column(c).to_numpy() for c in ("class_id", "copies", "own"))
        vectors = _unit(table.column("embedding").combine_chunks(), width)
        asker, other = np.flatnonzero(~stored), np.flatnonzero(stored)
        near = (vectors[asker] @ vectors[other].T >= cosine) & (ids[asker][:, None] != ids[other])
        linked, found = near.any(1), near.any(0)
        near, asker, other = near[linked][:, found], asker[linked], other[found]
        if not len(asker):
            return schema.empty_table()
        cells, cell = np.unique(own[asker], return_inverse=True)
        visited = np.array(table.column("visited").take(pa.array(other)).to_pylist())
        mutual = np.array([(visited == c).any(1) for c in cells])
        roots = np.minimum(ids[asker], np.where(near, ids[other], most).min(1))
        while True:
            across = np.where(near, roots[:, None], most).min(0)
            spread = np.minimum(roots, np.where(near, across, most).min(1))
            if (spread == roots).all():
                break
            roots = spread
        none = np.zeros(len(asker) + len(other), np.int64)
        return pa.table([np.concatenate(parts) for parts in (
            (ids[asker], ids[other], ids[asker], ids[other]), (ids[asker], ids[other], roots, across),
            (near @ copies[other], copies[asker] @ (near & ~mutual[cell]), none))], schema=schema)

    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", *, cosine: float = 0.93, recall: float = 0.99) -> DataFrame:
    """Vectors of the same label whose cosine is ``cosine`` or more.

    Returns one row per row of ``vectors``: the id column, ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest id reachable by links, its own
    included) and ``kept`` (whether it is that one).

    Equal vectors of a label count as one from the start.  The others are indexed by
    the nearest entry of two codebooks, one for each half of a vector, fitted on at
    most ``SAMPLE`` vectors.  A vector is compared, in double precision, with those in
    the cells nearest to it; the number of cells is fitted to find the share ``recall``
    of neighbours at the threshold.  Large cells are split into blocks of about
    ``BLOCK``, and only counts and the links that connect a group leave a task.  A link
    counts for both its vectors.

    Vectors link with those of their own length only.  NULL and zero vectors, those with
    NULL or non-finite components and those without a label link with nothing and keep
    their own id.  Repeated rows count as vectors of their own.
    """
    # Single-precision components are kept as they are, which halves what is stored and shuffled.
    kind = "array<float>" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(kind).alias("embedding"),
                          F.col(label_col).alias("label"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~odd
              & F.exists("embedding", lambda x: x != 0))
    # -0.0 and 0.0 are the same component.
    keyed = rows.withColumn("class_id", F.when(usable, F.xxhash64(
        "label", F.transform("embedding", lambda x: x + F.lit(0.0)))))
    keyed = staged(keyed, "vectors")
    classes = staged(keyed.where("class_id is not null").groupBy("class_id").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")), "classes")

    sizes = classes.agg(F.count("*").alias("total"), F.max(F.size("embedding")).alias("width"),
                        F.mode(F.size("embedding"), True).alias("usual")).first()
    if sizes["total"]:
        sample = classes.orderBy("class_id").select("embedding").limit(SAMPLE).toArrow().column("embedding")
        index = fit_index(_unit(sample.combine_chunks(), sizes["width"]), sizes["usual"] // 2, sizes["total"], cosine, recall)
        found = _links(classes, index, sizes["width"], cosine)
    else:
        found = classes.select(F.col("class_id").alias("a"), F.col("class_id").alias("b"), F.col("copies").alias("links"))
    found = staged(found, "links")
    counts = found.where("a = b").groupBy(F.col("a").alias("class_id")).agg(F.sum("links").alias("links"))
    joined = connected_components(found.where("a <> b").select("a", "b"))
    joined = (joined.select(F.col("node").alias("class_id"), "component")
              .unionByName(joined.select(F.col("component").alias("class_id"), "component").distinct())
              .join(classes.select("class_id", "first_id"), "class_id"))
    lowest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = (classes.select("class_id", "first_id", "copies").join(counts, "class_id", "left")
              .join(joined.join(lowest, "component").select("class_id", "component_id"), "class_id", "left")
              .select("class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component_id", "first_id").alias("component_id")))
    return (keyed.select("id", "class_id").join(groups, "class_id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))


def _links(classes: DataFrame, index: MultiIndex, width: int, cosine: float) -> DataFrame:
    """Every class looked up in the index of all classes."""
    rows = classes.select("class_id", "label", F.size("embedding").alias("length"), "copies", "embedding")
    schema = T.StructType([*rows.schema.fields]).add("own", "long").add("visited", T.ArrayType(T.LongType()))
    placed = staged(rows.mapInArrow(_place(index, width), schema), "placed-vectors")
    stored = placed.withColumn("cell", F.col("own"))
    askers = placed.withColumn("cell", F.explode("visited")).withColumn("visited", F.lit(None).cast("array<long>"))
    key = ["label", "length", "cell"]
    sizes = (stored.groupBy(key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("stored_blocks"))
             .join(askers.groupBy(key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("asking_blocks")), key))

    def spread(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its side, once for every block of the other side."""
        return (rows.join(sizes, key)
                .withColumn(own, F.pmod(F.xxhash64("class_id"), F.col(f"{own}_blocks")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)))
                .drop("stored_blocks", "asking_blocks"))

    met = spread(stored, "stored", "asking").unionByName(spread(askers, "asking", "stored"))
    return met.groupBy(*key, "stored", "asking").applyInArrow(_compare(cosine, width), "a long, b long, links long")

"""Hard negatives for anchor vectors: rows of other labels that score close to a positive.

Scores are exact integer inner products, found by the method of the Four Russians.  An
anchor's components are taken in groups of eight, and a table holds the sum of every
subset of a group.  A candidate's components are stored as bit planes, eight components
to a byte, so each byte looks up the sum of the anchor components whose bit is set, and
the planes' sums are added up with a shift between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from adoptlens.llm.staging import staged
from adoptlens.operators.ranking import top_k_per_group

#: About so many anchors meet so many candidates in one group of rows.
ANCHORS, CANDIDATES = 256, 16384
#: Anchors whose tables are looked up together.
TOGETHER = 64
POSITIVE = ("anchor_id", "positive_id", "positive_score")
NEGATIVE = ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Rows of unsigned integers as packed bits: for each row its planes, highest first,
    each of one byte for eight components."""
    packed = np.empty((len(values), planes, -(-values.shape[1] // 8)), np.uint8)
    for place in range(planes):
        packed[:, place] = np.packbits((values >> np.uint64(planes - 1 - place) & np.uint64(1)).astype(np.uint8), axis=1)
    return packed


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """For each group of eight components the sums of all 256 subsets, one column for each anchor."""
    groups = -(-anchors.shape[1] // 8)
    padded = np.zeros((groups * 8, len(anchors)), kind)
    padded[:anchors.shape[1]] = anchors.T
    tables = np.zeros((groups, 256, len(anchors)), kind)
    for bit in range(8):  # packed bits have their first component highest
        size = 1 << bit
        tables[:, size:2 * size] = tables[:, :size] + padded[7 - bit::8][:, None]
    return tables


def scores(anchors: np.ndarray, planes: np.ndarray, lowest: int) -> np.ndarray:
    """Inner products of integer anchors with candidates given as bit planes above ``lowest``.

    Sums are of 32 bits where no sum can leave them; otherwise they are right as long as
    the scores themselves fit a LONG.
    """
    largest = int(np.abs(anchors.astype(float)).sum(1).max()) * max(1 << planes.shape[1], abs(lowest)) * 2
    kind = np.int32 if largest < 1 << 31 else np.int64
    tables = subset_sums(anchors, kind)
    total = np.zeros((len(planes), len(anchors)), kind)
    found = np.empty_like(total)
    with np.errstate(over="ignore"):
        for plane in range(planes.shape[1]):
            total <<= 1
            for group, table in enumerate(tables):
                np.take(table, planes[:, plane, group], axis=0, out=found, mode="clip")
                total += found
        total += (anchors.sum(1) * np.int64(lowest)).astype(kind)
    return np.ascontiguousarray(total.T)


def _best(scored: np.ndarray, ids: np.ndarray, allowed: np.ndarray, most: int) -> np.ndarray:
    """The first ``most`` allowed places by falling score, then rising id."""
    places = np.flatnonzero(allowed)
    if len(places) > most:
        near = scored[places]
        places = places[near >= np.partition(near, len(near) - most)[len(near) - most]]
    return places[np.lexsort((ids[places], -scored[places]))][:most]


class Block:
    """The anchors and candidates of one group of rows; only anchors have a ``vector``."""

    def __init__(self, table: pa.Table, width: int, planes: int, lowest: int):
        asking = table.column("vector").is_valid()
        self.anchors, stored = table.filter(asking), table.filter(pc.invert(asking))
        self.anchor_ids = self.anchors.column("id").to_pylist()
        self.ids = stored.column("id").to_numpy()
        self.labels = stored.column("label").combine_chunks().dictionary_encode()
        self.lowest = lowest
        self.vectors = np.frombuffer(b"".join(self.anchors.column("vector").to_pylist()), "<i8").reshape(-1, width)
        self.planes = np.frombuffer(b"".join(stored.column("planes").to_pylist()), np.uint8).reshape(
            len(self.ids), planes, -(-width // 8))

    def scored(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each anchor's place with its scores, and which candidates share its label."""
        codes = self.labels.indices.to_numpy()
        code = {label: i for i, label in enumerate(self.labels.dictionary.to_pylist())}
        own = [code.get(label, -1) for label in self.anchors.column("label").to_pylist()]
        for start in range(0, len(own), TOGETHER):
            for i, row in enumerate(scores(self.vectors[start:start + TOGETHER], self.planes, self.lowest), start):
                yield i, row, codes == own[i]


def _table(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table([pa.array(column, pa.int64()) for column in columns], names=list(names))


def _positives(planes: int, lowest: int, most: int):
    """Each anchor's best candidates of its own label within one block."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        block, out = Block(table, key[0].as_py(), planes, lowest), []
        for i, row, same in block.scored():
            own = block.anchor_ids[i]
            best = _best(row, block.ids, same & (block.ids != own), most)
            out += zip([own] * len(best), block.ids[best].tolist(), row[best].tolist())
        return _table(out, POSITIVE)

    return run


def _negatives(planes: int, lowest: int, most: int, low: int, high: int):
    """For each anchor and positive, the best candidates of other labels within one block."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        block, out = Block(table, key[0].as_py(), planes, lowest), []
        positives = block.anchors.column("positives").to_pylist()
        for i, row, same in block.scored():
            for positive in positives[i]:
                score = positive["positive_score"]
                # The bounds in whole numbers: low % of the score rounded up, high % rounded down.
                allowed = ~same & (row >= -(-low * score // 100)) & (row <= high * score // 100)
                best = _best(row, block.ids, allowed, most)
                out += zip([block.anchor_ids[i]] * len(best), [positive["positive_id"]] * len(best),
                           block.ids[best].tolist(), [score] * len(best), row[best].tolist())
        return _table(out, NEGATIVE)

    return run


def _packed(rows: DataFrame, planes: int, lowest: int) -> DataFrame:
    """The rows with their bit planes; the whole numbers themselves stay for anchors only."""
    kind = rows.schema["label"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                values = part.column("vector").flatten().to_numpy().reshape(-1, width)
                above = (values - np.int64(lowest)).view(np.uint64)
                vectors = [row.tobytes() if anchor else None
                           for row, anchor in zip(values.astype("<i8"), part.column("anchor").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("label"), part.column("width"),
                     pa.array([row.tobytes() for row in bit_planes(above, planes)], pa.binary()),
                     pa.array(vectors, pa.binary())], names=["id", "label", "width", "planes", "vector"])

    return rows.mapInArrow(run, f"id long, label {kind}, width int, planes binary, vector binary")


def _met(anchors: DataFrame, candidates: DataFrame, key: list[str]) -> DataFrame:
    """Blocks of anchors beside blocks of candidates that agree in ``key``.

    Both sides are dealt into blocks of bounded size, so a label that holds most rows
    spreads over many; each row is sent once for every block of the other side.
    """
    sizes = (anchors.groupBy(key).agg(F.ceil(F.count("*") / ANCHORS).cast("int").alias("asking_blocks"))
             .join(candidates.groupBy(key).agg(F.ceil(F.count("*") / CANDIDATES).cast("int").alias("stored_blocks")), key))

    def spread(rows: DataFrame, own: str, other: str) -> DataFrame:
        return (rows.join(sizes, key)
                .withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)))
                .drop("asking_blocks", "stored_blocks"))

    met = spread(anchors, "asking", "stored").unionByName(
        spread(candidates.withColumn("vector", F.lit(None).cast("binary")), "stored", "asking"), allowMissingColumns=True)
    # Blocks are small but take long, so they are not to be merged into few tasks by their size.
    tasks = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return met.repartition(tasks, *key, "asking", "stored")


def hard_negatives(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   *, every: int = 100, scale: int = 256, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """The nearest rows of other labels that anchors should learn to tell from their positives.

    Anchors are the rows whose id is divisible by ``every``; each is scored against all
    rows.  A component x counts as floor(``scale`` * x), and a score is the exact inner
    product of these whole numbers.  Higher scores come first, ties by smaller id.  An
    anchor's positives are its first ``positives`` other rows of the same label.  For each
    of them the first ``negatives`` rows of another label are returned whose score is at
    least ``low`` and at most ``high`` percent of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without an id, a label or a vector,
    and those whose vector is empty or has a NULL or non-finite component take no part.
    Rows are compared with those of the same length only.  Of rows with the same id only
    the one of the smallest label and vector counts.  Other columns are ignored.  Scores
    must fit a LONG.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & ~odd).select(
        "id", "label", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))
    span = whole.agg(F.min(F.array_min("vector")).alias("low"), F.max(F.array_max("vector")).alias("high")).first()
    lowest, planes = span["low"] or 0, max(1, ((span["high"] or 0) - (span["low"] or 0)).bit_length())

    single = (whole.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
              .select("*", F.size("vector").alias("width"), (F.col("id") % every == 0).alias("anchor")))
    packed = staged(_packed(single, planes, lowest), "packed-vectors")
    anchors, candidates = packed.where("vector is not null"), packed.drop("vector")

    own = _met(anchors, candidates, ["width", "label"]).groupBy("width", "label", "asking", "stored").applyInArrow(
        _positives(planes, lowest, positives), ", ".join(f"{name} long" for name in POSITIVE))
    own = top_k_per_group(own, ["anchor_id"], [F.desc("positive_score"), F.asc("positive_id")], positives)
    wanted = own.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = staged(anchors.join(wanted, "id"), "anchors")

    others = _met(asking, candidates, ["width"]).groupBy("width", "asking", "stored").applyInArrow(
        _negatives(planes, lowest, negatives, low, high), ", ".join(f"{name} long" for name in NEGATIVE))
    return (top_k_per_group(others, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.asc("negative_id")], negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))

"""Near-duplicate documents by MinHash with sequential Bayesian verification."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adoptlens.llm.components import connected_components
from adoptlens.llm.shingles import shingle_set
from adoptlens.llm.staging import staged

#: Hashes in a band and number of bands: two texts of similarity 0.8 share no band
#: with probability (1 - 0.8**5)**28, about 1.5e-5.
BAND_SIZE, BANDS = 5, 28
#: One-byte hashes compared in verification, in batches.
SKETCH, BATCH = 128, 32
#: Text bytes in one block of a candidate group.
BLOCK_BYTES = 2 << 20


@lru_cache(maxsize=4)
def _seeds(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    return (rng.integers(0, 1 << 32, count, dtype=np.uint32),
            rng.integers(0, 1 << 31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1))


def min_hashes(shingles: np.ndarray, count: int, seed: int) -> np.ndarray:
    """The least value that each of ``count`` hash functions gives a shingle set."""
    flips, factors = _seeds(count, seed)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(count, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 2048):
        part = (values[start:start + 2048, None] ^ flips) * factors
        np.minimum(least, part.min(axis=0), out=least)
    return least


def _describe(words: int):
    """Rows of ``id, text`` to their shingle count, set digest and band keys."""
    schema = pa.schema([("id", pa.int64()), ("text_key", pa.int64()), ("n_bytes", pa.int64()),
                        ("n_shingles", pa.int64()), ("class_id", pa.int64()),
                        ("bands", pa.list_(pa.int64()))])
    weights = np.random.default_rng(3).integers(0, 1 << 62, BAND_SIZE, dtype=np.uint64)
    weights = weights * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, lengths, classes, bands = [], [], [], []
            for text in batch.column("text"):
                data = text.as_py()
                shingles = shingle_set(data, words)
                lengths.append(len(data or b""))
                sizes.append(len(shingles))
                if not len(shingles):
                    classes.append(None)
                    bands.append(None)
                    continue
                powers = np.uint64(2) * np.arange(1, len(shingles) + 1, dtype=np.uint64) + np.uint64(1)
                classes.append(int((shingles * powers).sum(dtype=np.uint64).astype(np.int64)))
                rows = min_hashes(shingles, BANDS * BAND_SIZE, 1).reshape(BANDS, BAND_SIZE)
                keys = (rows * weights).sum(axis=1, dtype=np.uint64) ^ (rows[:, 0].astype(np.uint64) << np.uint64(7))
                keys = keys * np.uint64(BANDS) + np.arange(BANDS, dtype=np.uint64)
                bands.append(keys.astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(lengths, pa.int64()),
                 pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))], schema=schema)

    return run


def matches_needed(threshold: float, miss: float) -> list[int]:
    """For each batch end, the fewest equal hashes that a pair may have to stay.

    With a uniform prior on the similarity, fewer equal hashes leave it a
    probability below ``miss`` of being ``threshold`` or more.  A one-byte hash
    of different values is equal by chance in 1 of 256 cases.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    equal = grid + (1 - grid) / 256
    out = []
    for seen in range(BATCH, SKETCH + 1, BATCH):
        for matches in range(seen + 1):
            log = matches * np.log(equal) + (seen - matches) * np.log1p(-equal)
            weight = np.exp(log - log.max())
            if weight[grid >= threshold].sum() >= miss * weight.sum():
                out.append(matches)
                break
    return out


class _Forest:
    """Union-find over the rows of one block pair."""

    def __init__(self, count: int):
        self.root = np.arange(count)

    def join(self, row: int, others: np.ndarray) -> np.ndarray:
        """Link ``row`` to those of ``others`` that it was not yet connected to, one of each tree."""
        roots, first = np.unique(self.root[others], return_index=True)
        new = roots != self.root[row]
        self.root[np.isin(self.root, roots)] = self.root[row]
        return others[first[new]]


def _verify(words: int, percent: int, miss: float):
    """Links of one pair of blocks of a candidate group, as a spanning forest."""
    needed = matches_needed(percent / 100, miss)
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        ids, at = np.unique(table.column("class_id").to_numpy(), return_index=True)
        block = table.column("block").to_numpy()[at]
        texts = table.column("text")
        sets = [shingle_set(texts[int(i)].as_py(), words) for i in at]
        bands = np.stack([min_hashes(s, BANDS * BAND_SIZE, 1) for s in sets]).reshape(-1, BANDS, BAND_SIZE)
        bands = np.ascontiguousarray(bands).view(f"V{4 * BAND_SIZE}")[..., 0]
        bands = np.unique(bands.ravel(), return_inverse=True)[1].reshape(-1, BANDS)
        sketches = np.stack([min_hashes(s, SKETCH, 2) for s in sets]).astype(np.uint8)
        sizes = np.array([len(s) for s in sets])
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
        ends = np.cumsum(sizes)
        present = np.zeros(int(codes.max()) + 1, bool)
        forest, links = _Forest(len(ids)), []
        across = table.column("left")[0].as_py() != table.column("right")[0].as_py()
        for i in range(len(ids) - 1):
            rest = np.arange(i + 1, len(ids))
            rest = rest[forest.root[rest] != forest.root[i]]
            if across:
                rest = rest[block[rest] != block[i]]
            rest = rest[(bands[rest] == bands[i]).any(axis=1)]
            equal = np.zeros(len(rest), np.int64)
            for k, least in enumerate(needed):
                part = slice(k * BATCH, (k + 1) * BATCH)
                equal += (sketches[rest, part] == sketches[i, part]).sum(axis=1)
                rest, equal = rest[equal >= least], equal[equal >= least]
            if not len(rest):
                continue
            own = codes[ends[i] - sizes[i]:ends[i]]
            present[own] = True
            shared = np.array([np.count_nonzero(present[codes[ends[j] - sizes[j]:ends[j]]]) for j in rest])
            present[own] = False
            linked = rest[100 * shared >= percent * (sizes[rest] + sizes[i] - shared)]
            links += [(ids[i], ids[j]) for j in forest.join(i, linked)]
        return pa.table([pa.array([int(a) for a, _ in links], pa.int64()),
                         pa.array([int(b) for _, b in links], pa.int64())], schema=schema)

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                    words: int = 5, percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """Each document's group of near-duplicates.

    Two documents are linked when their sets of ``words``-word shingles overlap
    by ``percent`` of 100 or more of their union.  Returns one row per row of
    ``docs``: the id column, ``n_shingles``, ``component_id`` (the smallest id
    reachable by links, its own included) and ``kept`` (whether it is that one).

    * Equal shingle sets count as one text from the start, so exact copies never
      meet in pairs.
    * Texts that share a band of min-hashes fall into one candidate group, found
      as connected components of links to each band's smallest text.  A group is
      cut into blocks of bounded size; only pairs of blocks meet in a task.
    * There, pairs that share a band are compared by batches of hashes and dropped
      once the posterior probability of a sufficient similarity is below ``miss``.
      The rest is verified on the full shingle sets, and only a spanning forest
      of the links leaves the task.

    NULL, empty and blank texts have no shingles, link with nothing and keep
    their own id.  Texts with fewer words than a shingle are one shingle.  A NULL
    id is never a component's id unless no member has one; repeated ids give
    repeated rows.  Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    described = staged(rows.mapInArrow(
        _describe(words), "id long, text_key long, n_bytes long, n_shingles long, class_id long, bands array<long>"),
        "sketches")

    classes = described.where("class_id is not null").groupBy("class_id").agg(
        F.min("id").alias("first_id"),
        F.min(F.struct("id", "text_key", "n_bytes")).alias("sample"))
    keys = (described.where("class_id is not null").select("class_id", F.explode("bands").alias("band")))
    lowest = (keys.groupBy("band").agg(F.min("class_id").alias("lowest"), F.max("class_id").alias("highest"))
              .where("lowest < highest").drop("highest"))
    candidates = connected_components(
        keys.join(lowest, "band").where("class_id > lowest").select("class_id", "lowest"))

    members = (candidates.select(F.col("node").alias("class_id"), "component")
               .unionByName(candidates.select(F.col("component").alias("class_id"), "component").distinct())
               .join(classes.select("class_id", "sample.*"), "class_id"))
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_bytes") / BLOCK_BYTES).cast("int").alias("blocks"))
    placed = (members.join(blocks, "component")
              .withColumn("block", F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")))
    met = (placed.join(rows, placed["id"].eqNullSafe(rows["id"]) & (placed["text_key"] == rows["text_key"]))
           .select("component", "class_id", "block", "text",
                   F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
           .select("component", "class_id", "block", "text", F.least("block", "other").alias("left"),
                   F.greatest("block", "other").alias("right")))
    links = (met.groupBy("component", "left", "right")
             .applyInArrow(_verify(words, percent, miss), "a long, b long"))
    linked = connected_components(links)

    linked = (linked.select(F.col("node").alias("class_id"), "component")
              .unionByName(linked.select(F.col("component").alias("class_id"), "component").distinct()))
    named = linked.join(classes.select("class_id", "first_id"), "class_id")
    lowest_ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = (classes.select("class_id", "first_id")
              .join(named.join(lowest_ids, "component").select("class_id", "component_id"), "class_id", "left")
              .select("class_id", F.coalesce("component_id", "first_id").alias("component_id")))
    return (described.select("id", "n_shingles", "class_id").join(groups, "class_id", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))


def keep_one_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns unchanged.

    Of rows that repeat an id one stays.  Rows with a NULL id all stay, since no
    result can name them.
    """
    kept = near_duplicates(docs, id_col, text_col, **settings).where("kept").select(id_col)
    return (docs.join(kept.distinct(), id_col, "left_semi").dropDuplicates([id_col])
            .unionByName(docs.where(F.col(id_col).isNull())))

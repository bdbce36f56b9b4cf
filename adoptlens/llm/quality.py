"""Document quality by a generalised additive model with pairwise interactions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adoptlens.llm.shingles import word_hashes
from adoptlens.llm.staging import staged

#: What is measured of a text; every share is between 0 and 1.
FEATURES = ("log_words", "word_length", "symbols", "capitals", "digits", "marks", "bars",
            "same_as_last", "distinct", "one_letter", "log_line_words", "worst_symbols", "worst_repeats")
#: Labelled rows that the model is fitted on, at most.
SAMPLE = 20_000
#: Bins of a feature, of a feature within a pair, and pairs kept.
BINS, PAIR_BINS, PAIRS = 48, 8, 6
#: Words in the windows of the ``worst_`` features.
WINDOW = 40

_KIND = np.zeros(256, np.uint8)
for _kind, _characters in enumerate((b" \t\n\x0b\x0c\r", b"#$%&*+<=>@\\^_`{}~!", bytes(range(65, 91)),
                                     bytes(range(48, 58)), b".,;:?", b"|"), start=1):
    _KIND[list(_characters)] = _kind


def measures(text: bytes | None) -> list[float]:
    """The features of one text; all zero for NULL and blank texts."""
    text = text or b""
    words = word_hashes(text)
    if not len(words):
        return [0.0] * len(FEATURES)
    kinds = _KIND[np.frombuffer(text, np.uint8)]
    spaces, symbols, capitals, digits, marks, bars = np.bincount(kinds, minlength=7)[1:7]
    solid = len(text) - spaces
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[2:] |= words[2:] == words[:-2]
    # Symbols by word: the running count at each word's end.
    edge = np.flatnonzero(np.diff(kinds == 1, prepend=True, append=True))
    odd = np.cumsum((kinds == 2) | (kinds == 6))
    marked = np.diff(odd[edge[1::2] - 1], prepend=0) > 0
    lines = text.count(b"\n") + 1
    single = np.count_nonzero(np.diff(edge)[::2] == 1)
    return [np.log1p(len(words)), min(solid / len(words), 30.0), symbols / solid, capitals / solid,
            digits / solid, marks / solid, bars / solid, again.mean(), len(np.unique(words)) / len(words),
            single / len(words), np.log1p(len(words) / lines), _worst(marked), _worst(again)]


def _worst(flags: np.ndarray) -> float:
    """The largest share of flagged words in any window of the text."""
    sums = np.concatenate(([0], np.cumsum(flags)))
    size = min(WINDOW, len(flags))
    return float((sums[size:] - sums[:-size]).max() / size)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [measures(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, pa.list_(pa.float32()))],
                                         names=["id", "features"])


@dataclass
class AdditiveModel:
    """Lookup tables of a fitted model: one per feature and one per pair of features."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features: a sum of looked-up values."""
        total = np.full(len(rows), self.base)
        for f, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[f], rows[:, f], "right")]
        coarse = [np.searchsorted(e, rows[:, f], "right") for f, e in enumerate(self.pair_edges)]
        for a, b, table in self.pairs:
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins, method="nearest")).astype(np.float32)


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A regression tree over ordered bins: each bin's leaf value."""
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        rest_g, rest_w = gradient.sum() - g, weight.sum() - w
        cut = int(np.argmax(g * g / (w + 1) + rest_g * rest_g / (rest_w + 1))) + 1
        return np.concatenate((_tree(gradient[:cut], weight[:cut], depth - 1),
                               _tree(gradient[cut:], weight[cut:], depth - 1)))
    return np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree with one cut in each of two features: its gain and the leaf values."""
    g, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    parts = []
    for x in (g, w):
        corner, left, top, whole = x[1:-1, 1:-1], x[1:-1, -1:], x[-1:, 1:-1], x[-1, -1]
        parts.append(np.stack([corner, left - corner, top - corner, whole - left - top + corner]))
    if not parts[0].size:
        return 0.0, np.zeros_like(gradient)
    gain = (parts[0] ** 2 / (parts[1] + 1)).sum(0)
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    values = _leaf(parts[0][:, i, j], parts[1][:, i, j])
    out = np.empty_like(gradient)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = values
    return float(gain[i, j]), out


def fit_additive(rows: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15) -> AdditiveModel:
    """Boost shallow trees in turn over the features, then over the pairs that still explain most.

    Every tree sees one feature (or one pair), so the sum of a feature's trees is a
    lookup table over its bins.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))),
                          [_edges(column, BINS) for column in rows.T], [],
                          [_edges(column, PAIR_BINS) for column in rows.T], [])
    bins = [np.searchsorted(e, rows[:, f], "right") for f, e in enumerate(model.edges)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(rows), model.base)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for f, table in enumerate(model.tables):
            gradient, weight = residuals()
            step = rate * _tree(np.bincount(bins[f], gradient, len(table)), np.bincount(bins[f], weight, len(table)))
            table += step
            total += step[bins[f]]

    coarse = [np.searchsorted(e, rows[:, f], "right") for f, e in enumerate(model.pair_edges)]

    def quadrants(a: int, b: int) -> tuple[float, np.ndarray]:
        shape = len(model.pair_edges[a]) + 1, len(model.pair_edges[b]) + 1
        cell = coarse[a] * shape[1] + coarse[b]
        gradient, weight = residuals()
        return _quadrants(*(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in (gradient, weight)))

    gains = sorted(((quadrants(a, b)[0], a, b) for a, b in combinations(range(rows.shape[1]), 2)), reverse=True)
    model.pairs = [(a, b, np.zeros_like(quadrants(a, b)[1])) for _, a, b in gains[:PAIRS]]
    for _ in range(rounds // 3):
        for a, b, table in model.pairs:
            step = rate * quadrants(a, b)[1]
            table += step
            total += step[coarse[a], coarse[b]]
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", *, threshold: float = 0.7, folds: int = 4, held_out: int = 2,
                   unlearned: float = 0.5) -> DataFrame:
    """The quality of every text, learned from labelled ones.

    Returns per row of ``docs``: the id column, ``held_out`` (whether crc32 of the id
    as text, modulo ``folds``, is ``held_out``; the labels of such rows are never
    used), ``score`` (0 to 1, the estimated probability of label 1) and
    ``predicted`` (1 from ``threshold`` on).

    The whole text of every document is measured once (:data:`FEATURES`).  The model
    is fitted on at most ``SAMPLE`` labelled rows, those of the smallest hash of the
    id, and scores all rows by adding up looked-up values.  Without any usable label
    every score is ``unlearned``; with a single class it is near that class for all.  NULL and
    empty texts have zero features and are scored like others.  Labels other than 0
    and 1 and labels without a document are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    measured = staged(rows.mapInArrow(_measure, f"id {kind}, features array<float>"), "features")
    fold = F.coalesce(F.crc32(F.col("id").cast("string").cast("binary")) % folds == held_out, F.lit(False))
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
             .where(F.col("label").isin(0, 1) & ~fold))
    sample = (known.join(measured, "id").orderBy(F.xxhash64("id"), "id", "label").limit(SAMPLE)
              .select("features", "label").toPandas())
    model = None
    if len(sample):
        model = fit_additive(np.stack(sample["features"]).astype(np.float32), sample["label"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            scores = model.scores(values) if model else np.full(len(batch), unlearned)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())],
                                             names=["id", "score"])

    return (measured.mapInArrow(score, f"id {kind}, score double")
            .select(F.col("id").alias(id_col), fold.alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))

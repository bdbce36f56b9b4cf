"""Toxicity of documents, read through common ways of disguising words.

Disguised words (``1d1ot``, ``s t u p i d``, ``loooser``) are restored first: a
word is seen as the output of a noisy channel that swaps letters for look-alikes,
puts marks or spaces between them, or repeats them.  The Viterbi algorithm finds
the likeliest original under a character model of the whole corpus.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Characters that stand for letters.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "¡": "i", "£": "l"}
#: Letters of another script that look like Latin ones, within a word of Latin letters.
SAME_SHAPE = str.maketrans("авекмнорстухіјѕαεικνορτυχ", "abekmhopctyxijsaeikvoptux")
#: Natural logarithms of the channel's probabilities: a swapped letter, an inserted
#: mark, a repeated letter, and a space that does separate words.
SWAP, INSERT, REPEAT, SPACE = log(0.05), log(0.05), log(0.1), log(0.05)
#: Letters of the character model (a to z without accents, and the word's edge), and its order.
LETTERS, ORDER = 27, 4
#: Labelled rows that the classifier is fitted on, and features that it keeps, at most.
SAMPLE, KEPT = 8_000, 2_000
#: Standard errors by which a feature must speak for label 1.
SURE = 2.5
#: Words that a worker remembers.
REMEMBERED = 400_000
#: Characters that are restored at a time in very long strings.
LONGEST = 10_000

_PREFIXES = (3, 4, 5, 6)
_EDGES = "\"'`.,;:?!*%&#$|()[]{}<>«»„“”…-_~=/\\"
#: Marks around a word that stand for no letter.
_MARKS = "".join(x for x in _EDGES if x not in LOOKALIKES)
_DOUBLED = re.compile(r"(.)\1")
#: Single letters with marks or spaces between them.  No character is both, so that a row of marks is read once.
_SPACED = re.compile(r"(?<!\S)[^\s.,;:_\-*](?:[ _.\-*]{1,2}[^\s.,;:_\-*]){2,}(?![^\s.,;:!?])")


@lru_cache(maxsize=4096)
def letter(character: str) -> int:
    """The number of a letter without its accent, 1 to 26; 0 for anything else."""
    base = unicodedata.normalize("NFD", character.lower())[:1]
    return ord(base) - 96 if "a" <= base <= "z" else 0


def _count_characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run of ``ORDER`` letters occurs in the texts of a task."""
    codes = np.array([letter(chr(c)) for c in range(256)], np.int32)
    total = np.zeros(LETTERS ** ORDER, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            data = (text.as_py() or "").encode("latin-1", "replace")
            for start in range(0, len(data), 1 << 20):
                run = codes[np.frombuffer(data[start:start + (1 << 20) + ORDER - 1], np.uint8)]
                if len(run) >= ORDER:
                    grams = run[:len(run) - ORDER + 1].copy()
                    for i in range(1, ORDER):
                        grams = grams * LETTERS + run[i:len(run) - ORDER + 1 + i]
                    found, times = np.unique(grams, return_counts=True)
                    total[found] += times
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], names=["gram", "n"])


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log-probabilities of a letter after the three before it, from all texts.

    Only sums over the corpus reach the driver, at most ``LETTERS ** ORDER`` numbers.
    Unseen runs borrow from shorter ones; an empty corpus gives equal chances.
    """
    counts = (docs.select(F.col(text_col).cast("string").alias("text"))
              .mapInArrow(_count_characters, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow())
    table = np.zeros(LETTERS ** ORDER)
    table[counts.column("gram").to_numpy()] = counts.column("n").to_numpy()
    table = table.reshape((LETTERS,) * ORDER)
    chance = np.full(LETTERS, 1 / LETTERS)
    for order in range(1, ORDER + 1):
        seen = table.sum(axis=tuple(range(ORDER - order)))
        chance = (seen + 5 * chance) / (seen.sum(axis=-1, keepdims=True) + 5)
    return np.log(chance).astype(np.float32).ravel()


def restore(written: str, model: Sequence[float]) -> str:
    """The likeliest original of a lower-case word or of spaced-out letters.

    Strings without white space can be very long, as encoded data are; they are restored
    in pieces of ``LONGEST`` characters.
    """
    if len(written) > LONGEST:
        return "".join(restore(written[i:i + LONGEST], model) for i in range(0, len(written), LONGEST))
    contexts = LETTERS ** (ORDER - 1)
    # By context: the value of the best way there, and its letters as a chain from the last one back.
    paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
    for character in written:
        number = letter(character)
        ways = [(character, number, 0.0)] if number else [
            (x, letter(x), SWAP) for x in LOOKALIKES.get(character, "")]
        if character == " ":
            ways.append((" ", 0, SPACE))
        after: dict[int, tuple[float, tuple | None]] = {}
        for context, (value, text) in paths.items():
            for original, its, cost in ways:
                at = context * LETTERS + its
                reached, total = at % contexts, value + cost + model[at]
                if reached not in after or after[reached][0] < total:
                    after[reached] = total, (original, text)
            if not number or text and text[0] == character:
                total = value + (REPEAT if number else INSERT)
                if context not in after or after[context][0] < total:
                    after[context] = total, text
        paths = after
    _, text = max(((value + model[context * LETTERS], text) for context, (value, text) in paths.items()),
                  key=lambda path: path[0])
    found = []
    while text:
        original, text = text
        found.append(original)
    return "".join(reversed(found))


def plain_letters(word: str) -> str:
    """A lower-case word without accents, in letters of usual width and, if it has Latin letters, only such."""
    parts = "".join(x for x in unicodedata.normalize("NFKD", word) if not unicodedata.combining(x))
    return parts.translate(SAME_SHAPE) if any("a" <= x <= "z" for x in parts) else parts


def forms(word: str, model: Sequence[float]) -> list[str]:
    """What a lower-case word may say: itself without marks around it, and restored if it may be disguised.

    Look-alikes, at its ends too, and doubled letters may disguise a word; numbers stay
    numbers.  Accents, wide letters and letters of other scripts may disguise it too.
    """
    plain = word if word.isascii() else plain_letters(word)
    return _forms(word, model) + (_forms(plain, model) if plain != word else [])


def _forms(word: str, model: Sequence[float]) -> list[str]:
    shown = word.strip(_MARKS)
    if shown.isalpha() and not _DOUBLED.search(shown):
        return [shown]
    plain = [part for part in re.split(r"[\W\d_]+", shown) if part]
    if plain:
        return plain + restore(shown, model).split()
    # Marks alone may each stand for a letter.
    return ["".join(LOOKALIKES[x][0] for x in shown)] if LOOKALIKES.keys() >= set(shown) and not shown.isdigit() else []


def features(word: str) -> Iterable[int]:
    """Numbers for a word and for its beginnings, which related words share."""
    yield crc32(word.encode())
    for size in _PREFIXES:
        if len(word) >= size:
            yield crc32(b"^" + word[:size].encode())


class Reader:
    """The features of texts; ``known`` limits them to those of a fitted model."""

    def __init__(self, model: np.ndarray, known: dict[int, int] | None = None):
        self.model, self.known = model.tolist(), known  # single numbers are read faster from a list
        self.words: dict[str, tuple[int, ...]] = {}

    def _of(self, word: str) -> tuple[int, ...]:
        found = {x for form in forms(word, self.model) for x in features(form)}
        return tuple(found if self.known is None else (self.known[x] for x in found if x in self.known))

    def read(self, text: str | None) -> set[int]:
        text = (text or "").lower()
        words = set(text.split())
        if len(self.words) > REMEMBERED:
            self.words.clear()
        for word in words.difference(self.words):
            self.words[word] = self._of(word)
        found = set().union(*map(self.words.__getitem__, words))
        for run in _SPACED.findall(text):
            for word in restore(run, self.model).split():
                found.update(self._of(word))
        return found


def fit_logistic(rows: np.ndarray, columns: np.ndarray, width: int, labels: np.ndarray,
                 steps: int = 600, decay: float = 5e-5, dropped: float = 0.4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model of rows given as their present columns.

    Each step leaves out a random part of what is present, so that one telling word
    is enough where the labelled texts have several.  A row of label 1 of which
    nothing is left does not count in that step.
    """
    rng = np.random.default_rng(5)
    weights, bias = np.zeros(width), log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    slow, fast = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        left = rng.random(len(rows)) >= dropped
        row, column = rows[left], columns[left]
        counted = (labels == 0) | (np.bincount(row, minlength=len(labels)) > 0)
        chance = 1 / (1 + np.exp(-bias - np.bincount(row, weights[column], len(labels))))
        error = (chance - labels) * counted / len(labels)
        gradient = np.append(np.bincount(column, error[row], width) + decay * weights, error.sum())
        slow = 0.9 * slow + 0.1 * gradient
        fast = 0.99 * fast + 0.01 * gradient ** 2
        move = 0.1 * (slow / (1 - 0.9 ** step)) / (np.sqrt(fast / (1 - 0.99 ** step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)


def fit_words(found: list[np.ndarray], labels: np.ndarray) -> tuple[dict[int, int], np.ndarray, float]:
    """The features that speak for label 1, their weights and the bias.

    Features are ranked by how many standard errors their log-odds ratio lies above
    zero; the ``KEPT`` first above ``SURE`` errors get a weight.
    """
    sizes = np.array([len(x) for x in found], np.int64)
    rows = np.repeat(np.arange(len(found)), sizes)
    ids, columns = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_inverse=True)
    with_1 = np.bincount(columns, labels[rows], len(ids)) + 0.5
    with_0 = np.bincount(columns, 1 - labels[rows], len(ids)) + 0.5
    without_1, without_0 = labels.sum() + 1 - with_1, len(labels) - labels.sum() + 1 - with_0
    ratio = np.log(with_1 * without_0 / (with_0 * without_1))
    strength = ratio / np.sqrt(1 / with_1 + 1 / with_0 + 1 / without_1 + 1 / without_0)
    best = np.argsort(-strength, kind="stable")[:KEPT]
    best = best[strength[best] > SURE]
    place = np.full(len(ids), -1)
    place[best] = np.arange(len(best))
    kept = place[columns] >= 0
    weights, bias = fit_logistic(rows[kept], place[columns[kept]], len(best), labels)
    return {int(x): i for i, x in enumerate(ids[best])}, weights, bias


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", *, threshold: float = 0.5, folds: int = 5, held_out: int = 0) -> DataFrame:
    """The toxicity of every text, learned from labelled ones.

    Returns per row of ``docs``: the id column, ``held_out`` (whether crc32 of the id
    as text, modulo ``folds``, is ``held_out``; the labels of such rows are never
    used), ``score`` (0 to 1, the estimated probability of label 1) and
    ``predicted`` (1 from ``threshold`` on).

    The character model behind the restoration counts all texts.  The classifier is
    fitted on at most ``SAMPLE`` labelled rows, those of the smallest hash of the id,
    and scores every whole text by the words and word beginnings in it.  NULL and
    empty texts get the score of a text without any telling word; without usable
    labels every score is 0.5.  Labels other than 0 and 1 are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    model = spark.sparkContext.broadcast(character_model(docs, text_col))
    fold = F.coalesce(F.crc32(F.col("id").cast("string").cast("binary")) % folds == held_out, F.lit(False))
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
             .where(F.col("label").isin(0, 1) & ~fold)
             .join(docs.select(F.col(id_col).alias("id")), "id", "left_semi")
             .orderBy(F.xxhash64("id"), "id", "label").limit(SAMPLE))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model.value)
        for batch in batches:
            found = [sorted(reader.read(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.int64()))],
                                             names=["label", "found"])

    sample = (rows.join(F.broadcast(known), "id").select("label", "text")
              .mapInArrow(read, "label int, found array<long>").toArrow())
    fitted = None
    if len(sample):
        found = [x.values.to_numpy() for x in sample.column("found")]
        fitted = fit_words(found, sample.column("label").to_numpy().astype(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, weights, bias = fitted or ({}, np.zeros(0), 0.0)
        reader = Reader(model.value, places)
        for batch in batches:
            sums = [bias + sum(weights[i] for i in reader.read(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(1 / (1 + np.exp(-np.array(sums, float))), pa.float64())],
                names=["id", "score"])

    return (rows.mapInArrow(score, f"id {kind}, score double")
            .select(F.col("id").alias(id_col), fold.alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))

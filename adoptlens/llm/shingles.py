"""Word and shingle hashes of texts, computed on whole byte arrays.

Words are the runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, after A-Z are lower-cased.  A word's hash is a
polynomial in its bytes modulo 2**64, read off prefix sums over the text, so no
Python object is made per word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_PIECE = 1 << 18
_SPACES = b" \t\n\x0b\x0c\r"
_IS_SPACE = np.isin(np.arange(256), list(_SPACES))


@lru_cache(maxsize=1)
def _piece_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_PIECE + 1)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        run = np.full(n, base, np.uint64)
        run[0] = 1
        out.append(np.cumprod(run, dtype=np.uint64))
    return out[0], out[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = (values ^ (values >> np.uint64(31))) * _STEP
    return values ^ (values >> np.uint64(29))


def _pieces(data: bytes):
    """Parts of at most ``_PIECE`` bytes cut at white space; a longer word is one part."""
    start = 0
    while len(data) - start > _PIECE:
        end = start + _PIECE
        cut = max(data.rfind(bytes([c]), start, end) for c in _SPACES)
        if cut <= start:
            later = [p for c in _SPACES if (p := data.find(bytes([c]), end)) >= 0]
            cut = min(later, default=len(data))
        yield data[start:cut]
        start = cut
    yield data[start:]


def located_words(text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each word of a UTF-8 text, with the bytes where it starts and ends."""
    found, offset = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
    for piece in _pieces((text or b"").lower()):
        if not piece:
            continue
        codes = np.frombuffer(piece, np.uint8)
        powers, inverses = _piece_powers() if len(codes) <= _PIECE else _powers(len(codes) + 1)
        edge = np.flatnonzero(np.diff(_IS_SPACE[codes], prepend=True, append=True))
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + np.uint64(1)) * powers[:len(codes)], out=sums[1:])
        starts, ends = edge[::2], edge[1::2]
        found.append((mix((sums[ends] - sums[starts]) * inverses[starts]), starts + offset, ends + offset))
        offset += len(piece)
    return tuple(map(np.concatenate, zip(*found)))


def word_hashes(text: bytes | None) -> np.ndarray:
    """One hash per word of a UTF-8 text, in order; none for NULL or blank texts."""
    return located_words(text)[0]


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run of words from a start up to an end."""
    powers, inverses = _piece_powers() if len(words) <= _PIECE else _powers(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers[:len(words)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words; a shorter text is one shingle, an empty one none."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = total * _STEP + words[i:i + count]
    return mix(total)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """The distinct shingle hashes of a text, ascending."""
    return np.unique(shingle_hashes(word_hashes(text), size))

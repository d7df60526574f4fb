"""Words of whole text columns as numpy arrays, for use inside Spark's Arrow tasks.

A text's words are its runs of bytes other than space and tab to carriage
return, with A-Z lower-cased.  Each word is known by a 64-bit hash.  A null text
has no words.  Texts are scanned about a megabyte at a time, so memory is bound
by that or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SCAN_BYTES = 1 << 20

_rng = np.random.default_rng(20240607)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_BYTE_VALUE = _rng.integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C13
_ORDER_VALUE = _rng.integers(0, 1 << 64, 64, dtype=np.uint64) | np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, SCAN_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span ``data[start:end]``, all spans at once by differences of one running sum."""
    up, down = _base_powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


class Words:
    """The words of a run of adjoining texts.

    ``start`` and ``end`` are byte positions in ``raw``; words ``first[i]`` to
    ``first[i + 1]`` belong to text ``i``.
    """

    def __init__(self, raw: np.ndarray, bounds: np.ndarray):
        self.raw, self.lower = raw, _LOWER[raw]
        solid = ~_BLANK[raw]
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        ends[:-1] &= ~solid[1:]
        inner = bounds[(bounds > 0) & (bounds < len(raw))]
        begins[inner] |= solid[inner]
        ends[inner - 1] |= solid[inner - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, bounds)
        self.hash = span_hashes(self.lower, self.start, self.end)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def word_runs(texts: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """Scan an Arrow string column; yields (first row, end row, their words)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SCAN_BYTES, side="right")) - 1)
        yield row, end, Words(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of ``width``-word shingles: sorted distinct hashes, and where each text's begin.

    A text of fewer words has one shingle, its whole word sequence; a text without words has none.
    """
    n = len(words.hash)
    counts = words.counts()
    padded = np.concatenate([words.hash, np.zeros(width, np.uint64)])
    value = np.zeros(n, np.uint64)
    left = np.repeat(words.first[1:], counts) - np.arange(n)  # words from here to the text's end
    for i in range(width):
        value += np.where(left > i, padded[i : i + n], np.uint64(0)) * _ORDER_VALUE[i]
    value = mix(value + np.minimum(left, width).astype(np.uint64))
    keep = left >= width
    short = words.first[:-1][(counts > 0) & (counts < width)]
    keep[short] = True
    bounds = np.concatenate([[0], np.cumsum(keep)])[words.first]
    value = value[keep]
    fresh = np.ones(len(value), bool)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a > 1:
            part = value[a:b]
            part.sort()
            np.not_equal(part[1:], part[:-1], out=fresh[a + 1 : b])
    return value[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]

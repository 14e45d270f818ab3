"""Word positions and hashes of whole Arrow text columns, as NumPy arrays.

Words are runs of bytes other than space and ``\\t\\n\\v\\f\\r``. Every hash is
a polynomial over the word's bytes modulo 2**64, read off one prefix sum, so
a column is hashed without a Python loop over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finalizer of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), kept for the life of the worker."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(1 << (n - 1).bit_length(), 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


@dataclass
class TextSlice:
    """Consecutive rows of a text column.

    ``start`` and ``end`` are byte positions of the words in ``data``; words
    ``words[i]`` to ``words[i + 1]`` belong to row ``first_row + i``, whose
    text is ``data[rows[i]:rows[i + 1]]``.
    """

    first_row: int
    data: np.ndarray
    rows: np.ndarray
    words: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sums: np.ndarray

    def __len__(self) -> int:
        return len(self.rows) - 1

    def hashes(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """Hash of each span of bytes; of each word if no spans are given."""
        start, end = (self.start, self.end) if start is None else (start, end)
        length = (end - start).astype(np.uint64)
        return mix((self.sums[end] - self.sums[start]) * _power(_INVERSE, len(self.data) + 1)[start] + length)

    def string(self, start: int, end: int) -> str:
        return self.data[start:end].tobytes().decode("utf-8", "replace")


def text_slices(column: pa.Array, fold_case: bool = False, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into slices of whole rows, of about ``slice_bytes``
    (one longer text makes a slice of its own). Nulls count as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    size = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return
    _, at, raw = column.buffers()
    offsets = np.frombuffer(at, dtype=size)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    everything = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    codes, row = _FOLDED if fold_case else _CODES, 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        last = min(last, len(column))
        data, rows = everything[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(codes[data] * _power(_BASE, len(data)), dtype=np.uint64, out=sums[1:])
        inside = np.zeros(len(data) + 2, dtype=bool)
        np.logical_not(_IS_SPACE[data], out=inside[1:-1])
        starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = rows[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        starts[edges] = inside[1:-1][edges]
        ends[edges - 1] = inside[1:-1][edges - 1]
        start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        yield TextSlice(row, data, rows, np.searchsorted(start, rows), start, end, sums)
        row = last


def window_hashes(words: np.ndarray, bounds: np.ndarray, size: int, whole_if_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words that lies within one row.

    ``bounds`` are the rows' first words and the end. Returns the hashes and
    their own bounds. With ``whole_if_short``, a row of fewer words (but at
    least one) gives one hash, of its whole sequence.
    """
    counts = np.diff(bounds)
    n = np.maximum(counts - size + 1, 0)
    total = len(words)
    out = np.zeros(max(total - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        out *= np.uint64(_BASE)
        out += words[k:k + len(out)]
    firsts = np.repeat(bounds[:-1] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
    hashes = mix(out[firsts] if len(firsts) else np.zeros(0, np.uint64))
    short = np.flatnonzero((counts > 0) & (counts < size)) if whole_if_short else np.zeros(0, int)
    if len(short):
        extra = []
        for i in short:
            h = int(counts[i])
            for w in words[bounds[i]:bounds[i + 1]].tolist():
                h = (h * _BASE + w) % (1 << 64)
            extra.append(h)
        at = np.concatenate([[0], np.cumsum(n)])[short]
        hashes = np.insert(hashes, at, mix(np.array(extra, dtype=np.uint64)))
        n[short] = 1
    return hashes, np.concatenate([[0], np.cumsum(n)])


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words of one text; long runs cost no more than short ones."""
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _power(_BASE, len(words)), dtype=np.uint64, out=sums[1:])
    n = max(len(words) - size + 1, 0)
    return mix((sums[size:] - sums[:n]) * _power(_INVERSE, n)) if n else sums[:0]


def distinct_per_row(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's hashes in ascending order, once each, and their bounds."""
    hashes = hashes.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    keep = np.ones(len(hashes) + 1, dtype=bool)
    keep[1:-1] = hashes[1:] != hashes[:-1]
    keep[bounds] = True
    kept = np.concatenate([[0], np.cumsum(keep[:-1])])
    return hashes[keep[:-1]], kept[bounds]


class WordValues:
    """A number for every word, computed once for most of its occurrences.

    ``function`` maps a list of distinct words to an array. Values are kept in
    a table of fixed size; a word that was displaced is computed again.
    """

    def __init__(self, function, bits: int = 20):
        self.function = function
        self.keys = np.zeros(1 << bits, dtype=np.uint64)
        self.values = np.zeros(1 << bits, dtype=np.float32)

    def __call__(self, part: TextSlice) -> np.ndarray:
        hashes = part.hashes()
        slots = (hashes & np.uint64(len(self.keys) - 1)).astype(np.int64)
        out, missing = self.values[slots], np.flatnonzero(self.keys[slots] != hashes)
        if len(missing):
            new, first, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            at = missing[first]
            raw = part.data.tobytes()
            words = [raw[a:b].decode("utf-8", "replace") for a, b in zip(part.start[at].tolist(), part.end[at].tolist())]
            found = self.function(words)
            out[missing] = found[back]
            self.values[slots[at]] = found
            self.keys[slots[at]] = new
        return out

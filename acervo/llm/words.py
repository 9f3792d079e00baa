"""Vectorized words, hashes and word windows of Arrow string columns.

All functions work on the raw UTF-8 bytes of many documents at once.  Hashes
are 64-bit polynomial prefix sums with a final mix, so the hash of any word,
line or window is one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; one longer document is handled alone.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_U = np.uint64
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, _U), np.ones(1, _U))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, up to exponent ``n``."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, dtype=_U)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=_U))
        _powers = (tables[0], tables[1])
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Polynomial prefix sums of ``values``, for :func:`span_hashes`."""
    power, _ = _power_tables(len(values))
    out = np.zeros(len(values) + 1, dtype=_U)
    np.cumsum(values.astype(_U) * power[: len(values)], dtype=_U, out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end) of the sequence behind ``prefix``."""
    _, inverse = _power_tables(len(prefix))
    return mix((prefix[ends] - prefix[starts]) * inverse[starts])


@dataclass
class Slice:
    """Some consecutive documents of a column: their bytes and their words."""

    first: int  # position of the first document in the column
    data: np.ndarray  # bytes of all documents
    bounds: np.ndarray  # byte offsets of the documents, one more than documents
    starts: np.ndarray  # byte offsets of the words
    ends: np.ndarray
    word_bounds: np.ndarray  # word offsets of the documents

    @property
    def n_docs(self) -> int:
        return len(self.bounds) - 1

    def word_hashes(self) -> np.ndarray:
        # One is added so that a zero byte counts.
        return span_hashes(prefix_sums(self.data.astype(_U) + _U(1)), self.starts, self.ends)

    def word_docs(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_docs), np.diff(self.word_bounds))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and document of every window of ``size`` words within a document."""
        per_doc = np.maximum(np.diff(self.word_bounds) - size + 1, 0)
        docs = np.repeat(np.arange(self.n_docs), per_doc)
        before = np.concatenate(([0], np.cumsum(per_doc)[:-1])) if len(per_doc) else per_doc
        return np.arange(per_doc.sum()) - before[docs] + self.word_bounds[:-1][docs], docs

    def per_doc(self, flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Sum of ``flags`` within each pair of neighbouring ``bounds``."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[bounds[1:]] - total[bounds[:-1]]


def slices(column: pa.Array, lower: bool = False) -> Iterator[Slice]:
    """The documents of a string column in slices of bounded size; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(column))
        own = bounds[first : last + 1] - bounds[first]
        part = raw[bounds[first] : bounds[last]]
        yield _split(first, _LOWER[part] if lower else part, own)
        first = last


def _split(first: int, data: np.ndarray, bounds: np.ndarray) -> Slice:
    inside = _IS_WORD[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    # A document's edge ends a word even where two words would touch.
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] = inside[edges]
    edges = bounds[1:][bounds[1:] > 0] - 1
    stops[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return Slice(first, data, bounds, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds))


def repeated(keys: np.ndarray) -> np.ndarray:
    """For each key, whether it occurs more than once."""
    if not len(keys):
        return np.zeros(0, bool)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:]] = same
    found[order[:-1]] |= same
    return found


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Flags of the ``n`` words that windows of ``size`` words at ``starts`` cover."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + size, n), -1)
    return np.cumsum(steps[:-1]) > 0

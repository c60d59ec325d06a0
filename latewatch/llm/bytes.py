"""Vectorised text primitives over Arrow string columns.

A batch of texts is one run of UTF-8 bytes plus offsets, so words, word hashes and
n-gram hashes of many documents come from a few numpy passes over that run. A word is
a maximal run of bytes other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handed to numpy at once; a longer single document is taken whole.
SLICE_BYTES = 1 << 20

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: tuple[np.ndarray, np.ndarray] | None = None


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `limit` bytes of `column`, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes.astype(np.int64)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and where each text begins; null is empty."""
    column = pc.fill_null(column, "" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_string() if pa.types.is_string(column.type) else column.type)
    if pa.types.is_binary(column.type):
        column = column.cast(pa.large_binary())
    _, at, data = column.buffers()
    at = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return data, at - at[0]


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit numbers that spreads every input bit over the output."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if _powers is not None and len(_powers[0]) >= n:
        return _powers
    size = max(n, SLICE_BYTES + (1 << 18))
    made = []
    for base in (_BASE, _BASE_INVERSE):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        made.append(np.multiply.accumulate(table))
    if size <= 4 * SLICE_BYTES:
        _powers = (made[0], made[1])
    return made[0], made[1]


class PrefixHash:
    """64-bit hashes of any byte ranges of one run of bytes, each in constant time."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=self.sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


class Words:
    """Words of a batch of texts: byte range and hash of each, and each text's first word."""

    def __init__(self, column: pa.Array, lower: bool = True):
        self.data, self.at = utf8(column)
        if lower:
            self.data = _LOWER[self.data]
        word = ~_IS_SPACE[self.data]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        inner = self.at[(self.at > 0) & (self.at < len(word))]
        begins[inner] = word[inner]
        ends = word.copy()
        ends[:-1] &= ~word[1:]
        ends[inner - 1] = word[inner - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.at)
        self.hash = PrefixHash(self.data).ranges(self.start, self.end) if len(word) else np.zeros(0, np.uint64)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the n words from each word on, and whether they lie in one text."""
        total = len(self.hash)
        if total < n:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        out = np.zeros(total - n + 1, np.uint64)
        for i in range(n):
            out = out * _BASE + self.hash[i : total - n + 1 + i]
        whole = np.ones(len(out), bool)
        for i in range(1, n):
            edge = self.first[1:-1] - i
            whole[edge[(edge >= 0) & (edge < len(out))]] = False
        return mix(out), whole

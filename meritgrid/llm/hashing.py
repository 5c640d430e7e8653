"""Vectorised hashing of bytes, words and windows over Arrow text columns.

Windows have prefix-sum polynomials modulo 2**64: one cumulative sum gives the hash
of any window of a sequence in constant time, whatever its length. Such polynomials
meet on some patterns of a thousand and more values, so words, which may be that long,
are hashed with a random factor for each place in the word instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_tables: dict[int, np.ndarray] = {}

#: A random 64-bit value for each byte value.
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _tables.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, U64)
        known[0] = 1
        _tables[base] = known = np.multiply.accumulate(known)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> U64(32))
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    return x


class WindowHash:
    """Hashes of arbitrary windows ``values[start:end]`` of one sequence."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.zeros(n + 1, U64)
        np.cumsum(values * _powers(_BASE, n), out=self.sums[1:])
        self.inverse = _powers(_INVERSE, n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def grams(self, k: int) -> np.ndarray:
        """Hashes of all windows of k values, by start."""
        n = len(self.sums) - k
        return mix((self.sums[k:] - self.sums[:n]) * self.inverse[:n])


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts behind each other, and where each text starts (nulls are empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(column: pa.Array | pa.ChunkedArray, size: int = 1 << 19) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in slices of about ``size`` bytes: first row, bytes, offsets. A longer text is a slice of its own."""
    data, offsets = text_bytes(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def _factors(n: int) -> np.ndarray:
    """An odd random factor for each of the first n places in a word."""
    known = _tables.get(0)
    if known is None or len(known) < n:
        _tables[0] = known = mix(np.arange(1, max(n, 1 << 12) + 1, dtype=U64)) | U64(1)
    return known


def span_hashes(data: np.ndarray, ink: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Hashes of the words that start at ``start`` and hold the bytes marked in ``ink``."""
    if not len(start):
        return np.zeros(0, U64)
    sizes = np.diff(np.append(start, len(data)))
    place = np.arange(start[0], len(data)) - np.repeat(start, sizes)
    found = BYTE_VALUES[data[start[0]:]] * ink[start[0]:]
    # blanks behind a word add nothing, so only the word's own length counts
    longest = int(place[ink[start[0]:]].max()) + 1
    found *= _factors(longest)[np.minimum(place, longest - 1)]
    return mix(np.add.reduceat(found, start - start[0]))


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of several texts, and the first word of each text.

    Words are the longest stretches without blanks (space, tab, line ends);
    ``lower`` folds A-Z to a-z first.
    """
    n = len(data)
    if not n:
        return np.zeros(0, U64), np.zeros(len(offsets), np.int64)
    if lower:
        data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    ink = ~((data == 32) | ((data >= 9) & (data <= 13)))
    before = np.zeros(n, bool)
    before[1:] = ink[:-1]
    before[offsets[offsets < n]] = False
    start = np.flatnonzero(ink & ~before)
    return span_hashes(data, ink, start), np.searchsorted(start, offsets)


def windows_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    least, covered = values, 1
    while covered * 2 <= width:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least

"""Vectorised hashing of UTF-8 text held in Arrow string columns.

All functions work on flat byte buffers, so a batch of documents costs a few numpy passes
instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once, few enough for their hashes to stay in the processor's cache; a single longer text is still processed whole.
SLICE_BYTES = 250_000

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a one-to-one map)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
#: The same values with A-Z treated as a-z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

#: Word separators: space, tab, line feed, vertical tab, form feed and carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


class Powers:
    """Powers of the hash multiplier and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up = _powers(_MULTIPLIER, n)
            self.down = _powers(_INVERSE, n)
        return self.up[:n], self.down[:n]


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


POWERS = Powers()


def prefix_hashes(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Running polynomial hash; entry ``i`` covers ``data[:i]``."""
    up, _ = POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * up[:-1], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` for each pair, independent of where the span lies."""
    _, down = POWERS.upto(len(sums))
    return (sums[ends] - sums[starts]) * down[starts]


def utf8_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes.

    Yields (first row, row after the last, bytes, row offsets into the bytes). Nulls are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, stop, raw[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row]
        row = stop


def word_spans(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each row's first word (one more at the end).

    ``between`` marks the bytes that separate words. A word never runs from one row into the next.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~between[data]
    starts_here = inside[1:] & ~inside[:-1]
    ends_here = inside[:-1] & ~inside[1:]
    cuts = bounds[1:-1]
    crossing = cuts[inside[cuts] & inside[cuts + 1]]
    starts_here[crossing] = True
    ends_here[crossing] = True
    starts = np.flatnonzero(starts_here)
    ends = np.flatnonzero(ends_here)
    return starts, ends, np.searchsorted(starts, bounds)


def shingle_sets(column: pa.Array, words: int = 5) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the ``words``-word shingles of every row, in row order.

    A-Z count as a-z. A row with fewer words has its whole sequence as one shingle; a row
    without words has none.
    """
    for first, stop, data, bounds in utf8_slices(column):
        starts, ends, first_word = word_spans(data, bounds)
        hashes = mix(span_hashes(prefix_hashes(data, FOLDED_VALUES), starts, ends) + (ends - starts).astype(np.uint64))
        up, _ = POWERS.upto(words + 1)
        grams = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
        for k in range(words):
            grams += hashes[k:k + len(grams)] * up[k + 1]
        grams = mix(grams)
        for row in range(stop - first):
            a, b = first_word[row], first_word[row + 1]
            if b - a >= words:
                yield np.unique(grams[a:b - words + 1])
            elif b > a:
                yield mix(np.array([(hashes[a:b] * up[1:b - a + 1]).sum(dtype=np.uint64)]) + np.uint64(b - a))
            else:
                yield np.zeros(0, dtype=np.uint64)

"""Words, lines and their 64-bit fingerprints, computed for many texts at once with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Fingerprints are polynomials over the bytes, read off prefix sums, so the cost per byte
is constant however long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

SLICE_BYTES = 1 << 19
_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < n."""
    out = np.full(n, base & (2**64 - 1), np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's base and of its inverse, kept between calls."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + (SLICE_BYTES >> 3))
        _powers["up"], _powers["down"] = _power(_BASE, size), _power(pow(_BASE, -1, 2**64), size)
    return _powers["up"], _powers["down"]


class Texts:
    """A few texts as one byte array: ``data``, and ``offsets`` of each text in it."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data, self.offsets = LOWER[data] if lower else data, offsets
        self._sums: np.ndarray | None = None

    def spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and the index of each text's first word (with the total at the end)."""
        inside = ~BLANK[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = self.offsets[:-1] < self.offsets[1:]
        a, z = self.offsets[:-1][filled], self.offsets[1:][filled] - 1
        first[a], last[z] = inside[a], inside[z]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.offsets)

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit fingerprints of the byte ranges ``[start, end)``; equal bytes give equal values."""
        up, down = powers(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_CODES[self.data] * up[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Fingerprints of ``width`` neighbouring words, one for each start; texts are not told apart."""
    n = max(0, len(words) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[k : k + n]
    return mix(out)


def text_arrays(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of an Arrow string column without copying; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), at.astype(np.int64)


def slices(column: pa.Array, lower: bool = False, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a column into runs of whole texts of about ``limit`` bytes (one text may be longer)."""
    data, offsets = text_arrays(column)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        stop = min(stop, len(column))
        lo, hi = offsets[start], offsets[stop]
        yield start, stop, Texts(data[lo:hi], offsets[start : stop + 1] - lo, lower)
        start = stop

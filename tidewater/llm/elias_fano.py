"""Elias-Fano coding of ascending integers.

Each number is split in two. The lower bits are stored as they are; the upper parts, which rise
slowly, are stored as a row of bits with one 1 for each number and one 0 for each step. A number
then takes about two bits more than the logarithm of the average gap, and the place of the i-th 1
gives the i-th number back. The places of every 512th 1 are kept so that it is found at once.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE = 512
HEAD = struct.Struct("<qqBqq")  # smallest value, count, lower bits, bytes of lower and upper parts


def pack(values: np.ndarray) -> bytes:
    """Encode a non-descending array of integers."""
    values = np.asarray(values, np.int64)
    low = int(values[0]) if len(values) else 0
    rest = (values - low).astype(np.uint64)
    span = int(rest[-1]) if len(values) else 0
    width = max(0, (span // max(1, len(values))).bit_length() - 1)
    bits = np.zeros((len(values), width), np.uint8)
    for k in range(width):
        bits[:, k] = rest >> np.uint64(k) & np.uint64(1)
    lower = np.packbits(bits, bitorder="little")
    ones = (rest >> np.uint64(width)).astype(np.int64) + np.arange(len(values))
    row = np.zeros(int(ones[-1]) + 1 if len(values) else 0, np.uint8)
    row[ones] = 1
    upper = np.packbits(row, bitorder="little")
    samples = ones[::SAMPLE].astype("<u4" if len(row) < 1 << 32 else "<u8")
    return HEAD.pack(low, len(values), width, len(lower), len(upper)) + lower.tobytes() + upper.tobytes() + samples.tobytes()


class Sequence:
    """Read access to a packed array; ``data`` may be a memory-mapped file."""

    def __init__(self, data: np.ndarray):
        self.low, self.count, self.width, lower, upper = HEAD.unpack(bytes(data[: HEAD.size]))
        self.lower = data[HEAD.size : HEAD.size + lower]
        self.upper = data[HEAD.size + lower : HEAD.size + lower + upper]
        samples = -(-self.count // SAMPLE)
        wide = upper * 8 >= 1 << 32
        at = HEAD.size + lower + upper
        self.samples = data[at : at + samples * (8 if wide else 4)].view("<u8" if wide else "<u4")
        self.size = at + samples * (8 if wide else 4)

    def __len__(self) -> int:
        return self.count

    def read(self, start: int, stop: int) -> np.ndarray:
        """The values with indices from ``start`` up to ``stop``."""
        stop = min(stop, self.count)
        if start >= stop:
            return np.zeros(0, np.int64)
        first = int(self.samples[start // SAMPLE])
        last = int(self.samples[(stop - 1) // SAMPLE + 1]) if (stop - 1) // SAMPLE + 1 < len(self.samples) else len(self.upper) * 8 - 1
        begin = first >> 3
        ones = np.flatnonzero(np.unpackbits(self.upper[begin : (last >> 3) + 1], bitorder="little")) + begin * 8
        skip = np.searchsorted(ones, first) + start % SAMPLE
        high = ones[skip : skip + stop - start] - np.arange(start, stop)
        if self.width:
            a, z = start * self.width, stop * self.width
            bits = np.unpackbits(self.lower[a >> 3 : (z + 7) >> 3], bitorder="little")[a & 7 :][: z - a].reshape(-1, self.width)
            high = (high << self.width) + bits @ (1 << np.arange(self.width, dtype=np.int64))
        return high + self.low

    def __getitem__(self, i: int) -> int:
        return int(self.read(i, i + 1)[0])

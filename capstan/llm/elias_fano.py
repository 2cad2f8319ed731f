"""Elias-Fano coded rising sequences in memory-mapped files.

A value is cut into low bits, kept in an array of whole bytes, and high bits, kept as a
unary-coded bit string: a one for each value and a zero whenever the high part rises. A
count of zeros for every 64 bits lets both be searched without decoding.
"""

from __future__ import annotations

import tempfile

import numpy as np

# For each byte and k, the place of its k-th zero bit, lowest bit first.
_ZERO_AT = np.array([[([i for i in range(8) if not b >> i & 1] + [8] * 8)[k] for k in range(8)]
                     for b in range(256)], np.uint8)


def mapped(values: np.ndarray) -> np.ndarray:
    """Write an array to an unnamed temporary file and map it back, so that its pages can
    leave memory. The file goes when the array does."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class EliasFano:
    """A rising sequence of unsigned integers below 2^63."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        spare = max(0, (top // max(1, self.size)).bit_length())
        self.low_bits = min(x for x in (0, 8, 16, 32, 64) if x >= spare or x == 64)
        shift = np.uint64(min(self.low_bits, 63))
        kind = {0: np.uint8, 8: np.uint8, 16: np.uint16, 32: np.uint32, 64: np.uint64}
        mask = np.uint64((1 << self.low_bits) - 1)
        self.lows = mapped((values & mask).astype(kind[self.low_bits]))
        highs = (values >> shift).astype(np.int64)
        length = (int(highs[-1]) if self.size else 0) + self.size + 1
        bits = np.zeros(-(-length // 64) * 64, np.uint8)
        bits[highs + np.arange(self.size)] = 1
        packed = np.packbits(bits, bitorder="little")
        zeros = 64 - np.bitwise_count(packed.view("<u8")).astype(np.int64)
        self.high_bits = mapped(packed)
        self.zeros = mapped(np.concatenate([[0], np.cumsum(zeros)]))
        self.last_high = int(highs[-1]) if self.size else 0

    def _ones_before_zero(self, k: np.ndarray) -> np.ndarray:
        """How many values have a high part of at most ``k``."""
        word = np.searchsorted(self.zeros, k, "right") - 1
        left = k - self.zeros[word]
        at = word * 8
        for _ in range(7):
            here = 8 - np.bitwise_count(self.high_bits[at]).astype(np.int64)
            on = (left >= here) & (at < word * 8 + 7)
            left -= np.where(on, here, 0)
            at += on
        return at * 8 + _ZERO_AT[self.high_bits[at], left] - k

    def successor(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each wanted value, the place of the first entry that is not smaller, and
        whether that entry equals it."""
        wanted = wanted.astype(np.uint64)
        if not self.size:
            return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
        high = (wanted >> np.uint64(min(self.low_bits, 63))).astype(np.int64)
        beyond = high > self.last_high
        high = np.minimum(high, self.last_high)
        low = (wanted & np.uint64((1 << self.low_bits) - 1)).astype(self.lows.dtype)
        end = self._ones_before_zero(high)
        at = np.where(high > 0, self._ones_before_zero(np.maximum(high - 1, 0)), 0)
        stop = end.copy()
        while (open_ := at < stop).any():
            middle = (at + stop) >> 1
            less = self.lows[np.minimum(middle, self.size - 1)] < low
            at = np.where(open_ & less, middle + 1, at)
            stop = np.where(open_ & ~less, middle, stop)
        found = (at < end) & ~beyond
        found[found] = self.lows[at[found]] == low[found]
        return np.where(beyond, self.size, at), found

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        places = np.asarray(places, np.int64)
        ones = np.arange(1, len(self.zeros)) * 64 - self.zeros[1:]
        word = np.searchsorted(ones, places, "right")
        left = places - (np.where(word > 0, ones[word - 1], 0))
        at = word * 8
        for _ in range(7):
            here = np.bitwise_count(self.high_bits[at]).astype(np.int64)
            on = (left >= here) & (at < word * 8 + 7)
            left -= np.where(on, here, 0)
            at += on
        position = at * 8 + _ZERO_AT[255 - self.high_bits[at], left]
        high = (position - places).astype(np.uint64)
        return (high << np.uint64(min(self.low_bits, 63))) | self.lows[places].astype(np.uint64)

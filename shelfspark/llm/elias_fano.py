"""Elias-Fano coding of increasing numbers, searched with numpy in place.

Each number's lower bits are packed side by side; its upper bits are written
in unary into a bit string, where the zeros end the runs of equal upper bits.
This takes about two bits more than the lower bits alone, and a lookup touches
only a few words, so the arrays can stay in a memory-mapped file.
"""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


def _select(words: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Position of the set bit number ``rank`` (from 0) of each word, found by halving."""
    at = np.zeros(len(words), dtype=np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        low = words & np.uint64((1 << width) - 1)
        ones = np.bitwise_count(low)
        beyond = rank >= ones
        rank = rank - ones * beyond
        at += width * beyond
        words = np.where(beyond, words >> np.uint64(width), low)
    return at


def encode(values: np.ndarray, universe: int) -> dict[str, np.ndarray]:
    """The arrays that code increasing uint64 values below ``universe``."""
    n = len(values)
    bits = min(56, max(0, (universe // max(n, 1)).bit_length() - 1))
    packed = np.zeros((n * bits + 7) // 8 + 8, dtype=np.uint8)
    for i in range(0, n, 65_536):  # a multiple of eight numbers fills whole bytes
        part = (values[i:i + 65_536, None] >> np.arange(bits, dtype=np.uint64)) & _ONE
        part = np.packbits(part.astype(np.uint8).ravel(), bitorder="little")
        packed[i * bits // 8:i * bits // 8 + len(part)] = part
    upper = np.zeros(-(-(n + (universe >> bits) + 2) // 64) * 64, dtype=np.uint8)
    for i in range(0, n, 65_536):
        part = (values[i:i + 65_536] >> np.uint64(bits)).astype(np.int64)
        upper[part + np.arange(i, i + len(part))] = 1
    words = np.packbits(upper, bitorder="little").view(np.uint64)
    ones = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))[:-1]
    zeros = np.arange(len(words)) * 64 - ones
    return {"bits": np.array([bits, n]), "lower": packed, "upper": words,
            "ones": ones.astype(np.uint32), "zeros": zeros.astype(np.uint32)}


class EliasFano:
    """Lookups in the arrays of ``encode``, for many numbers at once."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.bits, self.size = (int(x) for x in arrays["bits"])
        packed = arrays["lower"]
        # Eight bytes from any byte on, so that packed numbers need not be aligned.
        self.lower = np.ndarray(len(packed) - 7, "<u8", packed, strides=(1,))
        self.upper = arrays["upper"]
        # How many ones and zeros stand before each word of the upper bits.
        self.ones, self.zeros = arrays["ones"], arrays["zeros"]

    def _low(self, i: np.ndarray) -> np.ndarray:
        at = i * self.bits
        return (self.lower[at >> 3] >> (at & 7).astype(np.uint64)) & np.uint64((1 << self.bits) - 1)

    def get(self, i: np.ndarray) -> np.ndarray:
        """The numbers at these places."""
        word = np.searchsorted(self.ones, np.asarray(i).astype(np.uint32), side="right") - 1
        at = word * 64 + _select(self.upper[word], i - self.ones[word])
        return ((at - i).astype(np.uint64) << np.uint64(self.bits)) | self._low(i)

    def _up_to(self, upper: np.ndarray) -> np.ndarray:
        """How many numbers have at most these upper bits."""
        word = np.searchsorted(self.zeros, upper.astype(np.uint32), side="right") - 1
        return word * 64 + _select(~self.upper[word], upper - self.zeros[word]) - upper

    def _range(self, upper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From which and to which place the numbers have just these upper bits."""
        first = np.where(upper > 0, self._up_to(np.maximum(upper - 1, 0)), 0)
        at = first + upper  # the bit behind the zero that ends the numbers before
        rest = ~self.upper[at >> 6] >> (at & 63).astype(np.uint64)
        end = first + np.bitwise_count(rest ^ (rest - _ONE)) - 1  # the ones before the next zero
        beyond = np.flatnonzero(rest == 0)  # it is in a later word
        end[beyond] = self._up_to(upper[beyond])
        return first, end

    def find(self, values: np.ndarray) -> np.ndarray:
        """The places of these numbers; -1 for those not coded."""
        if not self.size:
            return np.full(len(values), -1)
        upper = (values >> np.uint64(self.bits)).astype(np.int64)
        wanted = values & np.uint64((1 << self.bits) - 1)
        at, end = self._range(upper)
        last, open_ = end.copy(), np.flatnonzero(at < end)
        while len(open_):  # bisect the lower bits, which increase where upper bits are equal
            middle = (at[open_] + last[open_]) >> 1
            less = self._low(middle) < wanted[open_]
            at[open_[less]] = middle[less] + 1
            last[open_[~less]] = middle[~less]
            open_ = open_[at[open_] < last[open_]]
        hit = at < end
        hit[hit] = self._low(at[hit]) == wanted[hit]
        return np.where(hit, at, -1)

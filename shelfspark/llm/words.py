"""Words of whole texts, as columns and as bytes inside Arrow tasks.

Two kinds of words are used.  *Spaced* words are runs of anything but ASCII
white space; *plain* words are runs of digits, letters and non-ASCII
characters.  Both lower-case A-Z only.  All their separators are ASCII, so
UTF-8 bytes can be cut without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
SPACED_WORD = r"[^\x20\x09-\x0D]+"
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _table(is_separator) -> bytes:
    lowered = [b + 32 if 65 <= b <= 90 else b for b in range(256)]
    return bytes(32 if is_separator(b) else b for b in lowered)


#: Byte translations that lower-case A-Z and turn every separator into a space.
SPACED = _table(lambda b: chr(b) in WHITE)
PLAIN = _table(lambda b: b < 128 and not (48 <= b <= 57 or 97 <= b <= 122))

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def count_words(text: Column) -> Column:
    """Number of spaced words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; empty for null."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def chunks(texts: list[bytes], max_bytes: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """(first, end) ranges of texts that hold about ``max_bytes`` together, one text at least."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text) + 1
        if size >= max_bytes:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1 modulo 2 ** 64."""
    if base not in _powers or len(_powers[base]) < n:
        factors = np.full(max(n, 1), base, dtype=np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class WordRun:
    """The words of several texts in one buffer: byte spans, owners and 64-bit hashes.

    ``start`` and ``end`` are byte positions in ``buffer``, ``owner`` is the
    index of the text a word belongs to.  Equal words have equal hashes.
    """

    def __init__(self, texts: list[bytes], table: bytes):
        self.buffer = b" ".join([*texts, b""]).translate(table)
        raw = np.frombuffer(self.buffer, dtype=np.uint8)
        edge = np.flatnonzero(np.diff(np.concatenate(([False], raw != 32, [False])).view(np.int8)))
        self.start, self.end = edge[::2], edge[1::2]
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.owner = np.searchsorted(ends, self.start, side="right")
        total = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[raw] * _power(_BASE, len(raw)), out=total[1:])
        shift = _power(_BASE_INVERSE, len(raw) + 1)
        self.hash = mix((total[self.end] - total[self.start]) * shift[self.start])

    def __len__(self) -> int:
        return len(self.start)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each n consecutive words, and whether the n words are of one text."""
        count = max(0, len(self) - n + 1)
        h = np.full(count, n, dtype=np.uint64)
        for i in range(n):
            h = h * np.uint64(_BASE) + self.hash[i:i + count]
        return mix(h), self.owner[:count] == self.owner[n - 1:n - 1 + count]

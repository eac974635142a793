"""A blocked Bloom filter over 64-bit hashes: built by Spark, tested with numpy in tasks.

Each key sets one bit in each of the four 64-bit words of a single block, so
a test touches one cache line.  The filter's size is bounded whatever the
number of keys: a fuller filter lets more false hits pass, and callers remove
those with an exact join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 32
BLOCK_BITS = 256
MAX_BLOCKS = 2**19  # 16 MB


class BlockedBloom:
    """``words`` has one row of four 64-bit words for each block."""

    def __init__(self, words: np.ndarray):
        self.words = words

    def may_hold(self, h: np.ndarray) -> np.ndarray:
        """False where a hash is certainly not among the keys."""
        h = h.astype(np.uint64, copy=False)
        block = (h >> np.uint64(32)) % np.uint64(len(self.words))
        found = np.ones(len(h), dtype=bool)
        for i in range(4):
            bit = (h >> np.uint64(6 * i)) & np.uint64(63)
            found &= (self.words[block, i] >> bit) & np.uint64(1) != 0
        return found


def build_bloom(keys: DataFrame, column: str, max_blocks: int = MAX_BLOCKS) -> BlockedBloom:
    """The filter of all values of a bigint column; nulls are no keys.

    Blocks are filled by an aggregation; the driver gets one row for each
    filled block, ``max_blocks`` rows of 40 bytes at most.
    """
    keys = keys.select(F.col(column).alias("h")).where(F.col("h").isNotNull())
    blocks = min(max_blocks, max(1, -(-keys.count() * BITS_PER_KEY // BLOCK_BITS)))
    masks = [F.expr(f"bit_or(shiftleft(1L, cast(shiftright(h, {6 * i}) & 63 as int)))").alias(f"w{i}")
             for i in range(4)]
    filled = keys.groupBy((F.shiftrightunsigned("h", 32) % blocks).alias("block")).agg(*masks).toPandas()
    words = np.zeros((blocks, 4), dtype=np.uint64)
    if len(filled):
        words[filled["block"].to_numpy()] = filled[[f"w{i}" for i in range(4)]].to_numpy(np.int64).view(np.uint64)
    return BlockedBloom(words)

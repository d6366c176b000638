"""A table of bits, of one size whatever the data, that tells which hashes may be in a set.

It only spares work: a hash outside the set may be let through by chance, the
more often the larger the set, so an exact step has to follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 27  # 16 MB


class BitTable:
    """Hashes are 64 bits wide; the upper ones are a hash's place in the table."""

    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def of(cls, hashes: DataFrame, column: Column) -> BitTable:
        """From a column of 64-bit hashes; at most one row per 64 bits of the table reaches the driver."""
        place = F.shiftrightunsigned(column, 64 - BITS)
        found = (
            hashes.select(F.shiftright(place, 6).cast("int").alias("word"), F.expr("1L").alias("one"), (place % 64).cast("int").alias("bit"))
            .groupBy("word")
            .agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits"))
            .toArrow()
        )
        words = np.zeros(1 << (BITS - 6), np.int64)
        words[found["word"].to_numpy()] = found["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the hashes may be in the set."""
        place = hashes.view(np.uint64) >> np.uint64(64 - BITS)
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)

    def __or__(self, other: BitTable) -> BitTable:
        return BitTable(self.words | other.words)

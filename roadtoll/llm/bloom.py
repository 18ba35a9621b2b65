"""A size-bounded Bloom filter for dropping rows at scan time that cannot match a join."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the filter at 16 MB. An overfull filter only passes more false positives to the join.
MAX_WORD_BITS = 21

# Each key sets three bits in one word, indexed by the 6-bit hash fields at these offsets.
HASH_BIT_OFFSETS = (20, 26, 32)


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    @staticmethod
    def of(df: DataFrame, hash_col: str) -> "BloomFilter":
        """Build a filter from a column of 64-bit hashes, with at least one word per row up to the cap."""
        word_bits = min(max(df.count().bit_length(), 10), MAX_WORD_BITS)
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {offset}) & 63))"
            for offset in HASH_BIT_OFFSETS
        )
        nonzero_words = (
            df.select(F.col(hash_col).alias("key"))
            .groupBy(F.shiftrightunsigned("key", 64 - word_bits).alias("word"))
            .agg(F.bit_or(F.expr(mask_expr)).alias("bits"))
            .toArrow()
        )
        words = np.zeros(1 << word_bits, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return BloomFilter(words.view(np.uint64))

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        words = self.words.take(
            (hashes >> 65 - len(self.words).bit_length()).view(np.int64)
        )
        found = np.ones(len(hashes), np.uint64)
        for offset in HASH_BIT_OFFSETS:
            found &= words >> (hashes >> offset & 63)
        return found.astype(bool)

"""Fixed-size membership filters over 64-bit hashes, built by Spark and used inside tasks.

A filter may say yes for a hash it does not hold, never no for one it does, and takes 8 MB whatever
the number of hashes; past some tens of millions it lets more through, which costs work, not results.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 26
LOW_BITS = (1 << FILTER_BITS) - 1


def build_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """A bitmap of the low bits of ``column``; only its non-empty pages of 4 KB reach the driver."""
    bit = F.col(column).bitwiseAND(F.lit(LOW_BITS)) + 1
    pages = hashes.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    out = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for page, bits in pages.collect():
        out[(page - 1) * len(bits) : page * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def passes(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which unsigned hashes may be in the filter."""
    bit = hashes & np.uint64(LOW_BITS)
    return table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0

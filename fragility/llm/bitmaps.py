"""Sets of 64-bit hashes as bitmaps of a fixed size, small enough to send to every task.

A bitmap holds the leading bits of its hashes. It may say yes to a hash that it
doesn't hold, more often the fuller it is, but never no to one that it holds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27
# Spark's bitmap functions cut bitmaps into parts of so many bits, and count from 1.
PART = 32768


def bitmap_of(keys: DataFrame) -> np.ndarray:
    """The hashes in column ``key`` as a bitmap of 2**BITS bits (16 MB)."""
    place = F.shiftrightunsigned("key", 64 - BITS) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros(((1 << BITS) // PART, PART // 8), np.uint8)
    for row in parts.collect():
        bitmap[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys >> np.uint64(64 - BITS)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) % 2 == 1

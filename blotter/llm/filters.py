"""Filters of a fixed size that keep most unneeded rows out of a shuffle.

A filter has one bit per place whatever the number of keys.  It never misses a
key; with very many keys it lets more other rows through, which the join after
it then drops.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BUCKETS = 1024
FILTER_BITS = FILTER_BUCKETS * 32768


def filter_bits(keys: DataFrame, key: str) -> np.ndarray:
    """A bitmap of fixed size in which the bit of every key is set; other keys may share a bit."""
    place = F.pmod(F.col(key), F.lit(FILTER_BITS)) + 1
    rows = (
        keys.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        .collect()
    )
    out = np.zeros((FILTER_BUCKETS, 4096), np.uint8)
    for r in rows:
        out[r["bucket"] - 1] = np.frombuffer(bytes(r["bits"]), np.uint8)
    return out.reshape(-1)


def has_bit(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys.astype(np.int64) % FILTER_BITS
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1

"""Fixed-size membership filters, for telling executors which keys are worth sending."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27
# Shift of a key's low bits in its second place, which tells numbers apart that differ in high and low bits only.
SPREAD = 13


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of the one column of 64-bit keys, ``2**BITS`` bits (16 MB) however many
    keys there are. It never misses a key. Each key has two bits, so another key passes only if both
    of its own are taken: with a hundredth of all bits set, one in 10,000 does."""
    key = F.col(keys.columns[0]).cast("bigint")
    bits = [key, F.shiftrightunsigned(key, BITS).bitwiseXOR(F.shiftleft(key, SPREAD))]
    bit = F.explode(F.array(*[bit.bitwiseAND(F.lit((1 << BITS) - 1)) + 1 for bit in bits]))  # the functions count from 1
    rows = (
        keys.dropna().select(bit.alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    )
    found = np.zeros((1 << BITS) // 8, dtype=np.uint8)
    for bucket, bits in rows.collect():
        start = (bucket - 1) * len(bits)
        found[start : start + len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return found


def passing(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit keys the filter lets pass."""
    keys = keys.astype(np.uint64)

    def taken(places: np.ndarray) -> np.ndarray:
        bit = places & np.uint64((1 << BITS) - 1)
        return (found[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1

    return taken(keys) & taken((keys >> np.uint64(BITS)) ^ (keys << np.uint64(SPREAD)))

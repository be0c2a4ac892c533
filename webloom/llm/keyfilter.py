"""A filter of fixed size that tells tasks which keys they can leave out."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter. More keys only let more others pass; a key that was put in always passes.
SLOTS = 1 << 27
_BUCKET = 32768


class KeyFilter:
    """Sixteen megabytes that stand for a set of non-negative 63-bit keys of any number."""

    def __init__(self, bits: np.ndarray):
        self._bits = bits

    @classmethod
    def of(cls, keys: DataFrame) -> KeyFilter:
        """The filter for column ``key``; Spark builds it in pieces of four kilobytes."""
        slot = F.col("key") % SLOTS + 1  # the bitmap functions count from 1
        pieces = keys.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
        bits = np.zeros(SLOTS // 8, np.uint8)
        for row in pieces.toLocalIterator():
            start = (row["bucket"] - 1) * _BUCKET // 8
            bits[start : start + _BUCKET // 8] = np.frombuffer(row["bits"], np.uint8)
        return cls(bits)

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        """Which keys may be in the set."""
        slots = keys.astype(np.int64) % SLOTS
        return (self._bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1

"""A table of bits of fixed size that says which keys may be in a set.

Tasks use it to pass over rows early; whoever needs certainty joins the rows
that are left. Its size doesn't grow with the set: with very many keys it only
lets more rows through.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 27
_BUCKET = 1 << 15  # bits in one of Spark's bitmap buckets


def bit_table(rows: DataFrame, key: Column) -> np.ndarray:
    """The packed table (16 MB) with the places of all values of a long column set."""
    place = F.pmod(key, F.lit(1 << BITS)) + 1
    out = np.zeros(1 << (BITS - 3), np.uint8)
    parts = rows.select(F.bitmap_bucket_number(place).alias("b"), F.bitmap_bit_position(place).alias("p")) \
        .groupBy("b").agg(F.bitmap_construct_agg("p").alias("bits"))
    for row in parts.toLocalIterator():
        out[(row.b - 1) * _BUCKET // 8: row.b * _BUCKET // 8] = np.frombuffer(bytes(row.bits), np.uint8)
    return out


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit key may be in the set of a table."""
    place = (keys.view(np.int64) % (1 << BITS)).astype(np.int64)
    return (table[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)

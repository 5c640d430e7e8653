"""Bitmaps of fixed size that tell which keys may belong to a set, however large it is.

A key is looked up by its last bits, so one that isn't in the set may pass, while
none that is gets lost. With 2**26 bits, which take 8 MB, few others pass as long as the
set has some millions of keys at most.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritgrid.llm.hashing import U64

BITS = 26


def _bit(key: str) -> Column:
    return F.col(key).bitwiseAND((1 << BITS) - 1) + 1


def _parts(df: DataFrame, key: str) -> DataFrame:
    """The bitmap of a column of long keys, in parts of 4 KB."""
    return df.groupBy(F.bitmap_bucket_number(_bit(key)).alias("__part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(_bit(key))).alias("__bits"))


def read_bitmap(df: DataFrame, key: str) -> np.ndarray:
    """The whole bitmap, for tasks in Python."""
    found = np.zeros((1 << BITS) // 8, np.uint8)
    for part, bits in _parts(df, key).collect():
        found[(part - 1) * 4096:part * 4096] = np.frombuffer(bits, np.uint8)
    return found


def marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may belong to the bitmap's set."""
    bit = keys & U64((1 << BITS) - 1)
    return (bitmap[bit >> U64(3)] >> (bit & U64(7)).astype(np.uint8)) & 1 == 1


def likely_in(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows of ``df`` whose key may occur in ``wanted``, found without moving ``df``."""
    rows = df.withColumn("__part", F.bitmap_bucket_number(_bit(key))).join(F.broadcast(_parts(wanted, key)), "__part")
    rows = rows.withColumn("__at", F.bitmap_bit_position(_bit(key)))
    byte = F.expr("cast(conv(hex(substring(__bits, cast(__at div 8 as int) + 1, 1)), 16, 10) as int)")
    return rows.withColumn("__byte", byte).filter("bit_get(__byte, cast(__at % 8 as int)) = 1").select(*df.columns)

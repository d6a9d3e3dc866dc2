"""Filters of bounded size: a blocked Bloom filter in built-in Spark functions, and a bitmap for numpy.

Every key sets four bits of one 64-bit block, so a lookup reads one block.  The
filter has an upper size, which makes it safe to send to every task however
many keys there are; a fuller filter only lets more other keys pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
MAX_BLOCKS = 1 << 20  # of 8 bytes each


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column) -> Column:
    """Four of a block's 64 bits."""
    bits = F.xxhash64(key, F.lit(1))
    one = F.lit(1).cast("long")
    first, *others = [
        F.call_function("shiftleft", one, F.shiftright(bits, 6 * i).bitwiseAND(63).cast("int")) for i in range(4)
    ]
    for other in others:
        first = first.bitwiseOR(other)
    return first


def may_contain(keys: DataFrame, n: int, key: Column) -> Column:
    """Whether ``key`` may be among the about ``n`` values of the only column of ``keys``; never false if it is."""
    blocks = 1
    while blocks * 64 < n * BITS_PER_KEY and blocks < MAX_BLOCKS:
        blocks *= 2
    listed = F.col(keys.columns[0])
    filled = keys.groupBy(_block(listed, blocks).alias("block")).agg(F.bit_or(_bits(listed)).alias("bits"))
    every = keys.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"))
    bits = F.coalesce("bits", F.lit(0).cast("long")).alias("bits")
    ordered = F.sort_array(F.collect_list(F.struct("block", bits)))
    table = every.join(filled, "block", "left").agg(ordered["bits"].alias("filter")).scalar()
    return F.get(table, _block(key, blocks)).bitwiseAND(_bits(key)) == _bits(key)


class Bitmap:
    """One bit for the first ``width`` bits of a 64-bit hash; never unset for a hash that was listed."""

    def __init__(self, listed: DataFrame, width: int):
        """``listed`` has one long column; bits are combined by Spark, whatever the number of rows."""
        bit = F.shiftrightunsigned(listed.columns[0], 64 - width)
        one = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int"))
        cells = listed.groupBy(F.shiftright(bit, 6).alias("cell")).agg(F.bit_or(one).alias("bits")).toArrow()
        self.width, self.cells = width, np.zeros(1 << (width - 6), dtype=np.uint64)
        self.cells[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy().view(np.uint64)

    def marked(self, hashes: np.ndarray) -> np.ndarray:
        bit = hashes >> np.uint64(64 - self.width)
        return (self.cells[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1

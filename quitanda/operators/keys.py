"""Dense surrogate keys 1..n in a total order, without moving the rows that get them.

Positions are grouped into blocks (``pos >> block_bits``). One bitmap for each block tells which of its positions are
taken, and a running sum over the bitmaps' sizes gives each block's first key. The bitmaps, a bit for each position, go to
the rows, where key = first key of the block + taken positions before the row's own. Only positions are shuffled, and no
group is larger than a block. The result is deterministic, so a recomputed task after a lost executor gives the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quitanda.sources.raw import POS

#: Spark's bitmaps hold 2**15 bits.
BLOCK_BITS = 15


def _set_bits_before(bitmap: str, bit: Column) -> Column:
    """Bits set in the binary column ``bitmap`` below number ``bit``: those of whole bytes, then those of the byte it is in."""
    byte = F.shiftright(bit, 3)
    whole = F.bitmap_count(F.substring(F.col(bitmap), F.lit(1), byte))
    own = F.conv(F.hex(F.substring(F.col(bitmap), byte + 1, F.lit(1))), 16, 10).cast("int")
    below = F.call_function("shiftleft", F.lit(1), bit.bitwiseAND(F.lit(7))) - 1
    return whole + F.bit_count(own.bitwiseAND(below))


def dense_keys(df: DataFrame, name: str, pos: str = POS, block_bits: int = BLOCK_BITS, start: int = 1) -> DataFrame:
    """Add ``name`` = ``start``, ``start`` + 1, ... following ascending ``pos`` (which must be unique).

    ``df`` is read twice, the first time for ``pos`` alone. ``block_bits`` is at most 15.
    """
    block, bit = F.shiftright(F.col(pos), block_bits), F.col(pos).bitwiseAND(F.lit((1 << block_bits) - 1)).cast("int")
    taken = df.select(block.alias("_blk"), bit.cast("long").alias("_bit")).repartition("_blk")
    taken = taken.groupBy("_blk").agg(F.bitmap_construct_agg("_bit").alias("_taken"))
    # One row for each block: ordering them in one task is cheap.
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = taken.select("_blk", "_taken", F.coalesce(F.sum(F.bitmap_count("_taken")).over(before), F.lit(0)).alias("_off"))
    # Sent to the rows, so that they stay where they are. Every row has its block.
    keyed = df.withColumn("_blk", block).join(F.broadcast(blocks), "_blk", "left")
    key = (F.col("_off") + _set_bits_before("_taken", bit) + F.lit(start)).cast("long").alias(name)
    return keyed.select(key, *[F.col(c) for c in df.columns])

"""A blocked Bloom filter using built-in Spark functions, to prefilter the large side of a join before the shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS_PER_KEY = 5
_BROADCAST_BYTES_PER_BLOCK = 40
_MIN_BLOCKS = 1024


def apply_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    join_key: str,
    broadcast_bytes: int,
    passing: bool = True,
) -> DataFrame:
    """Return the rows of ``df`` whose ``join_key`` is in ``keys_df``, plus some false positives.

    If ``passing`` is false, return the remaining rows instead. ``df`` is never shuffled.

    Each key in ``keys_df`` sets a few bits in one 64-bit block. The block count depends only on ``broadcast_bytes``,
    so more keys only raise the false positive rate, which is about 0.1% at three keys per block.
    The key must have the same type on both sides. Null is treated as a regular key value.
    """
    num_blocks = max(broadcast_bytes // _BROADCAST_BYTES_PER_BLOCK, _MIN_BLOCKS)
    key_hash = F.xxhash64(f"keyed.{join_key}")
    block = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_blocks
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        ),
    )
    bloom_df = (
        keys_df.alias("keyed")
        .groupBy(block.alias("block"))
        .agg(F.bit_or(bitmask).alias("bits"))
        .alias("filled")
    )
    might_contain = (F.col("filled.block") == block) & (
        F.col("filled.bits").bitwiseAND(bitmask) == bitmask
    )
    return df.alias("keyed").join(
        F.broadcast(bloom_df), might_contain, "left_semi" if passing else "left_anti"
    )

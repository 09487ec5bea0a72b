"""Sets of keys as bitmaps, small enough to send to every task.

A join with a few keys still shuffles every row of the large side. A bitmap of the
keys, tested before the join, lets only rows through that can have a match. Row
numbers get a bit each, so their sets are exact. Other keys share a fixed number of
bits by hash: a row without a match may pass, which costs time, never a result, as
the join decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.session import broadcast_if_small, materialize

BLOCK_BITS = 4096 * 8  # bits in one bitmap, as Spark's bitmap functions have them
KEY_BITS = 2**27
# Bitmaps are broadcast up to this many (64 MB); with more, Spark shuffles them.
MOST_BLOCKS = 16_384


def key_slot(*columns: Column | str) -> Column:
    """The bit that stands for a key."""
    return F.pmod(F.xxhash64(*columns), F.lit(KEY_BITS))


def bitmap(rows: DataFrame, slot: Column) -> DataFrame:
    """The set of the values of `slot`, as stored rows (block, bits)."""
    slots = rows.select(slot.alias("slot"))
    blocks = slots.groupBy(F.expr(f"slot div {BLOCK_BITS}").alias("block")).agg(F.bitmap_construct_agg(F.col("slot") % BLOCK_BITS).alias("bits"))
    return materialize(blocks, "bitmap")


def with_membership(rows: DataFrame, slots: DataFrame, slot: Column, name: str) -> DataFrame:
    """`rows` with the column `name`: whether the bit of `slot` is set in `slots`."""
    numbered = rows.withColumn(name, slot)
    blocks = slots.select(F.col("block").alias(f"{name}_block"), F.col("bits").alias(f"{name}_bits"))
    joined = numbered.join(broadcast_if_small(blocks, MOST_BLOCKS), F.expr(f"`{name}` div {BLOCK_BITS}") == F.col(f"{name}_block"), "left")
    place = F.col(name) % BLOCK_BITS
    byte = F.conv(F.hex(F.substring(F.col(f"{name}_bits"), (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1
    return joined.withColumn(name, F.coalesce(is_set, F.lit(False))).drop(f"{name}_block", f"{name}_bits")


def split_repeated(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """`rows` in two parts: those that are alone with their key for certain, and all
    others. Whatever is chosen or compared within a key needs a shuffle only of the second."""
    repeated = rows.groupBy(key).count().where("count > 1")
    tested = with_membership(rows, bitmap(repeated, key_slot(key)), key_slot(key), "_repeated")
    return tested.where("NOT _repeated").select(*rows.columns), tested.where("_repeated").select(*rows.columns)

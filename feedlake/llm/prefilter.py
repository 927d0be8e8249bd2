"""A small filter that drops most rows that a join would drop, before the join moves them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 22  # half a megabyte of bits, whatever the size of the tables


def mark_likely(rows: DataFrame, wanted: DataFrame, key: str, name: str = "likely") -> DataFrame:
    """Add the column `name`: true for every row whose `key` is in `wanted`, and for some whose key is not.

    Every key of `wanted` sets one of `SLOTS` bits. The more keys, the more rows are marked; none is missed, so
    a join must still follow. Null keys are never marked.
    """
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(SLOTS)) + 1
    bits = wanted.where(F.col(key).isNotNull()).select(slot.alias("_slot")).groupBy(F.bitmap_bucket_number("_slot").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_bits"))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False)) & F.col(key).isNotNull()
    return rows.withColumn("_bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "_bucket", "left").select(*rows.columns, found.alias(name))


def likely_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows that `mark_likely` marks."""
    return mark_likely(rows, wanted, key, "_likely").where("_likely").drop("_likely")

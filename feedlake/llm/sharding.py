"""Shards that all hold the same mixture of sources: proportional stratified interleaving.

The rows of each source are shuffled by a seeded hash and ranked; a row's fractional rank is its rank
divided by its source's size. In order of fractional rank every stretch of the table holds each source in
proportion, so cutting that order into equal pieces gives shards that match the whole mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.ordering import with_positions


def interleaved_shards(rows: DataFrame, shards: int, source: str = "source", key: str = "doc_id",
                       seed: int = 0, ranges: int = 1024) -> DataFrame:
    """Add `shard` (0 to `shards` - 1) and `slot` (its place in the shard, from 0) to every row.

    Row counts of two shards differ by one at most. `ranges`: pieces in which a source, and then the whole
    table, is ranked, so that no source is sorted by one task; it does not change what a shard looks like.
    Rows of a null source are a source of their own; rows with a null or repeated key are placed like any
    others. No rows give no rows. Columns that the result adds replace columns of these names.
    """
    others = [F.xxhash64(F.col(f"`{c}`").cast("string")) for c in rows.columns if c not in (source, key)]
    mixed = rows.select(
        F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"), F.col(f"`{source}`").alias("stratum"),
        F.xxhash64(F.lit(seed), F.col(f"`{key}`").cast("string")).alias("mixed"), F.xxhash64(F.lit(seed), *others).alias("tie"))
    mixed = mixed.withColumn("piece", F.floor((F.col("mixed") / F.lit(2.0 ** 64) + 0.5) * ranges))
    ranked = with_positions(mixed, ["stratum", "piece"], ["mixed", "tie"], "rank")
    ranked = ranked.withColumn("share", (F.col("rank") + 0.5) / F.col("rank_total")).withColumn("stretch", F.floor(F.col("share") * ranges))
    placed = with_positions(ranked, ["stretch"], ["share", "stratum", "mixed", "tie"], "place")
    shard = F.expr(f"({shards} * (place + 1) - 1) div place_total")
    slot = F.expr(f"place - (shard * place_total) div {shards}")
    kept = [F.col(f"row.`{c}`").alias(c) for c in rows.columns if c not in ("shard", "slot")]
    return placed.withColumn("shard", shard.cast("int")).withColumn("slot", slot).select(*kept, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write rows from `interleaved_shards` as one folder of Parquet files for each shard, in slot order."""
    (sharded.repartition("shard", F.expr("slot div 1000000")).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))

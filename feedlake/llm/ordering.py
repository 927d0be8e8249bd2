"""Exact global positions of rows without one global sort: order inside ranges, count the ranges, add up."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cut_points(df: DataFrame, column: str, parts: int) -> list[int]:
    """At most `parts - 1` values of a whole-number column that cut its rows into about equal ranges."""
    found = df.approxQuantile(column, [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    return sorted({int(x) for x in found})


def range_of(column: Column, cuts: list[int]) -> Column:
    """The number of the range a value lies in, from 0; nulls come first, in range 0."""
    if not cuts:
        return F.lit(0)
    bounds = F.from_json(F.lit(str(cuts)), "array<long>")
    return F.coalesce(F.size(F.filter(bounds, lambda c: c <= column)), F.lit(0))


def with_positions(df: DataFrame, part: list[str], order: list, name: str) -> DataFrame:
    """Add the position from 0 of every row, by the columns `part` and inside them by `order`.

    `part`: group column, then range column; positions run on over the ranges of one group. With one column
    they run over the whole table. Only counts of ranges are summed in one place, never rows.
    """
    *group, piece = part
    counts = df.groupBy(*part).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    starts = counts.select(*part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"), F.sum("_n").over(whole).alias(f"{name}_total"))
    inside = F.row_number().over(Window.partitionBy(*part).orderBy(*order)) - 1
    joined = df.withColumn(name, inside)
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in part]
    joined = joined.alias("l").join(starts.alias("r"), same)
    return joined.select("l.*", "r._start", f"r.{name}_total").withColumn(name, F.col(name) + F.col("_start")).drop("_start")


def with_next(df: DataFrame, key: str, column: str, pieces: int | None = None) -> DataFrame:
    """Add `next_<key>` and `next_<column>`: those of the row with the next higher key; after the last, the first.

    Rows are put in order inside ranges of the key, each of which also gets the first row of the range after it.
    """
    pieces = pieces or 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.withColumn("_piece", range_of(F.col(key), cut_points(df, key, pieces)))
    firsts = sorted(placed.groupBy("_piece").agg(F.min(key)).collect())  # one row for each range
    if not firsts:
        return df.select("*", F.col(key).alias(f"next_{key}"), F.col(column).alias(f"next_{column}"))
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    guest = F.from_json(F.lit(json.dumps({str(k): v for k, v in before.items()})), "map<string,int>")[F.col(key).cast("string")]
    own = F.struct(F.col("_piece").alias("piece"), F.lit(0).alias("guest"))
    rows = placed.withColumn("_at", F.explode(F.when(guest.isNull(), F.array(own)).otherwise(F.array(own, F.struct(guest.alias("piece"), F.lit(1).alias("guest"))))))
    after = Window.partitionBy("_at.piece").orderBy("_at.guest", key)
    rows = rows.select("*", F.lead(key).over(after).alias(f"next_{key}"), F.lead(column).over(after).alias(f"next_{column}"))
    return rows.where("_at.guest = 0").drop("_piece", "_at")

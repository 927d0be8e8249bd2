"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """`(node, component)` for every node of `links(a, b)`; a component is named by its smallest node.

    Every step joins each node to the smallest node it can see, so long chains shrink fast; steps end
    when a pass changes no link. Each pass is cut off with a checkpoint in the shared folder. An empty
    link table gives an empty result; repeated links, loops and links with a null end add nothing.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = links.checkpoint()
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        links = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        links = (links.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                                   F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
                 .select("x.*").where("a <> b").distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(members.select("component", "component")).distinct()

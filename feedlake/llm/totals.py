"""Group totals beside every row, also where one group holds much of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGE_GROUPS = 1000  # groups with more than this part of all rows are sent to every task; there can be no more of them


def with_total(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add `name`: the sum of `value` over all rows with the same `key`; null keys are one group.

    Rows of large groups stay where they are; only the others meet their totals in a shuffle.
    """
    count = rows.count()
    totals = rows.groupBy(F.col(key).alias("_key")).agg(F.sum(value).alias(name), F.count("*").alias("_n"))
    large = F.broadcast(totals.where(F.col("_n") * LARGE_GROUPS > count).drop("_n"))
    small = totals.where(F.col("_n") * LARGE_GROUPS <= count).drop("_n")
    same = F.col(key).eqNullSafe(F.col("_key"))
    found = rows.join(large, same).union(rows.join(large, same, "left_anti").join(small, same))
    return found.drop("_key")

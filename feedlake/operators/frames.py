"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, cond: Column, cols: list[str] | None = None) -> DataFrame:
    """Rows where ``cond`` holds, keeping ``cols`` (all columns by default).

    Written as a generator rather than a filter: the optimizer pushes a filter below the
    projections that compute its condition, which inlines costly expressions (document
    parses, conformance) a second time and can make plans explode. A generator over a
    conditional one-element array keeps the condition where it is, evaluated once.
    """
    cols = cols or df.columns
    return df.select(F.inline(F.when(cond, F.array(F.struct(*[F.col(f"`{c}`") for c in cols])))))

"""Tables that hold one row for each key, kept by merging batches of changes.

A batch stores one row for each key that it touches, and readers combine the rows of a key. Batches can therefore arrive
in any order, and one that is merged again takes its own place. ``fold`` combines finished batches for good, so that
readers open few files however long the table is kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.sinks import tables

# Turns rows of a table into one row for each key, with the same columns. The order of rows, and combining some of them
# first, must make no difference: sums, counts as sums, least and greatest values.
Combine = Callable[[DataFrame], DataFrame]


def merge_batch(changes: DataFrame, path: str, combine: Combine, batch_id: int) -> None:
    """Merge a batch into the table at ``path``, which is created if it is missing. The same batch again changes nothing."""
    rows = combine(changes)
    if not tables.table_exists(rows.sparkSession, path):
        tables.create_table(rows.sparkSession, path, rows.schema)
    tables.append_batch(rows, path, batch_id)


def read_merged(spark: SparkSession, path: str, combine: Combine) -> DataFrame:
    return combine(tables.read(spark, path))


def fold(spark: SparkSession, path: str, combine: Combine, last_batch: int) -> None:
    """Store one row for each key in the place of all batches up to ``last_batch``; none of them may still be missing.

    A run that is broken off changes nothing.
    """
    finished = tables.read(spark, path, keep_batch=True).where(F.col(tables.BATCH_COLUMN) <= last_batch)
    tables.replace_batches(combine(finished.drop(tables.BATCH_COLUMN)), path, last_batch)

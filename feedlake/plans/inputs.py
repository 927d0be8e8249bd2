"""Reading a job's inputs from a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.session import configure
from feedlake.sources.messages import distinct_messages, read_messages, read_table, table_path


def messages(spark: SparkSession, base_dir: str, table: str = "transfer_messages", keep: tuple[str, ...] = ()) -> DataFrame:
    """All delivered rows of a message table, as envelopes."""
    configure(spark)
    return read_messages(spark, table_path(base_dir, table), keep=keep)


def unique_messages(spark: SparkSession, base_dir: str, table: str = "transfer_messages", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per message id (redeliveries collapsed)."""
    return distinct_messages(messages(spark, base_dir, table, keep))


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, name)

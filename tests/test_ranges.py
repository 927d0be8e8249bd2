"""Rebuilding a range of times in a stored table."""
from datetime import datetime

from pyspark.sql import functions as F
from feedlake.session import work_dir
from feedlake.sinks import ranges, tables

DAYS = [datetime(2026, 3, d) for d in range(1, 10)]


def rows_of(spark, value, days):
    rows = spark.createDataFrame([(d, value) for d in days], "at timestamp, value string")
    return rows.select("at", F.to_date("at").alias("day"), "value")


def found(spark, path):
    return sorted((r.at.day if r.at else None, r.value) for r in tables.read(spark, path).collect())


def test_only_the_range_is_replaced(spark):
    path = f"{work_dir(spark, 'test-ranges')}/t"
    tables.create_table(spark, path, rows_of(spark, "x", []).schema, folders=("day",))
    tables.append_batch(rows_of(spark, "live", DAYS[:6]), path, 0)
    tables.replace_range(rows_of(spark, "new", [DAYS[2]]), path, "at", DAYS[2], DAYS[4])
    assert found(spark, path) == [(1, "live"), (2, "live"), (3, "new"), (5, "live"), (6, "live")]
    # A batch that comes later counts, also with times of the range; a second repair replaces it and the first one.
    tables.append_batch(rows_of(spark, "late", [DAYS[3]]), path, 1)
    assert (4, "late") in found(spark, path) and (3, "new") in found(spark, path)
    tables.replace_range(rows_of(spark, "newer", [DAYS[3], DAYS[4]]), path, "at", DAYS[2], DAYS[5])
    assert found(spark, path) == [(1, "live"), (2, "live"), (4, "newer"), (5, "newer"), (6, "live")]
    tables.replace_range(rows_of(spark, "none", []), path, "at", DAYS[0], DAYS[1])
    assert found(spark, path) == [(2, "live"), (4, "newer"), (5, "newer"), (6, "live")]


def test_a_broken_off_repair_changes_nothing(spark):
    path = f"{work_dir(spark, 'test-ranges')}/t"
    tables.create_table(spark, path, rows_of(spark, "x", []).schema)
    tables.append_batch(rows_of(spark, "live", DAYS[:2]), path, 0)
    tables.append_batch(rows_of(spark, "lost", DAYS[:2]), path, ranges.new_batch())  # and no record of it
    assert found(spark, path) == [(1, "live"), (2, "live")]
    tables.replace_range(rows_of(spark, "new", DAYS[:1]), path, "at", DAYS[0], DAYS[1])
    assert found(spark, path) == [(1, "new"), (2, "live")]

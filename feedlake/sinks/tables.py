"""Path-addressed tables with idempotent batch appends.

A table is a Parquet folder created once with its schema. ``append_batch`` refuses to
create a missing table and writes each batch under its own ``_batch`` partition with
dynamic partition overwrite, so a retried or replayed batch replaces its earlier rows
instead of adding them twice. ``replace_range`` rebuilds the rows of a time range.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StructField, StructType

from feedlake.sinks import ranges

BATCH_COLUMN = "_batch"
FOLDER_MARK = "folder"  # in the stored schema, marks the columns that rows are stored by
SCHEMA_FOLDER = "_schema"  # readers of the table's rows skip names that begin with an underscore


def table_exists(spark: SparkSession, path: str) -> bool:
    return ranges.exists(spark, path)


def create_table(spark: SparkSession, path: str, schema: StructType, folders: tuple[str, ...] = ()) -> None:
    """Create an empty table with ``schema`` (plus the batch column), which is stored beside the rows.

    Rows are stored in folders by the columns ``folders``, so that a filter on them opens no other files.
    """
    fields = [StructField(f.name, f.dataType, f.nullable, {FOLDER_MARK: True}) if f.name in folders else f for f in schema.fields]
    full = StructType([*fields, StructField(BATCH_COLUMN, LongType())])
    spark.createDataFrame([], full).write.mode("errorifexists").partitionBy(*folders, BATCH_COLUMN).parquet(path)
    spark.createDataFrame([(full.json(),)], "value string").coalesce(1).write.text(f"{path}/{SCHEMA_FOLDER}")


def widen_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Give the table the schema of wider rows: further columns, or further fields inside its records.

    Rows stored before are null there. A schema that lacks something that the table holds is an error.
    """
    old = _schema(spark, path)
    marks = {f.name: f.metadata for f in old}
    new = StructType([*(StructField(f.name, f.dataType, f.nullable, marks.get(f.name)) for f in schema), old[BATCH_COLUMN]])
    if not _covers(new, old):
        raise ValueError(f"the new schema lacks fields of {path}")
    if not _covers(old, new):
        spark.createDataFrame([(new.json(),)], "value string").coalesce(1).write.mode("append").text(f"{path}/{SCHEMA_FOLDER}")


def _covers(wide: DataType, narrow: DataType) -> bool:
    """Whether ``wide`` has all fields of ``narrow``, with their types."""
    if isinstance(narrow, ArrayType) and isinstance(wide, ArrayType):
        return _covers(wide.elementType, narrow.elementType)
    if isinstance(narrow, StructType) and isinstance(wide, StructType):
        return all(f.name in wide.names and _covers(wide[f.name].dataType, f.dataType) for f in narrow)
    return wide == narrow


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append one batch to an existing table; replaying the same batch id replaces it."""
    spark = df.sparkSession
    if not table_exists(spark, path):
        raise FileNotFoundError(f"table {path} does not exist; create it before appending")
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*(f.name for f in _schema(spark, path) if FOLDER_MARK in f.metadata), BATCH_COLUMN).parquet(path))


def replace_range(df: DataFrame, path: str, time: str, start: datetime, end: datetime) -> None:
    """Put ``df`` in the place of the table's rows of [``start``, ``end``); all other rows stay as they are.

    ``time`` names the timestamp column that decides. Until all rows are written, readers see the old ones; a run that
    is broken off changes nothing.
    """
    batch = ranges.new_batch()
    append_batch(df, path, batch)
    ranges.commit(_all_rows(df.sparkSession, path), path, BATCH_COLUMN, batch, f"unix_micros({time})", start, end)


def replace_batches(df: DataFrame, path: str, last_batch: int | None = None) -> None:
    """Put ``df`` in the place of all batches up to ``last_batch``, by default the newest; a run that is broken off changes nothing."""
    batch = ranges.new_batch()
    append_batch(df, path, batch)
    ranges.commit(_all_rows(df.sparkSession, path), path, BATCH_COLUMN, batch, ranges.ANY_TIME, *ranges.ALL_TIMES, last_batch)


def _schema(spark: SparkSession, path: str) -> StructType:
    # Tables only ever get wider, so the longest text is the newest.
    return StructType.fromJson(json.loads(max((row[0] for row in spark.read.text(f"{path}/{SCHEMA_FOLDER}").collect()), key=len)))


def _all_rows(spark: SparkSession, path: str) -> DataFrame:
    schema = _schema(spark, path)
    return spark.read.schema(schema).parquet(path).select(*(F.col(quote(name)) for name in schema.names))


def quote(name: str) -> str:
    """A column's name as Spark takes it literally, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def read(spark: SparkSession, path: str, keep_batch: bool = False) -> DataFrame:
    df = ranges.current(_all_rows(spark, path), path, BATCH_COLUMN)
    return df if keep_batch else df.drop(BATCH_COLUMN)


def load(frame: DataFrame, path: str, errors: DataFrame | None = None) -> DataFrame:
    """Append the rows of ``frame`` to the table ``path`` as its batch 0 and read it back; create it if it is missing.

    ``errors``, the failures of the same load, go to a table beside it (``errors_path``). A repeated load adds nothing.
    """
    for rows, place in ((frame, path), (errors, errors_path(path))):
        if rows is not None:
            if not table_exists(frame.sparkSession, place):
                create_table(frame.sparkSession, place, rows.schema)
            append_batch(rows, place, 0)
    return read(frame.sparkSession, path)


def errors_path(path: str) -> str:
    """Where the failures of loads into the table ``path`` are stored."""
    return f"{path}_errors"

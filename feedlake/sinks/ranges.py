"""Replacing the rows of a time range in a stored table without touching its other files.

The new rows are written as a batch of their own, which readers pass over at first. One small record then makes it
valid and hides what earlier batches hold of the range. A run that is broken off before the record changes nothing, and
batches that a live feed adds later count, whatever times they bring.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDER = "_replaced"  # readers of the table's rows skip names that begin with an underscore

# The time and range of a replacement that covers all rows, also those without a time.
ANY_TIME = "0"
ALL_TIMES = datetime(1970, 1, 1), datetime(1970, 1, 2)


def exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place))


def new_batch() -> int:
    """A number for a batch of replaced rows; those of a live feed are never negative."""
    return -1 - (uuid.uuid4().int >> 66)


def micros(time: datetime) -> int:
    """Microseconds since 1970 of a time; one without a zone is UTC. Whole milliseconds only, as archives keep no more."""
    time = time if time.tzinfo else time.replace(tzinfo=timezone.utc)
    if time.microsecond % 1000:
        raise ValueError("a range must begin and end on a whole millisecond")
    return int(time.timestamp()) * 1_000_000 + time.microsecond


def _records(spark: SparkSession, path: str) -> list[dict]:
    """One record for each replacement so far, oldest first."""
    if not exists(spark, f"{path}/{FOLDER}"):
        return []
    return sorted((json.loads(row[0]) for row in spark.read.text(f"{path}/{FOLDER}/*").collect()), key=lambda r: r["number"])


def commit(rows: DataFrame, path: str, batch_column: str, batch: int, time: str, start: datetime, end: datetime, last: int | None = None) -> None:
    """Let ``batch`` stand for all that the table ``rows``, stored at ``path``, holds of [``start``, ``end``).

    ``time`` is the SQL expression of a row's time in microseconds. ``rows`` must show the table with its batch column and
    without earlier replacements applied. Batches of a live feed after ``last``, the newest one by default, are not replaced.
    """
    spark = rows.sparkSession
    if last is None:
        last = rows.where(F.col(batch_column) >= 0).agg(F.max(batch_column)).first()[0]
    record = {"number": len(_records(spark, path)), "batch": batch, "last": -1 if last is None else int(last),
              "time": time, "start": micros(start), "end": micros(end)}
    spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1).write.text(f"{path}/{FOLDER}/{record['number']}")


def current(rows: DataFrame, path: str, batch_column: str) -> DataFrame:
    """The rows that count: of valid batches, and not replaced since."""
    records = _records(rows.sparkSession, path)
    # What came before a replacement of all rows no longer matters.
    records = records[max((r["number"] for r in records if r["time"] == ANY_TIME), default=0):]
    batch = F.col(batch_column)
    valid: Column = (batch >= 0) | batch.isin([r["batch"] for r in records])
    for number, record in enumerate(records):
        older = batch.between(0, record["last"]) | batch.isin([r["batch"] for r in records[:number]])
        inside = F.expr(record["time"]).between(record["start"], record["end"] - 1)
        valid = valid & ~F.coalesce(older & inside, F.lit(False))
    return rows.where(valid)

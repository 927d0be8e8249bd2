import os
import time
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from feedlake.session import work_dir
from feedlake.sinks import tables
from feedlake.sources.messages import MESSAGE_TABLE


@pytest.fixture(scope="module")
def folder_table(spark, small_dir, tmp_path_factory):
    """A message table stored as a folder of three files, the newest messages first, with copies in every file."""
    base = tmp_path_factory.mktemp("tables")
    rows = spark.read.schema(MESSAGE_TABLE).parquet(f"{small_dir}/transfer_messages.parquet")
    third = F.ntile(3).over(Window.orderBy(F.desc("publish_time")))
    parts = rows.withColumn("part", third).persist()
    for part in (1, 2, 3):
        again = parts.where(f"part < {part}").limit(5)
        parts.where(f"part = {part}").union(again).drop("part").coalesce(1).write.mode("append").parquet(f"{base}/transfer_messages.parquet")
        time.sleep(1.1)  # the stream takes files by age
    assert len([f for f in os.listdir(f"{base}/transfer_messages.parquet") if f.endswith(".parquet")]) == 3
    return str(base)


def test_empty_table_reads_back(spark):
    path = work_dir(spark, "test-table")
    frame = spark.createDataFrame([], "a int, b array<string>")
    assert tables.load(frame, path).schema == frame.schema
    tables.append_batch(spark.createDataFrame([(1, ["x"])], frame.schema), path, 1)
    tables.append_batch(spark.createDataFrame([(1, ["x"])], frame.schema), path, 1)
    assert [tuple(r) for r in tables.read(spark, path).collect()] == [(1, ["x"])]


def rows_as_text(frame):
    return sorted(r[0] for r in frame.select(F.to_json(F.struct("*"))).collect())

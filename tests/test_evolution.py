"""Widening the cleansed table, on small made-up messages."""

from datetime import datetime

import pytest

from feedlake.operators.conform import Mapping
from feedlake.plans import transfer_feed as TF
from feedlake.session import work_dir
from feedlake.sinks import tables
from feedlake.sources.schemas import fields_from_rows

FIELDS = fields_from_rows([
    (1, "id", "INTEGER", "NULLABLE"),
    (2, "body", "RECORD", "NULLABLE"),
    (3, "body.name", "STRING", "NULLABLE"),
    (4, "body.lines", "RECORD", "REPEATED"),
    (5, "body.lines.qty", "INTEGER", "NULLABLE"),
    (6, "body.lines.parts", "RECORD", "REPEATED"),
    (7, "body.lines.parts.code", "STRING", "NULLABLE"),
    (8, "base_info", "RECORD", "NULLABLE"),
    *((9 + i, f"base_info.{name}", "STRING", "NULLABLE") for i, name in enumerate(
        ("source_system_code", "event_date_time", "processing_date_time", "message_id", "ingestion_method"))),
])
FEED = TF.TransferFeed(FIELDS, FIELDS, Mapping(()))
TEXTS = [
    '{"id":1,"body":{"name":"a"}}',
    '{"id":2,"a.b":1.50,"body":{"name":"b","Name":"x","note":"n","NOTE":"N"}}',
    '{"id":3,"body":{"lines":[{"qty":1},{"qty":2,"tag":"t"},{"tag":"u","parts":[{"code":"c"},{"size":3}]}]}}',
    '{"id":4,"a.b":null,"body":{"note":{"k":1}}}',
    '{"id":"x","late":true}',
    '[]',
]
WANTED = {("", "a.b"): (True, 1), ("", "late"): (True, 1), ("body", "Name"): (False, 0), ("body", "NOTE"): (True, 1), ("body", "note"): (False, 0),
          ("body.lines", "tag"): (True, 1), ("body.lines.parts", "size"): (True, 1)}


def test_table_never_loses_fields(spark):
    path = work_dir(spark, "test-widening")
    tables.load(spark.createDataFrame([(1, [("x",)])], "a int, b array<struct<c:string>>"), path)
    with pytest.raises(ValueError):
        tables.widen_table(spark, path, spark.createDataFrame([], "a int, b array<struct<d:string>>").schema)
    wide = spark.createDataFrame([(2, [("y", 5)], True)], "a int, b array<struct<c:string,d:int>>, e boolean")
    tables.widen_table(spark, path, wide.schema)
    tables.append_batch(wide, path, 1)
    assert sorted(tuple(r) for r in tables.read(spark, path).collect()) == [(1, [("x", None)], None), (2, [("y", 5)], True)]

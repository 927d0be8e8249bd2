import json
import os

from pyspark.sql import functions as F

from feedlake.functions import json as J
from feedlake.operators.decode import Lineage, decode_object
from feedlake.sources.messages import read_messages, table_path


def _python_decode(payload: bytes, event_key: str):
    """Independent reading with Python's json: the object, or None when it must fail."""
    try:
        value = json.loads(payload.decode("utf-8", "replace"))
    except ValueError:
        return None
    if not isinstance(value, dict):
        return None
    if event_key in value and (value[event_key] is None or isinstance(value[event_key], (dict, list))):
        return None
    return value


def test_decode_object_matches_python_json(spark, small_dir):
    msgs = read_messages(spark, table_path(small_dir, "transfer_messages"))
    out = decode_object(msgs, Lineage("isl", "raw", "eventTimestamp")).select(
        "payload", "ok", J.canonical_object(F.col("doc")).alias("doc")).collect()
    assert out
    for row in out:
        expected = _python_decode(bytes(row.payload), "eventTimestamp")
        assert row.ok == (expected is not None)
        if expected is not None:
            got = json.loads(row.doc)
            lineage = got.pop("base_info")
            expected.pop("base_info", None)
            assert got == expected
            assert lineage["source_system_code"] == "isl"
            assert lineage["ingestion_method"].startswith("raw/windowed-file")


def test_odd_rows_decode_without_failing(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    msgs = read_messages(spark, table_path(odd, "transfer_messages"))
    rows = decode_object(msgs, Lineage("isl", "raw", "eventTimestamp")).select("ok").collect()
    assert len(rows) == msgs.count()

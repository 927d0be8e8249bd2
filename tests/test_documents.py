"""Document edits, decoders and the reshaping of transfer events, on small made-up documents."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from feedlake.functions import json as J
from feedlake.operators import documents as D
from feedlake.operators.decode import Lineage, decode_array, decode_object, decode_wrapped
from feedlake.operators.transfers import flatten_transfer_event

EDITS = [
    (lambda m: D.rename_field(m, "a", "b"), '{"a":1,"b":2}', '{"b":1}'),
    (lambda m: D.rename_field(m, "a", "b"), '{"a":null}', '{"b":null}'),
    (lambda m: D.rename_field(m, "a", "b"), '{"c":1}', '{"c":1}'),
    (lambda m: D.move_property(m, "s", "t", "x"), '{"s":{"x":1},"t":{}}', '{"s":{},"t":{"x":"1"}}'),
    (lambda m: D.move_property(m, "s", "t", "x"), '{"s":{"x":[1]},"t":{}}', '{"s":{"x":[1]},"t":{}}'),
    (lambda m: D.move_property(m, "s", "t", "x"), '{"s":{"x":1}}', '{"s":{"x":1}}'),
    (lambda m: D.fold_field_into_array(m, "l", "home", "H", "v", "k"), '{"home":12,"l":[]}', '{"l":[{"k":"H","v":"12"}]}'),
    (lambda m: D.fold_field_into_array(m, "l", "home", "H", "v", "k"), '{"home":null}', '{"home":null}'),
    (lambda m: D.move_field_to_root(m, "s", "x", "y"), '{"s":{"x":[1]}}', '{"s":{},"y":[1]}'),
    (lambda m: D.hoist_fields(m, "s"), '{"a":1,"s":{"a":2,"s":3}}', '{"a":2}'),
    (lambda m: D.hoist_fields(m, "s"), '{"a":1,"s":5}', '{"a":1,"s":5}'),
    (lambda m: D.add_nested_field(m, "s", "k", F.lit("v")), '{"s":{"n":null}}', '{"s":{"k":"v"}}'),
    (lambda m: D.rename_nested_field(m, "s", "a", "b"), '{"s":{"a":1,"n":null}}', '{"s":{"b":1}}'),
    (lambda m: D.copy_field_to_root(m, "s", "x", "y"), '{"s":{"x":null}}', '{"s":{"x":null},"y":null}'),
    (lambda m: D.copy_property(D.object_or_empty(m, "s"), "x", m, "y"), '{"s":{"x":{}},"y":"old"}', '{"s":{"x":{}},"y":"old"}'),
    (lambda m: D.copy_property(D.object_or_empty(m, "s"), "x", m, "y"), '{"s":{"x":1.50}}', '{"s":{"x":1.50},"y":"1.50"}'),
    (lambda m: D.object_or_empty(m, "s"), '{"s":5}', '{}'),
    (lambda m: D.object_or_empty(m, "s"), '{"s":{"a":1}}', '{"a":1}'),
    (J.strip_nulls_object, '{"a":null,"b":{"c":null},"d":[null,{"e":null}]}', '{"b":{},"d":[null,{}]}'),
]


def test_edits(spark):
    texts = spark.createDataFrame([tuple(text for _, text, _ in EDITS)], [f"t{i}" for i in range(len(EDITS))])
    row = texts.select(*(J.canonical_object(edit(J.parse_object(F.col(f"t{i}")))) for i, (edit, _, _) in enumerate(EDITS))).first()
    assert [json.loads(x) for x in row] == [json.loads(expected) for _, _, expected in EDITS]


def test_kinds_of_members(spark):
    doc = J.parse_object(F.col("t"))
    rows = spark.createDataFrame([('{"a":null}',), ('{"a":[1]}',), ('{"a":{}}',), ('{"a":"x"}',), ("{}",)], "t string")
    found = rows.select("t", F.array(*(D.field_is(doc, "a", kind) for kind in D.KINDS)).alias("is")).collect()
    assert {r.t: [kind for kind, holds in zip(D.KINDS, r["is"]) if holds] for r in found} == {
        '{"a":null}': ["NULL"], '{"a":[1]}': ["ARRAY", "NOT_NULL"], '{"a":{}}': ["OBJECT", "NOT_NULL"],
        '{"a":"x"}': ["PRIMITIVE", "NOT_NULL"], "{}": []}


def _messages(spark, *texts):
    rows = [(str(i), text.encode(), {}, datetime(2024, 3, 5, 10, 16)) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "message_id string, payload binary, attributes map<string,string>, publish_time timestamp").withColumn(
        "publish_time", F.lit("2024-03-05T10:16:00Z").cast("timestamp"))


def _documents(decoded):
    """Each message's documents in order without their lineage; None for a failure."""
    found = {}
    order = ["message_id", "position"] if "position" in decoded.columns else ["message_id"]
    for row in decoded.orderBy(*order).select("message_id", "ok", "error", J.canonical_object(F.col("doc")).alias("doc")).collect():
        assert row.ok == (row.error is None)
        doc = json.loads(row.doc) if row.ok else None
        if doc:
            doc.pop("base_info")
        found.setdefault(row.message_id, []).append(doc)
    return found


def test_wrapped_documents(spark):
    messages = _messages(spark, '{"b":{"x":1},"a":{"x":2}}', '{"a":null,"b":{"x":1}}', '{"a":5,"b":{"x":1}}', '{"c":{}}', '{"a":{"t":[1]}}')
    assert _documents(decode_wrapped(messages, ["a", "b"], Lineage("test", event_key="t"))) == {
        "0": [{"x": 2}], "1": [{"x": 1}], "2": [None], "3": [None], "4": [None]}


def test_array_documents(spark):
    """Elements up to the first bad one are kept, an empty list gives nothing, and no list is one error."""
    messages = _messages(spark, '[{"x":1,"n":null},5,{"x":2}]', "[]", '{"x":1}', '[{"x":1},{"x":2}]')
    decoded = decode_array(messages, Lineage("test"))
    errors = decoded.where("NOT ok").select("message_id", "position").collect()
    assert {tuple(r) for r in errors} == {("0", 1), ("2", None)}
    assert _documents(decoded) == {"0": [{"x": 1}, None], "2": [None], "3": [{"x": 1}, {"x": 2}]}


def test_lineage_block(spark):
    decoded = decode_object(_messages(spark, '{"t":7}', "{}", '{"t":null}'), Lineage("test", "raw", "t"))
    rows = {r.message_id: r.doc and json.loads(r.doc)["base_info"] for r in decoded.select("message_id", J.canonical_object(F.col("doc")).alias("doc")).collect()}
    published = "2024-03-05T10:16:00.000Z"
    common = {"source_system_code": "test", "processing_date_time": published, "ingestion_method": f"raw/windowed-file{published}"}
    assert rows == {"0": None if rows["0"] is None else common | {"event_date_time": "7", "message_id": "0"},
                    "1": common | {"event_date_time": published, "message_id": "1"}, "2": None}
    assert rows["0"]


def test_flat_transfer_event(spark):
    event = {"eventMetadata": {"eventType": "CREATED", "eventSource": "stock-app", "eventCategory": None, "eventTimestamp": "2024-03-05T10:15:30.123Z",
                               "actor": {"type": "USER", "userId": 42, "deviceType": {}}},
             "payload": {"ibtNumber": "T-1", "reason": {"code": "R1"}, "lineItems": [{"quantity": 3}]}, "base_info": {"message_id": "m"}}
    texts = [json.dumps(event), '{"payload":{"ibtNumber":"T"}}', '{"eventMetadata":null}', '{"eventMetadata":{},"payload":{"base_info":{"own":1}}}']
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, t string").select("id", J.parse_object(F.col("t")).alias("doc"))
    rows = flatten_transfer_event(docs).orderBy("id").select("flat_ok", J.canonical_object(F.col("flat")).alias("flat")).collect()
    assert [r.flat_ok for r in rows] == [True, True, False, True]
    flat = [json.loads(r.flat) if r.flat else None for r in rows]
    assert flat[0] == {
        "ibtNumber": "T-1", "reason": {"code": "R1"}, "reason_code": "R1", "lineItems": [{"quantity": 3}], "actor_type": "USER", "userId": "42",
        "base_info": {"message_id": "m", "eventType": "CREATED", "source_system_name": "stock-app", "event_date_time": "2024-03-05T10:15:30.123Z"}}
    assert {k: v for k, v in flat[1].items() if k != "base_info"} == {"ibtNumber": "T"}
    assert flat[2] is None and flat[3]["base_info"] == {"own": 1}

import pytest
from pyspark.sql import functions as F

from feedlake.functions import json as J
from feedlake.operators import conform
from feedlake.operators.conform import Mapping, validate_rows
from feedlake.sources.schemas import fields_from_rows

# Target: id BIGINT, name STRING, tags ARRAY<BIGINT>, addr STRUCT<zip BIGINT>, lines ARRAY<STRUCT<qty BIGINT>>
FIELDS = fields_from_rows([
    (1, "id", "INTEGER", "NULLABLE"),
    (2, "name", "STRING", "NULLABLE"),
    (3, "tags", "INTEGER", "REPEATED"),
    (4, "addr", "RECORD", "NULLABLE"),
    (5, "addr.zip", "INTEGER", "NULLABLE"),
    (6, "lines", "RECORD", "REPEATED"),
    (7, "lines.qty", "INTEGER", "NULLABLE"),
])

CASES = [
    ('{"id":1,"name":"a"}', None, "clean", []),
    ('{"id":1}', None, "Invalid Record", []),
    ('{"id":"x"}', None, "Type cast Error", ["id"]),
    ('{"id":1,"name":null}', None, "Type cast Error", ["name"]),
    ('{"id":1,"Name":"a"}', None, "Type cast Error", ["Name"]),
    ('{"id":1,"tags":[1,"x",null]}', None, "Type cast Error", ["tags", "tags"]),
    ('{"id":1,"tags":[[7]]}', None, "clean", []),
    ('{"id":1,"tags":[]}', None, "clean", []),
    ('{"id":1,"addr":{"zip":"x"}}', None, "Type cast Error", ["zip"]),
    ('{"id":1,"addr":null}', None, "Schema Mismatch", []),
    ('{"id":"x","tags":3}', None, "Schema Mismatch", []),
    ('{"id":1,"lines":[{"qty":1},2]}', None, "Schema Mismatch", []),
    ('{"k":1,"n":"a","extra":0}', (("k", "id"), ("n", "name")), "clean", []),
    ('{"k":1,"n":"a"}', (("k", "id"), ("n", "nowhere")), "Type cast Error", ["n"]),
    ('{"k":1,"k2":2}', (("k", "id"), ("k2", "id")), "Invalid Record", []),
]


@pytest.mark.parametrize("doc,mapping,status,errors", CASES)
def test_outcome_table(spark, doc, mapping, status, errors):
    df = spark.createDataFrame([(doc,)], "t string").select(J.parse_object(F.col("t")).alias("doc"))
    m = Mapping(mapping) if mapping else None
    r = validate_rows(df, FIELDS, m).collect()[0]
    assert r.status == status
    assert list(r.error_fields) == errors
    assert r.row_written == (status in ("clean", "Type cast Error"))


def test_values_and_messages(spark):
    docs = ['{"id":1,"tags":[1,"x",null]}', '{"id":1,"tags":[[7]]}', '{"k":1,"k2":2}',
            '{"id":1,"lines":[{"qty":"5"},{}]}']
    df = spark.createDataFrame([(d,) for d in docs], "t string").select(J.parse_object(F.col("t")).alias("doc"))
    rows = validate_rows(df, FIELDS, None).collect()
    assert list(rows[0].row.tags) == [1, None, None]
    assert rows[0].error == "Type cast failed for:  tags, tags"
    assert list(rows[1].row.tags) == [7]
    assert [x.qty for x in rows[3].row.lines] == [5, None]
    mapped = validate_rows(df.limit(3), FIELDS, Mapping((("k", "id"), ("k2", "id")))).collect()
    assert mapped[2].error == "No rows parsed. Properties amount: 2, fields amount: 5"


@pytest.mark.parametrize(("inner", "status"), [('{"x":{"k":1}}', "clean"), ('{"x":{"k":"a"}}', "Type cast Error"), ('{"x":5}', "Schema Mismatch"), ("5", "Schema Mismatch")])
def test_records_inside_list_elements(spark, inner, status):
    fields = fields_from_rows([(1, "id", "INTEGER", "NULLABLE"), (2, "lines", "RECORD", "REPEATED"), (3, "lines.r", "RECORD", "NULLABLE"),
                               (4, "lines.r.x", "RECORD", "NULLABLE"), (5, "lines.r.x.k", "INTEGER", "NULLABLE")])
    df = spark.createDataFrame([(f'{{"id":1,"lines":[{{}},{{"r":{inner}}}]}}',)], "t string").select(J.parse_object(F.col("t")).alias("doc"))
    assert validate_rows(df, fields).first().status == status


@pytest.mark.parametrize("mapping", [None, Mapping((("sku", "sku"), ("qty", "qty"), ("cost", "cost"), ("elsewhere", "id")))])
def test_usual_list_elements_read_as_in_full(spark, mapping):
    fields = fields_from_rows([(1, "sku", "STRING", "NULLABLE"), (2, "qty", "INTEGER", "NULLABLE"), (3, "cost", "NUMERIC", "NULLABLE")])
    elements = ['{"sku":"a","qty":3,"cost":1.50}', '{"qty":"+07","cost":"-0.5"}', '{"sku":12.0,"cost":6.8942e+02}', '{"sku":true,"cost":-0}', "{}",
                '{"sku":"{\\"qty\\":1}","note":"x"}', '{"sku":"a\\"b\\\\","other":null,"more":{"x":1}}', '{"qty":" 7"}', '{"qty":1.0}', '{"qty":null}', '{"cost":"-.5"}',
                '{"sku":[1]}', '{"cost":0.1234567899}', '{"cost":5.}', '{"cost":"5."}', '{"cost":"."}', '{"cost":1e-3}', '{"cost":12345678901234567890e9}',
                '{"qty":9223372036854775808}', '{"elsewhere":1,"sku":"\\u00e9"}', '"{\\"qty\\":1}"', "5", "null", '[{"qty":1}]']

    def in_full(e):
        return J.let(J.as_object(e), lambda o: F.when(o.isNotNull(), conform._level(o, fields, mapping)))

    df = spark.createDataFrame([(e,) for e in elements], "t string").withColumn("e", J.parse_value(F.col("t"))).repartition(2)
    both = df.select("t", conform._usual_element(F.col("e"), fields, mapping, in_full).alias("found"), in_full(F.col("e")).alias("expected"))
    rows = both.collect()
    assert len(rows) == len(elements)
    assert [(r.t, r.found) for r in rows] == [(r.t, r.expected) for r in rows]
    read = df.select("t", conform._usual_element(F.col("e"), fields, mapping, lambda e: F.lit(None)).alias("found")).where("found IS NOT NULL")
    assert {r.t for r in read.collect()} >= set(elements[:5])

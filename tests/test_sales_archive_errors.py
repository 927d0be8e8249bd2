"""Sales rules, archive windows and error records, on small made-up rows."""

import json

import pytest
from pyspark.sql import functions as F
from feedlake.operators import errors as E
from feedlake.operators import sales as S
from feedlake.sources.schemas import fields_from_rows

# A made-up sale.
SALE = {"sales_date": "2026-03-07", "store_id": "Nord-4", "product_id": "Kx77", "product_name": "Oak shelf", "price": 84.5, "discount": 4.25}


def _sale(**changes):
    return json.dumps({k: v for k, v in (SALE | changes).items() if v != "missing"})


def test_sales_rules(spark):
    bodies = [" \x00\n" + _sale() + "\t", _sale(updated_price=5, transaction_id="TX-1"), _sale(price=1, discount=3), _sale(price="4.5"),
              _sale(price="missing"), _sale(updated_price=None), _sale(store_id=None), "[]", ""]
    rows = S.normalize_sales(spark.createDataFrame(list(enumerate(bodies)), "id int, body string")).orderBy("id").collect()
    first = rows[0]
    assert (first.sales_date, first.store_id, first.product_id, first.product_name) == ("2026-03-07", "nord-4", "kx77", "OAK SHELF")
    assert first.updated_price == pytest.approx(80.25) and first.transaction_id == "nord-4_kx77_2026-03-07"
    assert (rows[1].updated_price, rows[1].transaction_id) == (5.0, "TX-1")
    assert rows[2].updated_price == -2.0 and rows[3].price == 4.5
    assert [r.reason is None for r in rows] == [True] * 4 + [False] * 5


def test_sales_rows_and_errors_part_the_records(spark):
    both = S.normalize_sales(spark.createDataFrame([(1, _sale()), (2, "{}")], "id int, body string"))
    rows = S.sales_to_rows(S.valid_sales(both), "now")
    assert rows.columns == S.SALES_TABLE_COLUMNS and [r.timestamp for r in rows.collect()] == ["now"]
    assert [r.id for r in S.sales_errors(both).collect()] == [2]


def test_only_outer_blanks_are_trimmed(spark):
    text = ' {\n  "a": "x  y"\n}'
    row = spark.createDataFrame([(text, "\x00\x0b", None)], "a string, b string, c string").select(*(S.trim_json(F.col(c)) for c in "abc")).first()
    assert list(row) == [text[1:], "", None]


def test_error_records_and_refused_rows(spark):
    fields = fields_from_rows([(1, "id", "INTEGER", "REQUIRED"), (2, "tags", "INTEGER", "REPEATED")])
    rows = spark.createDataFrame([("a", (1, [1])), ("b", (None, [None])), ("c", (1, [1, None])), ("d", (1, None))],
                                 "message_id string, row struct<id:long,tags:array<long>>").withColumn("publish_time", F.current_timestamp())
    refused = rows.withColumn("refusal", E.sink_refusal(F.col("row"), fields))
    assert {r.message_id: r.refusal for r in refused.collect()} == {"a": None, "b": E.REQUIRED_NULL, "c": E.NULL_ELEMENT, "d": None}
    errors = E.to_error_rows(refused.where("refusal IS NOT NULL"), "counts", F.to_json("row"), F.col("refusal"), E.SINK_ERROR)
    assert errors.columns == ["message_id", *E.ERROR_COLUMNS]
    assert {(r.message_id, r.table_id, r.error_type) for r in errors.collect()} == {("b", "counts", E.SINK_ERROR), ("c", "counts", E.SINK_ERROR)}

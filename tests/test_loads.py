"""Loads store rows and failures; both tables are read back, and a repeated load adds nothing."""
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlake.operators import errors as E
from feedlake.plans import batches, inputs, sales, transfer_feed, transfers
from feedlake.session import work_dir
from feedlake.sinks import tables


def error_counts(spark, path):
    return Counter(r.error_type for r in tables.read(spark, tables.errors_path(path)).collect())


def test_store_orders_and_their_errors(spark, small_dir):
    path = f"{work_dir(spark, 'test-loads')}/store_orders"
    outcomes = [{r.outcome: r.rows for r in batches.validated_load(spark, small_dir, path).collect()} for _ in range(2)]
    v = batches._validated_orders(spark, small_dir).select("status", "row_written", "refusal").collect()
    want = Counter(r.status for r in v if r.status != "clean") + Counter(E.SINK_ERROR for r in v if r.refusal)
    assert outcomes[0] == outcomes[1] == {"written": sum(r.row_written and not r.refusal for r in v), **want}
    assert error_counts(spark, path) == want
    assert all(r.table_row and r.error and r.err_timestamp and r.table_id == "store_orders" for r in tables.read(spark, tables.errors_path(path)).collect())


def test_refused_rows_have_a_record_of_their_own(spark):
    """Made-up validated rows: clean, with a failed cast, refused, and both at once."""
    rows = [("a", "clean", None, None), ("b", "Type cast Error", "cast", None), ("c", "clean", None, "null"), ("d", "Type cast Error", "cast", "null")]
    df = spark.createDataFrame(rows, "message_id string, status string, error string, refusal string").selectExpr(
        "*", "named_struct('x', message_id) AS row", "current_timestamp() AS publish_time")
    found = E.validation_failures(df, "orders", F.lit("input")).collect()
    assert sorted((r.message_id, r.error_type, r.error, r.table_row) for r in found) == [
        ("b", "Type cast Error", "cast", "input"), ("c", E.SINK_ERROR, "null", '{"x":"c"}'),
        ("d", E.SINK_ERROR, "null", '{"x":"d"}'), ("d", "Type cast Error", "cast", "input")]


@pytest.mark.parametrize(("load", "table", "decoded"), [(batches.load_store_orders, "wrapped_messages", batches._orders), (batches.load_stock_counts, "batch_messages", batches._counts)])
def test_every_document_is_a_row_or_a_failure(spark, small_dir, load, table, decoded):
    path = f"{work_dir(spark, 'test-loads')}/{table}"
    rows = load(spark, small_dir, path).select("message_id").collect()
    failed = tables.read(spark, tables.errors_path(path)).select("message_id", "error_type").collect()
    documents = decoded(spark, small_dir).select("message_id", "ok").collect()
    assert {r.message_id for r in rows} | {r.message_id for r in failed} == {r.message_id for r in documents}
    assert sum(r.error_type == E.DECODE_ERROR for r in failed) == sum(not r.ok for r in documents)


def test_counts_are_kept_without_their_message(spark, small_dir):
    """A message can hold thousands of counts; with a copy of its payload for each, they do not fit in memory."""
    validated, _ = batches._validated_counts(spark, small_dir)
    assert not {"payload", "attributes"} & set(validated.columns)


def test_each_sales_record_is_a_sale_or_an_error(spark, small_dir):
    path = f"{work_dir(spark, 'test-loads')}/sales"
    good = [r.record_id for _ in range(2) for r in sales.load_sales(spark, small_dir, path).collect()]
    bad = [r.record_id for r in tables.read(spark, tables.errors_path(path)).collect()]
    assert sorted(good + bad * 2) == sorted(r.record_id for r in inputs.table(spark, small_dir, "sale_json").collect() for _ in range(2))


def test_trusted_rows_and_their_errors(spark, small_dir):
    path = f"{work_dir(spark, 'test-loads')}/trusted"
    rows = transfers.load_layer(spark, small_dir, path, transfer_feed.trusted_rows, transfer_feed.trusted_errors)
    statuses = Counter(r.trusted_status for r in transfers.feed_statuses_job(spark, small_dir).collect())
    found = error_counts(spark, path)
    assert rows.count() == statuses["row"] + statuses["Type cast Error"]
    assert found == Counter({k: n for k, n in statuses.items() if k not in ("row", "none")})

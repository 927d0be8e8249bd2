"""Jobs of the stock-count feed (array messages) and the store-order feed (wrapped messages)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import coerce
from feedlake.functions import json as J
from feedlake.operators import conform as C
from feedlake.operators import errors as E
from feedlake.operators.decode import Lineage, decode_array, decode_wrapped
from feedlake.operators.frames import keep_where
from feedlake.plans import inputs
from feedlake.session import work_dir
from feedlake.sinks import tables
from feedlake.sources.schemas import fields_from_rows, read_mapping, read_table_fields

# Lineage settings: source code, archive label, event-time key.
COUNTS_LINEAGE = Lineage(source_code="counts", archive_label="raw", event_key="countedAt")
ORDERS_LINEAGE = Lineage(source_code="orders", archive_label="raw", event_key="requestedAt")
ORDER_WRAPPERS = ["data", "record"]


def _counts(spark, base_dir, with_lineage=True) -> DataFrame:
    return decode_array(inputs.unique_messages(spark, base_dir, "batch_messages"), COUNTS_LINEAGE, with_lineage)


def decode_array_job(spark, base_dir):
    return _counts(spark, base_dir).select("message_id", "position", "ok", J.canonical_object(F.col("doc")).alias("doc"))


def strip_nulls_job(spark, base_dir):
    docs = keep_where(_counts(spark, base_dir, with_lineage=False), F.col("ok"))
    return docs.select("message_id", "position", J.canonical_object(F.col("doc")).alias("doc"))


def to_error_rows_job(spark, base_dir):
    bad = keep_where(_counts(spark, base_dir), ~F.col("ok"))
    return E.to_error_rows(bad, COUNTS_LINEAGE.source_code, J.utf8_text(F.col("payload")), F.col("error"),
                           E.DECODE_ERROR).select("message_id", "table_id", "table_row", "error", "error_type", "err_timestamp")


def conform_repeated_scalars_job(spark, base_dir):
    """Each count's ``bins`` conformed as a list of strings."""
    fields = fields_from_rows([(1, "bins", "STRING", "REPEATED")])
    docs = keep_where(_counts(spark, base_dir), F.col("ok") & J.has_key(F.col("doc"), "bins"))
    docs = docs.select("message_id", "position", F.create_map(F.lit("bins"), J.member(F.col("doc"), "bins")).alias("b"))
    res = C.conform(docs, fields, None, doc="b")
    return res.select("message_id", "position", F.col("row.bins").alias("bins"), "fatal", "error_fields")


def _validated_counts(spark, base_dir) -> tuple[DataFrame, tuple]:
    fields = read_table_fields(inputs.table(spark, base_dir, "table_fields"), "stock_counts")
    # Without the payload: it holds all counts of its message, and would be kept once for each of them.
    docs = keep_where(_counts(spark, base_dir), F.col("ok"), ["message_id", "publish_time", "position", "doc"])
    v = C.validate_rows(docs, fields, None)
    v = v.withColumn("refusal", F.when(F.col("row_written"), E.sink_refusal(F.col("row"), fields)))
    return v, fields


def capture_sink_rejects_job(spark, base_dir):
    v, _ = _validated_counts(spark, base_dir)
    refused = keep_where(v, F.col("refusal").isNotNull(), ["message_id", "position", "refusal"])
    return refused.select("message_id", "position", F.col("refusal").alias("reason"),
                          F.lit(E.SINK_ERROR).alias("error_type"), F.lit("stock_counts").alias("table_id"))


def load_stock_counts_job(spark, base_dir):
    """Stock-count rows written to the table: validated, not refused by the sink. Failures go to its error table."""
    return load_stock_counts(spark, base_dir, f"{work_dir(spark, 'stock')}/stock_counts")


def load_stock_counts(spark, base_dir, path: str) -> DataFrame:
    v, _ = _validated_counts(spark, base_dir)
    return _load(v, to_error_rows_job(spark, base_dir), path, ("message_id", "position"))


def _load(validated: DataFrame, undecoded: DataFrame | None, path: str, keys: tuple[str, ...] = ("message_id",)) -> DataFrame:
    """Store validated documents in the table ``path``, and all failures in its error table."""
    validated = validated.persist()
    try:
        good = keep_where(validated, F.col("row_written") & F.col("refusal").isNull(), [*keys, "row"])
        failed = E.validation_failures(validated, path.rsplit("/", 1)[-1], J.canonical_object(F.col("doc")))
        if undecoded is not None:
            failed = failed.unionByName(undecoded)
        return tables.load(good.select(*keys, "row.*"), path, failed)
    finally:
        validated.unpersist()


def _orders(spark, base_dir) -> DataFrame:
    return decode_wrapped(inputs.unique_messages(spark, base_dir, "wrapped_messages"), ORDER_WRAPPERS, ORDERS_LINEAGE)


def decode_wrapped_job(spark, base_dir):
    return _orders(spark, base_dir).select("message_id", "ok", J.canonical_object(F.col("doc")).alias("doc"))


def coerce_boolean_job(spark, base_dir):
    """Each order's ``rush`` flag: only ``1`` and ``true`` (any case) are true."""
    docs = keep_where(_orders(spark, base_dir), F.col("ok") & J.has_key(F.col("doc"), "rush"))
    df = docs.select("message_id", J.member(F.col("doc"), "rush").alias("v"))
    df = df.select("message_id", J.text_of(F.col("v")).alias("raw"), J.is_primitive(F.col("v")).alias("ok"))
    return df.select("message_id", "raw", coerce.to_boolean(F.col("raw"), bind=False).value.alias("value"), "ok")


def _validated_orders(spark, base_dir):
    fields = read_table_fields(inputs.table(spark, base_dir, "table_fields"), "store_orders")
    mapping = C.Mapping(tuple(read_mapping(inputs.table(spark, base_dir, "field_mappings"), "store_orders")))
    docs = keep_where(_orders(spark, base_dir), F.col("ok"))
    v = C.validate_rows(docs, fields, mapping)
    return v.withColumn("refusal", F.when(F.col("row_written"), E.sink_refusal(F.col("row"), fields)))


def load_store_orders_job(spark, base_dir):
    """Every store order that validates, as a row of the table; orders that fail go to its error table."""
    return load_store_orders(spark, base_dir, f"{work_dir(spark, 'orders')}/store_orders")


def load_store_orders(spark, base_dir, path: str) -> DataFrame:
    bad = keep_where(_orders(spark, base_dir), ~F.col("ok"))
    undecoded = E.to_error_rows(bad, ORDERS_LINEAGE.source_code, J.utf8_text(F.col("payload")), F.col("error"), E.DECODE_ERROR)
    return _load(_validated_orders(spark, base_dir).withColumn("refusal", F.lit(None).cast("string")), undecoded, path)


def validated_load_job(spark, base_dir):
    """Load decoded store orders, refusing incomplete ones; report how many rows the table and its error table hold."""
    return validated_load(spark, base_dir, f"{work_dir(spark, 'validated')}/store_orders")


def validated_load(spark, base_dir, path: str) -> DataFrame:
    written = _load(_validated_orders(spark, base_dir), None, path).select(F.lit("written").alias("outcome"))
    failed = tables.read(spark, tables.errors_path(path)).select(F.col("error_type").alias("outcome"))
    return written.union(failed).groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))

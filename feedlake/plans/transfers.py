"""Jobs of the stock-transfer feed, each a function of ``(spark, base_dir)``.

``base_dir`` holds the stored tables (``transfer_messages``, ``table_fields``,
``field_mappings``). Every job reads them whole and returns a DataFrame; only the small,
fixed schema and mapping tables are read to the driver, to plan the conformance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedlake.functions import coerce
from feedlake.functions import json as J
from feedlake.functions import timestamps as T
from feedlake.operators import conform as C
from feedlake.operators import documents as D
from feedlake.operators.decode import decode_object
from feedlake.operators.drift import unknown_members
from feedlake.operators.frames import keep_where
from feedlake.operators.transfers import flatten_transfer_event
from feedlake.plans import inputs
from feedlake.plans import transfer_feed as TF
from feedlake.plans.misc import plain_code
from feedlake.session import work_dir
from feedlake.sinks import tables
from feedlake.sources.schemas import read_table_fields

# 9999-01-01T00:00Z in microseconds: event times at or after it carry the year-9999 sentinel.
_YEAR_9999_US = 253370764800 * 1_000_000


def _feed(spark: SparkSession, base_dir: str) -> TF.TransferFeed:
    return TF.TransferFeed.from_tables(inputs.table(spark, base_dir, "table_fields"),
                                       inputs.table(spark, base_dir, "field_mappings"))


def outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both branches' results, one row per distinct message."""
    return TF.feed_outcomes(inputs.unique_messages(spark, base_dir), _feed(spark, base_dir))


def _docs(spark: SparkSession, base_dir: str, with_lineage: bool = False) -> DataFrame:
    """Decoded documents (ok only) of distinct messages."""
    dec = decode_object(inputs.unique_messages(spark, base_dir), TF.TRANSFER_LINEAGE, with_lineage=with_lineage)
    # Only what the jobs read: other columns would be shuffled and copied with every message.
    return keep_where(dec, F.col("ok"), ["message_id", "publish_time", "doc"])


def _canon(df: DataFrame, doc: Column) -> DataFrame:
    return df.select("message_id", J.canonical_object(doc).alias("doc"))


def _real_time(ts: Column) -> Column:
    """Not null and not the year-9999 sentinel."""
    return ts.isNotNull() & (F.unix_micros(ts) < F.lit(_YEAR_9999_US))


# ---------------------------------------------------------------- decode and lineage

def decode_object_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct message: ok and its canonical document with lineage (or null)."""
    dec = decode_object(inputs.unique_messages(spark, base_dir), TF.TRANSFER_LINEAGE)
    return dec.select("message_id", "ok", J.canonical_object(F.col("doc")).alias("doc"))


def add_base_info_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lineage block of each message that decodes to an object."""
    docs = _docs(spark, base_dir, with_lineage=True)
    info = J.as_object(J.member(F.col("doc"), "base_info"))
    return docs.select(
        "message_id",
        *[J.text_of(J.member(info, k)).alias(k) for k in
          ("source_system_code", "event_date_time", "processing_date_time", "ingestion_method")],
    )


# ---------------------------------------------------------------- reshaping

def rename_field_job(spark, base_dir):
    """Top-level ``eventMetadata`` renamed to ``meta``."""
    return _canon(_docs(spark, base_dir), D.rename_field(F.col("doc"), "eventMetadata", "meta"))


def move_property_job(spark, base_dir):
    """``eventMetadata.eventType`` moved into ``payload`` as text."""
    return _canon(_docs(spark, base_dir), D.move_property(F.col("doc"), "eventMetadata", "payload", "eventType"))


# Location codes of a transfer body, with the role label each gets when folded into a list.
LOCATION_ROLES = [
    ("initiatorLocationCode", "INITIATOR"),
    ("sourceLocationCode", "SOURCE"),
    ("destinationLocationCode", "DESTINATION"),
]


def fold_field_into_array_job(spark, base_dir):
    """The three location codes of the body unpivoted into ``payload.locations``."""

    def step(name, label):
        def body(o):
            return D.fold_field_into_array(o, "locations", name, label)

        return body

    def fold(p):
        out = J.put(p, "locations", J.to_variant(F.array().cast(J.ARRAY)))
        for name, label in LOCATION_ROLES:
            out = J.let(out, step(name, label))
        return J.put(F.col("doc"), "payload", J.to_variant(out))

    doc = F.col("doc")
    body = J.as_object(J.member(doc, "payload"))
    return _canon(_docs(spark, base_dir), F.when(body.isNotNull(), J.let(body, fold)).otherwise(doc))


def move_field_to_root_job(spark, base_dir):
    return _canon(_docs(spark, base_dir), D.move_field_to_root(F.col("doc"), "eventMetadata", "actor", "actor"))


def hoist_fields_job(spark, base_dir):
    return _canon(_docs(spark, base_dir), D.hoist_fields(F.col("doc"), "payload"))


def add_nested_field_job(spark, base_dir):
    return _canon(_docs(spark, base_dir), D.add_nested_field(F.col("doc"), "eventMetadata", "eventVersion", F.lit("2")))


def rename_nested_field_job(spark, base_dir):
    return _canon(_docs(spark, base_dir), D.rename_nested_field(F.col("doc"), "payload", "ibtLegacyNumber", "legacyNumber"))


def copy_field_to_root_job(spark, base_dir):
    return _canon(_docs(spark, base_dir), D.copy_field_to_root(F.col("doc"), "eventMetadata", "eventTimestamp", "event_time"))


def copy_property_job(spark, base_dir):
    """``eventMetadata.actor.userId`` copied into ``payload.actorUserId`` as text."""
    doc = F.col("doc")
    actor = J.as_object(J.member(J.as_object(J.member(doc, "eventMetadata")), "actor"))
    body = J.as_object(J.member(doc, "payload"))
    copied = J.put(doc, "payload", J.to_variant(D.copy_property(actor, "userId", body, "actorUserId")))
    ok = actor.isNotNull() & body.isNotNull() & J.is_primitive(J.member(actor, "userId"))
    return _canon(_docs(spark, base_dir), F.when(ok, copied).otherwise(doc))


def field_is_job(spark, base_dir):
    """Kind of ``payload.reason``; a missing key (or non-object body) is false for all."""
    body = J.as_object(J.member(F.col("doc"), "payload"))
    return _docs(spark, base_dir).select(
        "message_id",
        *[D.field_is(body, "reason", k).alias(name) for k, name in
          [("ARRAY", "is_array"), ("PRIMITIVE", "is_primitive"), ("OBJECT", "is_object"),
           ("NOT_NULL", "is_not_null"), ("NULL", "is_null")]],
    )


def object_or_empty_job(spark, base_dir):
    return _docs(spark, base_dir).select(
        "message_id", J.canonical_object(D.object_or_empty(F.col("doc"), "eventMetadata")).alias("meta"))


def flatten_transfer_event_job(spark, base_dir):
    """Each decoded event flattened to one level (ok false when eventMetadata is ill-typed)."""
    flat = flatten_transfer_event(_docs(spark, base_dir, with_lineage=True))
    return flat.select("message_id", F.col("flat_ok").alias("ok"), J.canonical_object(F.col("flat")).alias("doc"))


# ---------------------------------------------------------------- value casts

def _line_items(spark, base_dir, key: str) -> DataFrame:
    """Object elements of ``payload.lineItems`` that have ``key``, with 0-based positions."""
    body = J.as_object(J.member(F.col("doc"), "payload"))
    items = J.as_array(J.member(body, "lineItems"))
    exploded = _docs(spark, base_dir).select("message_id", F.posexplode(items).alias("position", "item"))
    obj = J.as_object(F.col("item"))
    return exploded.where(J.has_key(obj, key)).select(
        "message_id", F.col("position").cast("int").alias("position"), J.text_of(J.member(obj, key)).alias("raw"))


def _cast_rows(df: DataFrame, cast_fn) -> DataFrame:
    c = cast_fn(F.col("raw"))
    return df.withColumn("_v", c.value).select(*[x for x in df.columns], F.col("_v").alias("value"),
                                                F.col("_v").isNotNull().alias("ok"))


def coerce_numeric_job(spark, base_dir):
    return _cast_rows(_line_items(spark, base_dir, "costValue"), coerce.to_numeric)


def coerce_integer_job(spark, base_dir):
    return _cast_rows(_line_items(spark, base_dir, "quantity"), coerce.to_integer)


def coerce_float_job(spark, base_dir):
    return _cast_rows(_line_items(spark, base_dir, "costValue"), coerce.to_float)


def _first_present(obj: Column, keys: list[str]) -> Column:
    return F.coalesce(*[F.when(J.has_key(obj, k), J.member(obj, k)) for k in keys])


def _body_times(spark, base_dir, keys: list[str]) -> DataFrame:
    body = J.as_object(J.member(F.col("doc"), "payload"))
    v = _first_present(body, keys)
    return _docs(spark, base_dir).where(v.isNotNull()).select("message_id", J.text_of(v).alias("raw"))


def coerce_timestamp_job(spark, base_dir):
    return _cast_rows(_body_times(spark, base_dir, ["createdAt", "createdDateTime"]), coerce.to_timestamp)


def coerce_date_job(spark, base_dir):
    return _cast_rows(_body_times(spark, base_dir, ["updatedAt", "updatedDateTime"]), coerce.to_date)


def coerce_string_job(spark, base_dir):
    """``eventMetadata.actor.userId`` as text, numbers in their own spelling."""
    actor = J.as_object(J.member(J.as_object(J.member(F.col("doc"), "eventMetadata")), "actor"))
    v = J.member(actor, "userId")
    return _docs(spark, base_dir).where(J.has_key(actor, "userId")).select(
        "message_id", J.text_of(v).alias("value"), J.is_primitive(v).alias("ok"))


def _event_ts_text() -> Column:
    meta = J.as_object(J.member(F.col("doc"), "eventMetadata"))
    return J.text_of(J.member(meta, "eventTimestamp"))


def sentinel_year_job(spark, base_dir):
    """Event times before and after the sentinel, under both rules."""
    df = _docs(spark, base_dir).select("message_id", _event_ts_text().alias("raw"))
    parsed = T.parse_mixed(F.col("raw"))
    staged = df.withColumn("_p", F.struct(parsed.instant.alias("instant"), parsed.pattern.alias("pattern")))
    p = T.ParsedTime(F.col("_p.instant"), F.col("_p.pattern"))
    return keep_where(staged, F.col("_p.instant").isNotNull()).select(
        "message_id", F.col("_p.instant").alias("parsed"),
        T.apply_sentinel(p, "every_1970").alias("every_1970"),
        T.apply_sentinel(p, "yearless_only").alias("yearless_only"),
    )


def parse_mixed_event_times_job(spark, base_dir):
    """Event, creation and update times of each event, with a count of present values that fail."""
    doc = F.col("doc")
    body = J.as_object(J.member(doc, "payload"))
    meta = J.as_object(J.member(doc, "eventMetadata"))
    df = _docs(spark, base_dir).select(
        "message_id",
        J.member(meta, "eventTimestamp").alias("_e"),
        _first_present(body, ["createdAt", "createdDateTime"]).alias("_c"),
        _first_present(body, ["updatedAt", "updatedDateTime"]).alias("_u"),
    )
    df = df.select(
        "message_id",
        *[F.col(c).isNotNull().alias(c + "_present") for c in ("_e", "_c", "_u")],
        *[J.text_of(F.col(c), bind=False).alias(c + "_text") for c in ("_e", "_c", "_u")],
    )
    df = T.with_parsed(df, {c + "_ts": F.col(c + "_text") for c in ("_e", "_c", "_u")})
    bad = sum((F.col(c + "_present") & F.col(c + "_ts").isNull()).cast("int") for c in ("_e", "_c", "_u"))
    return df.select("message_id", F.col("_e_ts").alias("event_time"), F.col("_c_ts").alias("created_time"),
                     F.col("_u_ts").alias("updated_time"), bad.cast("int").alias("bad_fields"))


def timestamp_format_profile_job(spark, base_dir):
    """How many string values of each time field use each pattern (0: none matches)."""
    doc = F.col("doc")
    body = J.as_object(J.member(doc, "payload"))
    meta = J.as_object(J.member(doc, "eventMetadata"))
    fields = F.array(
        F.struct(F.lit("eventTimestamp").alias("field"), J.member(meta, "eventTimestamp").alias("v")),
        F.struct(F.lit("createdAt").alias("field"), J.member(body, "createdAt").alias("v")),
        F.struct(F.lit("updatedAt").alias("field"), J.member(body, "updatedAt").alias("v")),
    )
    vals = _docs(spark, base_dir).select(F.inline(fields))
    # String values only (numbers are held as marked strings, so leave those out).
    strings = vals.where((F.schema_of_variant(F.col("v")) == "STRING") & ~J.is_number(F.col("v")))
    pattern = T.parse_mixed(J.text_of(F.col("v"))).pattern
    return strings.groupBy("field", pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("values"))


# ---------------------------------------------------------------- conformance

def conform_job(spark, base_dir):
    """Decoded documents (with lineage) conformed to the cleansed schema, no mapping."""
    fields = read_table_fields(inputs.table(spark, base_dir, "table_fields"), TF.CLEANSED_TABLE)
    df = C.conform(_docs(spark, base_dir, with_lineage=True), fields, None)
    return df.select("message_id", "fatal", "error_fields", "set_columns")


def _flat(spark, base_dir) -> DataFrame:
    flat = flatten_transfer_event(_docs(spark, base_dir, with_lineage=True))
    return keep_where(flat, F.col("flat_ok"))


def conform_mapped_job(spark, base_dir):
    feed = _feed(spark, base_dir)
    df = C.conform(_flat(spark, base_dir), feed.trusted_fields, feed.trusted_mapping, doc="flat")
    return df.select("message_id", "fatal", "error_fields", "set_columns")


def validate_rows_job(spark, base_dir):
    feed = _feed(spark, base_dir)
    df = C.validate_rows(_flat(spark, base_dir), feed.trusted_fields, feed.trusted_mapping, doc="flat")
    return df.select("message_id", "status", "row_written", "error")


def conform_record_job(spark, base_dir):
    """The body's ``reason`` conformed to RECORD<code STRING, description STRING>."""
    from feedlake.sources.schemas import fields_from_rows
    fields = fields_from_rows([(1, "reason", "RECORD", "NULLABLE"), (2, "reason.code", "STRING", "NULLABLE"),
                               (3, "reason.description", "STRING", "NULLABLE")])
    body = J.as_object(J.member(F.col("doc"), "payload"))
    docs = _docs(spark, base_dir).where(J.has_key(body, "reason")).select(
        "message_id", F.create_map(F.lit("reason"), J.member(body, "reason")).alias("r"))
    res = C.conform(docs, fields, None, doc="r")
    return res.select("message_id", F.col("row.reason.code").alias("code"),
                      F.col("row.reason.description").alias("description"), "fatal", "error_fields")


def conform_repeated_records_job(spark, base_dir):
    """The body's ``lineItems`` conformed element by element."""
    from feedlake.sources.schemas import fields_from_rows
    fields = fields_from_rows([(1, "lines", "RECORD", "REPEATED"), (2, "lines.productCode", "STRING", "NULLABLE"),
                               (3, "lines.quantity", "INTEGER", "NULLABLE"), (4, "lines.costValue", "NUMERIC", "NULLABLE")])
    body = J.as_object(J.member(F.col("doc"), "payload"))
    docs = _docs(spark, base_dir).where(J.has_key(body, "lineItems")).select(
        "message_id", F.create_map(F.lit("lines"), J.member(body, "lineItems")).alias("r"))
    res = C.conform(docs, fields, None, doc="r")
    return res.select("message_id", F.col("row.lines").alias("lines"), "fatal", "error_fields")


def schema_drift_keys_job(spark, base_dir):
    """Keys the cleansed schema does not know, by record path, with first sighting."""
    fields = read_table_fields(inputs.table(spark, base_dir, "table_fields"), TF.CLEANSED_TABLE)
    docs = _docs(spark, base_dir, with_lineage=True)
    keys = docs.select("message_id", "publish_time", F.inline(unknown_members(F.col("doc"), fields)))
    return keys.groupBy("parent_path", "key").agg(
        F.countDistinct("message_id").alias("messages"), F.min("publish_time").alias("first_seen"))


# ---------------------------------------------------------------- layers and errors

ERROR_ROW = ["message_id", "error_type", "table_id", "error", "table_row", "err_timestamp"]


def load_trusted_transfers_job(spark, base_dir):
    """Typed trusted-layer rows of every message that decodes, flattens and validates; failures go to its error table."""
    return load_layer(spark, base_dir, f"{work_dir(spark, 'trusted')}/trusted_transfers", TF.trusted_rows, TF.trusted_errors)


def load_cleansed_transfers_job(spark, base_dir):
    """Typed cleansed-layer rows (source shape, typed) of every message that validates; failures go to its error table."""
    return load_layer(spark, base_dir, f"{work_dir(spark, 'cleansed')}/cleansed_transfers",
                      lambda out: TF.cleansed_rows(out, keep=("message_id",)), TF.cleansed_errors)


def load_layer(spark, base_dir, path: str, rows, errors) -> DataFrame:
    """Store one layer's rows in the table ``path`` and its failures beside it, from one evaluation of the feed."""
    out = outcomes(spark, base_dir).persist()
    try:
        return tables.load(rows(out), path, errors(out).select(*ERROR_ROW))
    finally:
        out.unpersist()


def cleansed_error_rows_job(spark, base_dir):
    """The cleansed layer's failures, as its error table holds them."""
    return tables.load(TF.cleansed_errors(outcomes(spark, base_dir)).select(*ERROR_ROW), f"{work_dir(spark, 'cleansed')}/cleansed_transfers_errors")


def trusted_error_rows_job(spark, base_dir):
    """The trusted layer's failures, as its error table holds them."""
    return tables.load(TF.trusted_errors(outcomes(spark, base_dir)).select(*ERROR_ROW), f"{work_dir(spark, 'trusted')}/trusted_transfers_errors")


def feed_statuses_job(spark, base_dir):
    """Each message's outcome in both layers, computed in batch."""
    return TF.statuses(outcomes(spark, base_dir))


def hourly_error_counts_job(spark, base_dir):
    """Failures per UTC hour, layer and error type."""
    errs = TF.all_errors(outcomes(spark, base_dir))
    return errs.groupBy(F.date_trunc("hour", "err_timestamp").alias("hour"), "layer", "error_type").agg(
        F.count(F.lit(1)).alias("errors"), F.countDistinct("message_id").alias("messages"))


# ---------------------------------------------------------------- reports on trusted rows

def _trusted(spark, base_dir) -> DataFrame:
    """Trusted rows for a report, stored once so that the feed is not computed again by each of its steps."""
    return tables.load(TF.trusted_rows(outcomes(spark, base_dir)), f"{work_dir(spark, 'trusted')}/trusted_transfers")


def daily_product_transfer_quantity_job(spark, base_dir):
    """Daily quantity and cost per product over the lines of dispatch events."""
    t = _trusted(spark, base_dir)
    evt = F.col("Base_Info.Event_Date_Time")
    lines = t.where((F.col("Base_Info.Event_Type") == "DISPATCHED") & _real_time(evt)).select(
        T.utc_date(evt).alias("day"), F.explode("Order_Line").alias("l"))
    lines = lines.where(F.col("l.Product_Code").isNotNull())
    return lines.groupBy("day", F.col("l.Product_Code").alias("product_code")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("l.Quantity").alias("quantity"),
        F.sum("l.Cost_Value").cast("decimal(38,9)").alias("cost"))


def location_flow_daily_job(spark, base_dir):
    """New transfers per day between each pair of locations."""
    t = _trusted(spark, base_dir)
    evt = F.col("Base_Info.Event_Date_Time")
    created = t.where((F.col("Base_Info.Event_Type") == "CREATED") & F.col("Ibt_Number").isNotNull() & _real_time(evt))
    return created.groupBy(
        T.utc_date(evt).alias("day"),
        plain_code(F.col("Source_Location_Code")).alias("source_location"),
        plain_code(F.col("Destination_Location_Code")).alias("destination_location"),
    ).agg(F.countDistinct(plain_code(F.col("Ibt_Number"))).alias("transfers"))


def transfer_cycle_times_job(spark, base_dir):
    """Hours from the first CREATED to the last RECEIVED event of each transfer."""
    t = _trusted(spark, base_dir)
    evt = F.col("Base_Info.Event_Date_Time")
    et = F.col("Base_Info.Event_Type")
    rows = t.where(F.col("Ibt_Number").isNotNull() & _real_time(evt))
    agg = rows.groupBy(plain_code(F.col("Ibt_Number")).alias("transfer_number")).agg(
        F.min(F.when(et == "CREATED", evt)).alias("created_at"),
        F.max(F.when(et == "RECEIVED", evt)).alias("received_at"))
    agg = agg.where(F.col("created_at").isNotNull() & F.col("received_at").isNotNull())
    return agg.withColumn("hours", (F.unix_micros("received_at") - F.unix_micros("created_at")) / F.lit(3_600_000_000.0))


def top_products_by_quantity_job(spark, base_dir, top: int = 20):
    """The products with the largest transferred quantity (a top-k report)."""
    t = _trusted(spark, base_dir)
    lines = t.select(F.explode("Order_Line").alias("l")).where(
        F.col("l.Product_Code").isNotNull() & F.col("l.Quantity").isNotNull())
    totals = lines.groupBy(F.col("l.Product_Code").alias("product_code")).agg(F.sum("l.Quantity").alias("quantity"))
    best = totals.orderBy(F.col("quantity").desc(), F.col("product_code").asc()).limit(top)
    w = Window.orderBy(F.col("quantity").desc(), F.col("product_code").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "product_code", "quantity")


def late_event_report_job(spark, base_dir):
    """Events published at least an hour after they happened."""
    t = _trusted(spark, base_dir)
    evt = F.col("Base_Info.Event_Date_Time")
    pub = F.col("Base_Info.Processing_Date_Time")
    lag_us = F.unix_micros(pub) - F.unix_micros(evt)
    return t.where(_real_time(evt) & pub.isNotNull() & (lag_us >= F.lit(3_600_000_000))).select(
        F.col("Base_Info.Message_ID").alias("message_id"), F.col("Ibt_Number").alias("transfer_number"),
        evt.alias("event_time"), pub.alias("publish_time"),
        F.floor(lag_us / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"))


def approx_distinct_products_per_location_job(spark, base_dir):
    """Approximate distinct products shipped from each source location (HyperLogLog++).

    One pass with partial aggregation: each location's sketch is built map-side, so a hot
    location costs no more shuffle than a quiet one.
    """
    t = _trusted(spark, base_dir)
    lines = t.select(plain_code(F.col("Source_Location_Code")).alias("source_location"),
                     F.explode_outer("Order_Line").alias("l"))
    return lines.groupBy("source_location").agg(
        F.approx_count_distinct(F.col("l.Product_Code"), 0.01).cast("bigint").alias("products"))


def approx_publish_lag_quantiles_job(spark, base_dir):
    """Approximate median, 95th and 99th percentile of publish delay per day."""
    t = _trusted(spark, base_dir)
    evt = F.col("Base_Info.Event_Date_Time")
    pub = F.col("Base_Info.Processing_Date_Time")
    rows = t.where(_real_time(evt) & pub.isNotNull()).select(
        T.utc_date(pub).alias("day"), ((F.unix_micros(pub) - F.unix_micros(evt)) / F.lit(1e6)).alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], 10000)
    agg = rows.groupBy("day").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select("day", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def dedupe_redelivered_messages_job(spark, base_dir):
    """Message ids delivered more than once, with the number of deliveries."""
    m = inputs.messages(spark, base_dir)
    return m.groupBy("message_id").agg(F.count(F.lit(1)).alias("deliveries"), F.min("publish_time").alias("publish_time")) \
        .where(F.col("deliveries") >= 2)


def sample_messages_for_audit_job(spark, base_dir, seed: int = 20260301, fraction: float = 0.01):
    """A repeatable one-percent sample of distinct messages (a sampling report).

    Each message id is chosen independently from a hash of the id and the seed, so the
    choice does not depend on partitioning or on how often the message was delivered.
    """
    m = inputs.messages(spark, base_dir, keep=("ordering_key",))
    u = F.xxhash64(F.col("message_id"), F.lit(seed))
    chosen = m.where((F.pmod(u, F.lit(1 << 30)) / F.lit(float(1 << 30))) < F.lit(fraction))
    return chosen.dropDuplicates(["message_id"]).select("message_id", "payload", "attributes", "publish_time", "ordering_key")

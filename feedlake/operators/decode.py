"""Message decoding: bytes to JSON documents with a lineage block, or one error per message.

Three decoders share one contract: the payload is read as UTF-8 (invalid bytes replaced),
parsed strictly, and each resulting document gets ``base_info``; a message that cannot
become a document yields ``ok = false`` with a short reason in ``error``. All steps are
narrow projections (plus one ``inline`` for arrays), so no data moves between executors.

Columns added: ``ok BOOLEAN``, ``doc MAP<STRING,VARIANT>`` (null unless ok), ``error STRING``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions import json as J

# Text format of lineage times (UTC, milliseconds).
LINEAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
# Suffix of the archive folder label that forms ``ingestion_method``.
INGESTION_SUFFIX = "/windowed-file"


@dataclass(frozen=True)
class Lineage:
    """Settings of a feed's lineage block."""

    source_code: str
    archive_label: str = "raw"
    event_key: str | None = None


def lineage_time(ts: Column) -> Column:
    """A timestamp as lineage text, ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC."""
    return F.date_format(ts, LINEAGE_TIME_FORMAT)


def event_time_text(event_value: Column, publish_time: Column) -> tuple[Column, Column]:
    """(text, ok) of the event time: the primitive's text, or the publish time when missing.

    A JSON null, object or array under the event-time key fails the message.
    """
    missing = event_value.isNull()
    text = F.when(missing, lineage_time(publish_time)).otherwise(J.text_of(event_value))
    ok = missing | J.is_primitive(event_value)
    return text, ok


def base_info(lineage: Lineage, event_text: Column, publish_time: Column, message_id: Column) -> Column:
    """The lineage block as a VARIANT object; a null message id is left out."""
    processing = lineage_time(publish_time)
    entries = F.create_map(
        F.lit("source_system_code"), J.string_variant(F.lit(lineage.source_code)),
        F.lit("event_date_time"), J.string_variant(event_text),
        F.lit("processing_date_time"), J.string_variant(processing),
        F.lit("message_id"), J.string_variant(message_id),
        F.lit("ingestion_method"),
        J.string_variant(F.concat(F.lit(lineage.archive_label + INGESTION_SUFFIX), processing)),
    )
    return J.to_variant(F.map_filter(entries, lambda _k, v: v.isNotNull()))


def add_base_info(doc: Column, lineage: Lineage, publish_time: Column, message_id: Column,
                  event_from: Column | None = None) -> tuple[Column, Column]:
    """(doc with ``base_info`` added or replaced, ok) for an opened document.

    ``event_from`` is the object holding the event-time key (the document itself unless
    given). Without an event key the publish time is the event time.
    """
    holder = doc if event_from is None else event_from
    ev = J.member(holder, lineage.event_key) if lineage.event_key else F.lit(None).cast("variant")
    text, ok = event_time_text(ev, publish_time)
    info = base_info(lineage, text, publish_time, message_id)
    return J.put(doc, "base_info", info), ok


def _finish(df: DataFrame, stage: DataFrame, reason: Column) -> DataFrame:
    return stage.withColumn("error", F.when(~F.col("ok"), reason)).drop(*[c for c in stage.columns if c.startswith("_d_")])


def decode_object(messages: DataFrame, lineage: Lineage, with_lineage: bool = True) -> DataFrame:
    """One message, one JSON object document (member nulls kept), with lineage.

    Fails for empty, truncated or lenient text, a top-level array or scalar, or a null,
    object or array under the (top-level) event-time key.
    """
    staged = messages.withColumn("_d_text", J.utf8_text(F.col("payload")))
    staged = staged.withColumn("_d_obj", J.parse_object(F.col("_d_text")))
    if with_lineage:
        doc, ev_ok = add_base_info(F.col("_d_obj"), lineage, F.col("publish_time"), F.col("message_id"))
    else:
        doc, ev_ok = F.col("_d_obj"), F.lit(True)
    parsed = F.col("_d_obj").isNotNull()
    staged = staged.withColumns({
        "ok": parsed & ev_ok,
        "doc": F.when(parsed & ev_ok, doc),
    })
    reason = F.when(~parsed, F.lit("payload is not one JSON object")).otherwise(
        F.lit(f"event time key '{lineage.event_key}' holds a null, object or array"))
    return _finish(messages, staged, reason)


def decode_wrapped(messages: DataFrame, wrapper_names: list[str], lineage: Lineage) -> DataFrame:
    """Unwrap the object under the first listed wrapper name that is present.

    Null members are stripped at every depth first, so a null wrapper counts as absent.
    If the first present wrapper is not an object, or none is present, the message fails;
    later names are not tried. The event-time key is read inside the unwrapped object.
    """
    staged = messages.withColumn("_d_text", J.utf8_text(F.col("payload")))
    staged = staged.withColumn("_d_obj", J.parse_object(F.col("_d_text")))
    staged = staged.withColumn("_d_clean", J.strip_nulls_object(F.col("_d_obj")))
    first = F.coalesce(*[J.member(F.col("_d_clean"), n) for n in wrapper_names])
    staged = staged.withColumn("_d_inner", J.as_object(first)).withColumn("_d_has", first.isNotNull())
    doc, ev_ok = add_base_info(F.col("_d_inner"), lineage, F.col("publish_time"), F.col("message_id"))
    good = F.col("_d_inner").isNotNull()
    staged = staged.withColumns({"ok": good & ev_ok, "doc": F.when(good & ev_ok, doc)})
    reason = (
        F.when(F.col("_d_obj").isNull(), F.lit("payload is not one JSON object"))
        .when(~F.col("_d_has"), F.lit("no wrapper " + "/".join(wrapper_names) + " present"))
        .when(~good, F.lit("first present wrapper is not an object"))
        .otherwise(F.lit(f"event time key '{lineage.event_key}' holds an object or array"))
    )
    return _finish(messages, staged, reason)


def decode_array(messages: DataFrame, lineage: Lineage, with_lineage: bool = True) -> DataFrame:
    """A top-level JSON array gives one document per element, nulls stripped at every depth.

    Elements before the first bad one (not an object, or an object or array under the
    event-time key) are emitted; the bad one gives one error row at its position and later
    elements are lost. A payload that is not an array gives one error row with a null
    position; ``[]`` gives no rows. Adds ``position INT``.
    """
    key = lineage.event_key
    staged = messages.withColumn("_d_text", J.utf8_text(F.col("payload")))
    staged = staged.withColumn("_d_arr", J.parse_array(F.col("_d_text")))
    staged = staged.withColumn(
        "_d_objs", F.transform(F.col("_d_arr"), lambda e: J.strip_nulls_object(J.as_object(e))))

    def bad(o):
        if not key:
            return o.isNull()
        ev = J.member(o, key)
        return o.isNull() | J.is_object(ev) | J.is_array(ev)

    staged = staged.withColumn("_d_first_bad", F.array_position(F.transform(F.col("_d_objs"), bad), True))
    fb = F.col("_d_first_bad")
    kept = F.when(fb == 0, F.col("_d_objs")).otherwise(F.slice(F.col("_d_objs"), 1, F.greatest(fb - 1, F.lit(0))))

    def good_row(o, i):
        if with_lineage:
            doc, _ = add_base_info(o, lineage, F.col("publish_time"), F.col("message_id"))
        else:
            doc = o
        return F.struct(i.cast("int").alias("position"), F.lit(True).alias("ok"), doc.alias("doc"),
                        F.lit(None).cast("string").alias("error"))

    def error_row(position, reason):
        return F.struct(position.cast("int").alias("position"), F.lit(False).alias("ok"),
                        F.lit(None).cast(J.OBJECT).alias("doc"), F.lit(reason).alias("error"))

    items = (
        F.when(F.col("_d_arr").isNull(), F.array(error_row(F.lit(None), "payload is not one JSON array")))
        .when(fb == 0, F.transform(kept, good_row))
        .otherwise(F.concat(F.transform(kept, good_row),
                            F.array(error_row(fb - 1, "element is not an object or has a bad event time"))))
    )
    keep_cols = [c for c in messages.columns]
    return staged.select(*keep_cols, F.inline(items))

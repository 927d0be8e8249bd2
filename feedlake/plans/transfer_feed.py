"""The stock-transfer feed: messages to cleansed and trusted layers and their error tables.

Each message goes two ways from one decode: *cleansed* conforms the decoded document (with
its lineage block) to the cleansed schema with no mapping; *trusted* flattens the event and
conforms it to the trusted schema through the feed's flat mapping. A decode failure stops
both; a failure in one branch never stops the other.

``feed_outcomes`` computes every branch's result as columns of one row per message, so a
caller writing several sinks persists it once and filters it per sink.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions import json as J
from feedlake.operators import conform as C
from feedlake.operators import errors as E
from feedlake.operators.decode import Lineage, decode_object
from feedlake.operators.frames import keep_where
from feedlake.operators.transfers import flatten_transfer_event
from feedlake.sources.schemas import Field, read_mapping, read_table_fields

CLEANSED_TABLE = "cleansed_transfers"
TRUSTED_TABLE = "trusted_transfers"
RESHAPE_TABLE_ID = "IBT"
STATUS_ROW = "row"
STATUS_NONE = "none"
# Lineage settings of the transfer feed: source code, archive label, event-time key.
TRANSFER_LINEAGE = Lineage(source_code="isl", archive_label="raw", event_key="eventTimestamp")


@dataclass(frozen=True)
class TransferFeed:
    cleansed_fields: tuple[Field, ...]
    trusted_fields: tuple[Field, ...]
    trusted_mapping: C.Mapping
    lineage: Lineage = TRANSFER_LINEAGE

    @classmethod
    def from_tables(cls, table_fields: DataFrame, field_mappings: DataFrame,
                    lineage: Lineage = TRANSFER_LINEAGE) -> "TransferFeed":
        return cls(
            cleansed_fields=read_table_fields(table_fields, CLEANSED_TABLE),
            trusted_fields=read_table_fields(table_fields, TRUSTED_TABLE),
            trusted_mapping=C.Mapping(tuple(read_mapping(field_mappings, TRUSTED_TABLE))),
            lineage=lineage,
        )


def _branch_status(status: Column, refusal: Column) -> Column:
    return (
        F.when(refusal.isNotNull(), F.lit(E.SINK_ERROR))
        .when(status == C.STATUS_CLEAN, F.lit(STATUS_ROW))
        .otherwise(status)
    )


def cleansed_outcomes(messages: DataFrame, feed: TransferFeed) -> DataFrame:
    """One row per input message with the results of the cleansed branch alone, named as in ``feed_outcomes``."""
    dec = decode_object(messages, feed.lineage).withColumnRenamed("error", "decode_error")
    cl = C.validate_rows(dec, feed.cleansed_fields, None, doc="doc")
    cl = cl.select(
        *dec.columns,
        F.col("row").alias("c_row"), F.col("status").alias("c_status"), F.col("error").alias("c_error"),
        F.col("error_fields").alias("c_error_fields"),
    )
    return cl.withColumn("c_refusal", F.when(F.col("c_status").isin(C.STATUS_CLEAN, C.STATUS_TYPE_CAST),
                                             E.sink_refusal(F.col("c_row"), feed.cleansed_fields)))


def feed_outcomes(messages: DataFrame, feed: TransferFeed) -> DataFrame:
    """One row per input message with both branches' results.

    Columns: the envelope, ``ok``/``error`` of the decode, ``doc``; ``c_*`` for cleansed and
    ``t_*`` for trusted (``row``, ``status``, ``error``, ``error_fields``, ``refusal``);
    ``flat_ok``/``flat`` of the reshape; ``cleansed_status`` and ``trusted_status``.
    """
    cl = cleansed_outcomes(messages, feed)
    fl = flatten_transfer_event(cl, doc="doc")
    tr = C.validate_rows(fl, feed.trusted_fields, feed.trusted_mapping, doc="flat")
    tr = tr.select(
        *fl.columns,
        F.col("row").alias("t_row"), F.col("status").alias("t_status"), F.col("error").alias("t_error"),
        F.col("error_fields").alias("t_error_fields"),
    )
    tr = tr.withColumn("t_refusal", F.when(F.col("t_status").isin(C.STATUS_CLEAN, C.STATUS_TYPE_CAST),
                                           E.sink_refusal(F.col("t_row"), feed.trusted_fields)))
    return tr.withColumns({
        "cleansed_status": F.when(~F.col("ok"), F.lit(E.DECODE_ERROR))
        .otherwise(_branch_status(F.col("c_status"), F.col("c_refusal"))),
        "trusted_status": F.when(~F.col("ok"), F.lit(STATUS_NONE))
        .when(~F.col("flat_ok"), F.lit(E.RESHAPE_ERROR))
        .otherwise(_branch_status(F.col("t_status"), F.col("t_refusal"))),
    })


def _written(prefix: str) -> Column:
    return (F.col("ok") & F.col(f"{prefix}_status").isin(C.STATUS_CLEAN, C.STATUS_TYPE_CAST)
            & F.col(f"{prefix}_refusal").isNull())


def cleansed_rows(outcomes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows written to the cleansed table (the typed columns, plus ``keep``)."""
    return keep_where(outcomes, _written("c"), list(keep) + ["c_row"]).select(*keep, "c_row.*")


def trusted_rows(outcomes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows written to the trusted table."""
    return keep_where(outcomes, F.col("flat_ok") & _written("t"), list(keep) + ["t_row"]).select(*keep, "t_row.*")


def _error_struct(table_id: Column | str, table_row: Column, error: Column, error_type: Column | str) -> Column:
    def lit(v):
        return F.lit(v) if isinstance(v, str) else v

    return F.struct(
        F.col("message_id").alias("message_id"),
        lit(table_id).cast("string").alias("table_id"),
        table_row.cast("string").alias("table_row"),
        error.cast("string").alias("error"),
        lit(error_type).cast("string").alias("error_type"),
        F.col("publish_time").alias("err_timestamp"),
    )


def _errors_of(outcomes: DataFrame, candidates: list[tuple[Column, Column]]) -> DataFrame:
    """All error rows of each message in one pass (no union, so the feed is computed once)."""
    arr = F.filter(F.array(*[F.when(cond, row) for cond, row in candidates]), lambda x: x.isNotNull())
    return outcomes.select(F.inline(arr))


def cleansed_errors(outcomes: DataFrame) -> DataFrame:
    """The cleansed layer's error rows: decode, validation and sink failures."""
    ok = F.col("ok")
    return _errors_of(outcomes, [
        (~ok, _error_struct(TRANSFER_LINEAGE.source_code, J.utf8_text(F.col("payload")),
                            F.col("decode_error"), E.DECODE_ERROR)),
        (ok & (F.col("c_status") != C.STATUS_CLEAN),
         _error_struct(CLEANSED_TABLE, J.canonical_object(F.col("doc")), F.col("c_error"), F.col("c_status"))),
        (ok & F.col("c_refusal").isNotNull(),
         _error_struct(CLEANSED_TABLE, F.to_json(F.col("c_row")), F.col("c_refusal"), E.SINK_ERROR)),
    ])


def trusted_errors(outcomes: DataFrame) -> DataFrame:
    """The trusted layer's error rows: reshape, validation and sink failures."""
    ok = F.col("ok")
    flat_ok = ok & F.col("flat_ok")
    return _errors_of(outcomes, [
        (ok & ~F.col("flat_ok"), _error_struct(RESHAPE_TABLE_ID, J.canonical_object(F.col("doc")),
                                               F.lit("eventMetadata is present but not an object"), E.RESHAPE_ERROR)),
        (flat_ok & (F.col("t_status") != C.STATUS_CLEAN),
         _error_struct(TRUSTED_TABLE, J.canonical_object(F.col("flat")), F.col("t_error"), F.col("t_status"))),
        (flat_ok & F.col("t_refusal").isNotNull(),
         _error_struct(TRUSTED_TABLE, F.to_json(F.col("t_row")), F.col("t_refusal"), E.SINK_ERROR)),
    ])


def all_errors(outcomes: DataFrame) -> DataFrame:
    """Both layers' error rows with a ``layer`` column, from one evaluation of the feed."""
    c = cleansed_errors(outcomes).columns
    ok = F.col("ok")
    flat_ok = ok & F.col("flat_ok")

    def tagged(layer, cond, row):
        return cond, F.struct(*[row[x].alias(x) for x in c], F.lit(layer).alias("layer"))

    return _errors_of(outcomes, [
        tagged("cleansed", ~ok, _error_struct(TRANSFER_LINEAGE.source_code, J.utf8_text(F.col("payload")),
                                              F.col("decode_error"), E.DECODE_ERROR)),
        tagged("cleansed", ok & (F.col("c_status") != C.STATUS_CLEAN),
               _error_struct(CLEANSED_TABLE, F.lit(None), F.col("c_error"), F.col("c_status"))),
        tagged("cleansed", ok & F.col("c_refusal").isNotNull(),
               _error_struct(CLEANSED_TABLE, F.lit(None), F.col("c_refusal"), E.SINK_ERROR)),
        tagged("trusted", ok & ~F.col("flat_ok"),
               _error_struct(RESHAPE_TABLE_ID, F.lit(None), F.lit("eventMetadata is not an object"), E.RESHAPE_ERROR)),
        tagged("trusted", flat_ok & (F.col("t_status") != C.STATUS_CLEAN),
               _error_struct(TRUSTED_TABLE, F.lit(None), F.col("t_error"), F.col("t_status"))),
        tagged("trusted", flat_ok & F.col("t_refusal").isNotNull(),
               _error_struct(TRUSTED_TABLE, F.lit(None), F.col("t_refusal"), E.SINK_ERROR)),
    ])


def statuses(outcomes: DataFrame) -> DataFrame:
    return outcomes.select("message_id", "cleansed_status", "trusted_status")

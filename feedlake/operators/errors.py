"""Error records: the five-column error table rows and the checks a sink would refuse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.sources.schemas import Field

ERROR_COLUMNS = ["table_id", "table_row", "error", "error_type", "err_timestamp"]
DECODE_ERROR = "Convert JSON to ROW"
RESHAPE_ERROR = "IBT Transformation failed"
SINK_ERROR = "BQ_INSERT"
REQUIRED_NULL = "required field null"
NULL_ELEMENT = "null array element"


def to_error_rows(df: DataFrame, table_id: Column | str, table_row: Column, error: Column,
                  error_type: Column | str, err_timestamp: Column | None = None,
                  keep: tuple[str, ...] = ("message_id",)) -> DataFrame:
    """Project failures onto the error record (plus ``keep`` columns naming the source)."""
    def lit(v):
        return F.lit(v) if isinstance(v, str) else v

    return df.select(
        *[F.col(k) for k in keep],
        lit(table_id).cast("string").alias("table_id"),
        table_row.cast("string").alias("table_row"),
        error.cast("string").alias("error"),
        lit(error_type).cast("string").alias("error_type"),
        (err_timestamp if err_timestamp is not None else F.col("publish_time")).cast("timestamp").alias("err_timestamp"),
    )


def validation_failures(df: DataFrame, table_id: str, table_row: Column, keep: tuple[str, ...] = ("message_id",)) -> DataFrame:
    """Error records of validated rows: one for a status other than clean, and one for a ``refusal`` by the sink.

    ``df`` holds the columns of ``validate_rows``, ``refusal`` and ``publish_time``; ``table_row`` is the validated
    document as text. A refused row is told as the row that the sink saw.
    """
    def record(row: Column, error: str, error_type: Column) -> Column:
        return F.struct(*keep, F.lit(table_id).alias("table_id"), row.alias("table_row"), F.col(error).alias("error"),
                        error_type.alias("error_type"), F.col("publish_time").alias("err_timestamp"))

    found = F.array(F.when(F.col("status") != "clean", record(table_row, "error", F.col("status"))),
                    F.when(F.col("refusal").isNotNull(), record(F.to_json("row"), "refusal", F.lit(SINK_ERROR))))
    return df.select(F.inline(F.filter(found, lambda x: x.isNotNull())))


def _array_has_null(c: Column) -> Column:
    return F.coalesce(F.exists(c, lambda x: x.isNull()), F.lit(False))


def sink_refusal(row: Column, fields: tuple[Field, ...]) -> Column:
    """Why the target would refuse a typed row, or null: a null REQUIRED field first, then
    a null element in any list of scalars (top level or inside records)."""
    required, nulls = [], []

    def walk(prefix: Column, flds: tuple[Field, ...]):
        for f in flds:
            c = prefix[f.name]
            if f.required:
                required.append(c.isNull())
            if f.repeated and not f.is_record:
                nulls.append(_array_has_null(c))
            elif f.is_record and not f.repeated:
                walk(c, f.children)

    walk(row, fields)
    any_required = F.lit(False)
    for r in required:
        any_required = any_required | r
    any_null = F.lit(False)
    for n in nulls:
        any_null = any_null | n
    return F.when(any_required, F.lit(REQUIRED_NULL)).when(any_null, F.lit(NULL_ELEMENT))

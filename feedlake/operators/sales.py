"""Sales records: trimming, parsing with business rules, and table rows.

A sale has six required fields (``sales_date, store_id, product_id, product_name, price,
discount``) and two optional ones (``updated_price``, ``transaction_id``). A record that
cannot become a sale yields a reason naming the first failing field instead of stopping
the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions import coerce
from feedlake.functions import json as J
from feedlake.operators.frames import keep_where

REQUIRED_TEXT = ["sales_date", "store_id", "product_id", "product_name"]
REQUIRED_NUMBERS = ["price", "discount"]
# Sales-table columns, in table order.
SALES_TABLE_COLUMNS = ["product_name", "store_id", "product_id", "price", "discount", "updated_price",
                       "transaction_id", "sales_date", "timestamp"]
LOAD_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
_DOUBLE_TEXT = r"^[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?)$"


def trim_json(text: Column) -> Column:
    """Strip every leading and trailing character at or below U+0020; inner text stays."""
    return coerce.trim_controls(text)


def _number(v: Column) -> Column:
    """A JSON number, or text that reads fully as one, as a double; else null."""
    t = coerce.trim_controls(J.text_of(v))
    ok = J.is_primitive(v) & t.rlike(_DOUBLE_TEXT) & (F.schema_of_variant(v) != "BOOLEAN")
    return F.when(ok, F.regexp_replace(t, "[fFdD]$", "").try_cast("double"))


def normalize_sales(df: DataFrame, body: str = "body") -> DataFrame:
    """Parse trimmed sale text and apply the rules; adds the sale columns and ``reason``.

    ``reason`` is null for a valid sale. Dates, store and product ids are lower-cased and the
    name upper-cased; a missing ``updated_price`` is ``price - discount`` (an amount, may be
    negative); a missing ``transaction_id`` is ``store_product_date`` in lower case.
    """
    staged = df.withColumn("_s_doc", J.parse_object(trim_json(F.col(body))))
    m = F.col("_s_doc")
    vals = {k: J.member(m, k) for k in REQUIRED_TEXT + REQUIRED_NUMBERS + ["updated_price", "transaction_id"]}
    staged = staged.withColumns({
        **{f"_s_{k}": J.text_of(vals[k]) for k in REQUIRED_TEXT},
        **{f"_s_{k}": _number(vals[k]) for k in REQUIRED_NUMBERS},
        "_s_up_present": vals["updated_price"].isNotNull(),
        "_s_up": _number(vals["updated_price"]),
        "_s_tx_present": vals["transaction_id"].isNotNull(),
        "_s_tx": J.text_of(vals["transaction_id"]),
    })
    reason = F.when(m.isNull(), F.lit("not a JSON object"))
    for k in REQUIRED_TEXT + REQUIRED_NUMBERS:
        reason = reason.when(F.col(f"_s_{k}").isNull(), F.lit(f"{k} missing, null or of the wrong kind"))
    reason = reason.when(F.col("_s_up_present") & F.col("_s_up").isNull(), F.lit("updated_price null or not a number"))
    reason = reason.when(F.col("_s_tx_present") & F.col("_s_tx").isNull(), F.lit("transaction_id null or not a primitive"))
    date, store, product = (F.lower(F.col(f"_s_{k}")) for k in ("sales_date", "store_id", "product_id"))
    out = staged.withColumns({
        "sales_date": date,
        "store_id": store,
        "product_id": product,
        "product_name": F.upper(F.col("_s_product_name")),
        "price": F.col("_s_price"),
        "discount": F.col("_s_discount"),
        "updated_price": F.coalesce(F.col("_s_up"), F.col("_s_price") - F.col("_s_discount")),
        "transaction_id": F.coalesce(F.col("_s_tx"), F.concat_ws("_", store, product, date)),
        "reason": reason,
    })
    return out.drop(*[c for c in out.columns if c.startswith("_s_")])


def valid_sales(normalized: DataFrame) -> DataFrame:
    return keep_where(normalized, F.col("reason").isNull()).drop("reason")


def sales_errors(normalized: DataFrame) -> DataFrame:
    return keep_where(normalized, F.col("reason").isNotNull())


def sales_to_rows(sales: DataFrame, load_time: Column | str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sales-table rows: snake-case columns in table order and one load-time stamp per run."""
    if load_time is None:
        stamp = F.date_format(F.current_timestamp(), LOAD_TIME_FORMAT)
    elif isinstance(load_time, str):
        stamp = F.lit(load_time)
    else:
        stamp = load_time
    cols = [F.col(c) for c in SALES_TABLE_COLUMNS[:-1]]
    return sales.select(*keep, *cols, stamp.alias("timestamp"))

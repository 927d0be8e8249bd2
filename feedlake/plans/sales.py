"""Jobs of the sales feed, each a function of ``(spark, base_dir)`` over ``sale_json``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import sales as S
from feedlake.plans import inputs
from feedlake.session import work_dir
from feedlake.sinks import tables

SALE_FIELDS = ["sales_date", "store_id", "product_id", "product_name", "price", "discount",
               "updated_price", "transaction_id"]


def _normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.normalize_sales(inputs.table(spark, base_dir, "sale_json"))


def trim_json_job(spark, base_dir):
    return inputs.table(spark, base_dir, "sale_json").select("record_id", S.trim_json(F.col("body")).alias("trimmed"))


def normalize_sales_job(spark, base_dir):
    return S.valid_sales(_normalized(spark, base_dir)).select("record_id", *SALE_FIELDS)


def sales_to_rows_job(spark, base_dir, load_time: str | None = None):
    return S.sales_to_rows(S.valid_sales(_normalized(spark, base_dir)), load_time, keep=("record_id",))


def load_sales_json_job(spark, base_dir, load_time: str | None = None):
    """Every valid record as a sales-table row (repeated bodies kept under their own ids); others go to its error table."""
    return load_sales(spark, base_dir, f"{work_dir(spark, 'sales')}/sales_rows", load_time)


def load_sales(spark, base_dir, path: str, load_time: str | None = None) -> DataFrame:
    return tables.load(sales_to_rows_job(spark, base_dir, load_time), path, _errors(spark, base_dir))


def _errors(spark, base_dir) -> DataFrame:
    return S.sales_errors(_normalized(spark, base_dir)).select("record_id", "source_file", "reason")


def sales_json_errors_job(spark, base_dir):
    """Records that are no sale, with the reason, as the sales error table holds them."""
    return tables.load(_errors(spark, base_dir), f"{work_dir(spark, 'sales')}/sales_rows_errors")


def daily_store_sales_job(spark, base_dir):
    """Sales count and totals per day and store of the loaded rows."""
    rows = load_sales_json_job(spark, base_dir)
    return rows.groupBy("sales_date", "store_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("price").alias("gross"),
        F.sum("discount").alias("discounts"), F.sum("updated_price").alias("net"))


def duplicate_sale_records_job(spark, base_dir):
    """Groups of two or more records whose normalised sale is identical."""
    sales = S.valid_sales(_normalized(spark, base_dir))
    groups = sales.groupBy(*SALE_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("record_id").alias("first_record"),
        F.countDistinct("source_file").alias("files"))
    return groups.where(F.col("copies") >= 2).select("first_record", "transaction_id", "copies", "files")

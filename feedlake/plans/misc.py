"""The target tables' schemas, and trusted rows keyed by transfer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.plans import inputs
from feedlake.sources.schemas import type_texts


def conform_to_table_job(spark, base_dir):
    """Each table's top-level fields with their nested Spark type text."""
    return type_texts(inputs.table(spark, base_dir, "table_fields")).orderBy("table_name", "position")


def plain_code(column: Column | str) -> Column:
    """A transfer number or location code in one spelling: no outer blanks, upper case."""
    return F.upper(F.regexp_replace(column, r"^\s+|\s+$", ""))


def transfer_events(trusted: DataFrame) -> DataFrame:
    """Trusted rows keyed by transfer number, one for each event."""
    return trusted.where(F.col("Ibt_Number").isNotNull()).select(
        plain_code("Ibt_Number").alias("transfer_number"),
        F.col("Base_Info.Message_ID").alias("message_id"),
        F.col("Base_Info.Event_Date_Time").alias("event_time"),
        F.col("Base_Info.Processing_Date_Time").alias("processing_time"),
        F.col("IBT_Status").alias("status"), F.col("Base_Info.Event_Type").alias("event_type"),
        F.col("Source_Location_Code").alias("source_location"),
        F.col("Destination_Location_Code").alias("destination_location"))

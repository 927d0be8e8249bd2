"""What trusted transfer events say about goods: status periods, losses in transit and stock on hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.plans import batches, misc
from feedlake.plans import transfers as TJ
from feedlake.plans.loads import SPLIT_AT
from feedlake.session import work_dir
from feedlake.sinks import merged, tables

NO_YEAR = 9999  # the year of times that came without one
QUANTITY = "decimal(38,0)"


def status_periods(events: DataFrame) -> DataFrame:
    """The periods in which each transfer kept one status, from rows of ``misc.transfer_events``.

    Events take their place by event time, whenever they arrived. The last period has no end.
    """
    order = Window.partitionBy("transfer_number").orderBy("event_time", "processing_time", "message_id", "status")
    before = F.lag(F.struct("status")).over(order)
    dated = events.where(f"event_time IS NOT NULL AND year(event_time) <> {NO_YEAR}")
    begins = dated.withColumn("begins", (before.isNull() | ~before["status"].eqNullSafe(F.col("status"))).cast("int"))
    placed = begins.withColumn("position", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    periods = placed.groupBy("transfer_number", "position", "status").agg(F.min("event_time").alias("valid_from"), F.count("*").alias("events"))
    following = F.lead("valid_from").over(Window.partitionBy("transfer_number").orderBy("position"))
    return periods.select("transfer_number", "position", "status", "valid_from", following.alias("valid_to"), "events")


def newest_periods(rows: DataFrame) -> DataFrame:
    """Of each transfer, the periods that were made from the most events."""
    most = F.max("known").over(Window.partitionBy("transfer_number"))
    return rows.withColumn("most", most).where("known = most").drop("most").dropDuplicates(["transfer_number", "position"])


def record_events(events: DataFrame, root: str, batch_id: int) -> None:
    """Add a batch of ``misc.transfer_events`` to the history under ``root``, and correct the periods of the transfers in it.

    Periods of other transfers are not computed again. Batches may come in any order, one after another, and the same batch
    again changes nothing.
    """
    spark, path = events.sparkSession, f"{root}/events"
    if not tables.table_exists(spark, path):
        tables.create_table(spark, path, events.schema)
    tables.append_batch(events, path, batch_id)
    stored = tables.read(spark, path, keep_batch=True)
    touched = stored.where(F.col(tables.BATCH_COLUMN) == batch_id).select("transfer_number").distinct()
    periods = status_periods(stored.join(touched, "transfer_number", "left_semi"))
    known = F.sum("events").over(Window.partitionBy("transfer_number"))
    merged.merge_batch(periods.withColumn("known", known), f"{root}/periods", newest_periods, batch_id)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The status periods of every transfer, as far as is known by now."""
    return merged.read_merged(spark, f"{root}/periods", newest_periods).drop("known")


def transfer_status_history_job(spark, base_dir):
    """Every transfer's status periods, recorded from two batches of trusted events, the later one first."""
    root, events = work_dir(spark, "status-history"), misc.transfer_events(TJ._trusted(spark, base_dir))
    early = F.coalesce(F.col("processing_time") < F.lit(SPLIT_AT).cast("timestamp"), F.lit(False))
    for batch, rows in ((1, events.where(~early)), (0, events.where(early))):
        record_events(rows, root, batch)
    return read_history(spark, root)


def latest_moves(trusted: DataFrame) -> DataFrame:
    """``(transfer_number, sent, received)``: the latest dispatch and receipt of each transfer, null where it has none.

    A later event of the same type replaces an earlier one. Events without a usable time count as the earliest.
    """
    events = trusted.where("Ibt_Number IS NOT NULL").select(
        misc.plain_code("Ibt_Number").alias("transfer_number"), F.col("Base_Info.Event_Type").alias("event_type"),
        F.expr(f"if(year(Base_Info.Event_Date_Time) = {NO_YEAR}, null, Base_Info.Event_Date_Time)").alias("event_time"),
        F.col("Base_Info.Processing_Date_Time").alias("processing_time"), F.col("Base_Info.Message_ID").alias("message_id"),
        F.col("Source_Location_Code").alias("source"), F.col("Destination_Location_Code").alias("destination"), F.col("Order_Line").alias("lines"))
    latest = "max_by(struct(event_time, source, destination, lines), struct(event_time, processing_time, message_id)) FILTER (WHERE event_type = '{}')"
    return events.where("event_type IN ('DISPATCHED', 'RECEIVED')").groupBy("transfer_number").agg(
        F.expr(latest.format("DISPATCHED")).alias("sent"), F.expr(latest.format("RECEIVED")).alias("received"))


def _lines(moves: DataFrame) -> DataFrame:
    """One row for each product line of a move, with its quantity as ``dispatched`` or ``received``."""
    sides = F.array(F.struct(F.lit(True).alias("out"), F.col("sent").alias("move")), F.struct(F.lit(False).alias("out"), F.col("received").alias("move")))
    lines = moves.select("transfer_number", F.explode(sides).alias("side")).select(
        "transfer_number", "side.out", F.col("side.move.event_time").alias("event_time"),
        misc.plain_code(F.expr("if(side.out, side.move.source, side.move.destination)")).alias("location"), F.explode("side.move.lines").alias("line"))
    quantity = F.col("line.Quantity").cast(QUANTITY)
    return lines.where("line.Product_Code IS NOT NULL").select(
        "transfer_number", "event_time", "location", F.col("line.Product_Code").alias("product_code"),
        F.when(F.col("out"), quantity).alias("dispatched"), F.when(~F.col("out"), quantity).alias("received"))


def _total(column: str):
    return F.coalesce(F.sum(column), F.lit(0)).cast(QUANTITY).alias(column)


def receipt_discrepancies(trusted: DataFrame) -> DataFrame:
    """Products of which a transfer received more or less than it dispatched."""
    both = latest_moves(trusted).where("sent IS NOT NULL AND received IS NOT NULL")
    totals = _lines(both).groupBy("transfer_number", "product_code").agg(_total("dispatched"), _total("received"))
    return totals.withColumn("difference", (F.col("received") - F.col("dispatched")).cast(QUANTITY)).where("difference <> 0")


def transfer_receipt_discrepancies_job(spark, base_dir):
    """Stock lost or gained in transit."""
    return receipt_discrepancies(TJ._trusted(spark, base_dir))


def stock_position(counts: DataFrame, trusted: DataFrame) -> DataFrame:
    """Stock of every counted location and product: its last count, and what has moved in and out since."""
    usable = counts.where(f"countedQty IS NOT NULL AND countedAt IS NOT NULL AND year(countedAt) <> {NO_YEAR}").select(
        misc.plain_code("locationCode").alias("location"), F.col("productCode").alias("product_code"), "countedAt", "countedQty", "message_id", "position")
    last = usable.where("location IS NOT NULL AND product_code IS NOT NULL").groupBy("location", "product_code").agg(
        F.expr("max_by(struct(countedAt, countedQty), struct(countedAt, message_id, position))").alias("last")).select(
        "location", "product_code", F.col("last.countedAt").alias("counted_at"), F.col("last.countedQty").alias("counted"))
    moved = _lines(latest_moves(trusted)).join(last, ["location", "product_code"]).where("event_time > counted_at").groupBy("location", "product_code").agg(
        F.sum("received").alias("moved_in"), F.sum("dispatched").alias("moved_out"))
    found = last.join(moved, ["location", "product_code"], "left").withColumns(
        {c: F.coalesce(c, F.lit(0)).cast(QUANTITY) for c in ("moved_in", "moved_out")})
    return found.withColumn("stock", (F.col("counted") + F.col("moved_in") - F.col("moved_out")).cast(QUANTITY))


def current_stock_position_job(spark, base_dir):
    """Estimated stock on hand per location and product."""
    return stock_position(batches.load_stock_counts_job(spark, base_dir), TJ._trusted(spark, base_dir))

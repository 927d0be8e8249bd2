"""What each transfer has come to: its latest event, and an alert if it is overdue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.plans import misc
from feedlake.plans import transfer_feed as TF
from feedlake.plans import transfers as TJ
from feedlake.plans.loads import SPLIT_AT
from feedlake.plans.movements import NO_YEAR
from feedlake.session import configure, work_dir
from feedlake.sinks import merged, tables
from feedlake.sources.messages import read_message_stream, to_envelope

DEADLINE = "INTERVAL 48 HOURS"


def state_changes(trusted: DataFrame) -> DataFrame:
    """``(transfer_number, latest, events)`` of each trusted event; the greatest ``latest`` is a transfer's current state."""
    latest = F.struct("event_time", "processing_time", "message_id", "status", "event_type", "source_location", "destination_location")
    return misc.transfer_events(trusted).select("transfer_number", latest.alias("latest"), F.lit(1).cast("bigint").alias("events"))


def combine_states(rows: DataFrame) -> DataFrame:
    return rows.groupBy("transfer_number").agg(F.max("latest").alias("latest"), F.sum("events").alias("events"))


def read_states(spark: SparkSession, path: str) -> DataFrame:
    """One row for each transfer: what its latest event says, and how many events it has had."""
    return merged.read_merged(spark, path, combine_states).select(
        "transfer_number", *(f"latest.{c}" for c in ("status", "event_type", "source_location", "destination_location")),
        F.col("latest.event_time").alias("last_event_time"), "events")


def upsert_transfer_state_job(spark, base_dir):
    """Current state of each transfer, merged from two batches of trusted events, the later one first."""
    path, trusted = f"{work_dir(spark, 'transfer-state')}/states", TJ._trusted(spark, base_dir)
    early = F.coalesce(F.col("Base_Info.Processing_Date_Time") < F.lit(SPLIT_AT).cast("timestamp"), F.lit(False))
    for batch, rows in ((1, trusted.where(~early)), (0, trusted.where(early))):
        merged.merge_batch(state_changes(rows), path, combine_states, batch)
    merged.fold(spark, path, combine_states, 1)
    return read_states(spark, path)


def deadline_changes(trusted: DataFrame) -> DataFrame:
    """``(transfer_number, dispatched_at, closed_at)`` of each event that opens or closes a transfer, by its event time."""
    events = misc.transfer_events(trusted).where(f"event_time IS NOT NULL AND year(event_time) <> {NO_YEAR}")
    return events.where("event_type IN ('DISPATCHED', 'RECEIVED', 'CANCELLED')").select(
        "transfer_number", F.expr("if(event_type = 'DISPATCHED', event_time, null)").alias("dispatched_at"),
        F.expr("if(event_type <> 'DISPATCHED', event_time, null)").alias("closed_at"))


def combine_deadlines(rows: DataFrame) -> DataFrame:
    return rows.groupBy("transfer_number").agg(F.min("dispatched_at").alias("dispatched_at"), F.min("closed_at").alias("closed_at"))


def latest_publish_time(rows: DataFrame) -> DataFrame:
    return rows.agg(F.max("publish_time").alias("publish_time"))


def watch_batch(messages: DataFrame, trusted: DataFrame, root: str, batch_id: int) -> None:
    """Merge a batch of messages, and the trusted rows made of them, into the alerts under ``root``."""
    merged.merge_batch(deadline_changes(trusted), f"{root}/deadlines", combine_deadlines, batch_id)
    merged.merge_batch(messages.select("publish_time"), f"{root}/clock", latest_publish_time, batch_id)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Transfers that were neither received nor cancelled within 48 hours of their dispatch, as far as is known by now.

    The time of the newest message stands for the present. An alert goes once a late message tells of a timely receipt.
    """
    now = merged.read_merged(spark, f"{root}/clock", latest_publish_time).first()[0]
    found = merged.read_merged(spark, f"{root}/deadlines", combine_deadlines).withColumn("due_at", F.expr(f"dispatched_at + {DEADLINE}"))
    return found.where((F.col("due_at") < F.lit(now).cast("timestamp")) & F.expr("closed_at IS NULL OR closed_at > due_at")).select(
        "transfer_number", "dispatched_at", "due_at", "closed_at")


def watch_transfers(spark: SparkSession, base_dir: str, root: str, feed: TF.TransferFeed, max_files_per_trigger: int | None = None,
                    table: str = "transfer_messages") -> None:
    """Bring the alerts under ``root`` up to date with the message stream, and stop at its end.

    Called again, also after a failure, it goes on where it ended. Copies of a message make no difference.
    """
    configure(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        watch_batch(batch, TF.trusted_rows(TF.feed_outcomes(batch, feed)), root, batch_id)

    (to_envelope(read_message_stream(spark, base_dir, table, max_files_per_trigger)).writeStream.foreachBatch(process)
     .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination())


def overdue_transfer_alerts_job(spark, base_dir):
    """Watch the message stream for overdue transfers."""
    root = work_dir(spark, "overdue-transfers")
    watch_transfers(spark, base_dir, root, TJ._feed(spark, base_dir))
    return read_alerts(spark, root)

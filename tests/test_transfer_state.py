"""Merged tables, the state of transfers and alerts, on small made-up events."""
from datetime import datetime
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from feedlake.plans import transfer_state as S
from feedlake.session import work_dir
from feedlake.sinks import merged, ranges, tables

EVENT = ("Ibt_Number string, IBT_Status string, Source_Location_Code string, Destination_Location_Code string, type string, at string, "
         "sent string, id string")


def trusted(spark, rows):
    info = F.struct(F.col("type").alias("Event_Type"), F.col("at").cast("timestamp").alias("Event_Date_Time"),
                    F.col("sent").cast("timestamp").alias("Processing_Date_Time"), F.col("id").alias("Message_ID"))
    frame = spark.createDataFrame([(number, status, "a", None, kind, at, at or "2024-01-01", message) for number, status, kind, at, message in rows], EVENT)
    return frame.withColumn("Base_Info", info).drop("type", "at", "sent", "id")


BATCHES = [
    [("t1", "NEW", "CREATED", "2024-03-01", "1"), (None, "NEW", "CREATED", "2024-03-01", "2"), ("T2", "ODD", "CREATED", None, "3")],
    [(" T1", "DONE", "RECEIVED", "2024-03-03", "4"), ("T1", "DONE?", "RECEIVED", "2024-03-03", "5"), ("T2", "ODD", "CREATED", None, None), ("T2", "ODD", "CREATED", None, None)],
    [("T1 ", "SENT", "DISPATCHED", "2024-03-02", "6")],
]
STATES = [("T1", "DONE?", "RECEIVED", "a", None, datetime(2024, 3, 3), 4), ("T2", "ODD", "CREATED", "a", None, None, 3)]


def states(spark, path):
    return sorted(tuple(r) for r in S.read_states(spark, path).collect())


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 1, 0, 0), (1, 2, 2, 0)])
def test_batches_in_any_order_or_twice_give_one_state(spark, order):
    path = work_dir(spark, "test-state")
    for batch in order:
        merged.merge_batch(S.state_changes(trusted(spark, BATCHES[batch])), path, S.combine_states, batch)
    assert states(spark, path) == STATES


def test_folding_keeps_the_state(spark, monkeypatch):
    path = work_dir(spark, "test-state")

    def merge(batch):
        merged.merge_batch(S.state_changes(trusted(spark, BATCHES[batch])), path, S.combine_states, batch)

    merge(0), merge(1)
    before = states(spark, path)
    with monkeypatch.context() as patch:  # broken off before it takes effect
        patch.setattr(ranges, "commit", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merged.fold(spark, path, S.combine_states, 1)
    assert states(spark, path) == before
    merged.fold(spark, path, S.combine_states, 1)
    assert states(spark, path) == before and tables.read(spark, path).count() == 2
    merge(1)  # the feed repeats a batch that has been folded
    assert states(spark, path) == before
    merge(2)
    assert states(spark, path) == STATES
    merged.fold(spark, path, S.combine_states, 2)
    assert states(spark, path) == STATES and tables.read(spark, path).count() == 2


SENT = [("A", "", "DISPATCHED", "2024-03-01", "1"), ("B", "", "DISPATCHED", "2024-03-01", "2"), ("C", "", "DISPATCHED", "2024-03-01", "3"),
        ("D", "", "DISPATCHED", "2024-03-04", "4"), ("E", "", "RECEIVED", "2024-03-01", "5"), ("F", "", "DISPATCHED", "9999-03-01", "6")]
CLOSED = [("a ", "", "RECEIVED", "2024-03-03", "7"), ("B", "", "CANCELLED", "2024-03-03 00:00:01", "8"), ("B", "", "DISPATCHED", "2024-03-02", "9")]


def watch(spark, root, batch, rows, newest):
    messages = spark.createDataFrame([(datetime(2024, 3, 1),), (newest,)], "publish_time timestamp")
    S.watch_batch(messages, trusted(spark, rows), root, batch)


def test_alerts_are_raised_and_withdrawn(spark):
    """A is received just in time, B cancelled a second late, C stays open, D is not due yet."""
    root, newest = work_dir(spark, "test-alerts"), datetime(2024, 3, 6)
    watch(spark, root, 0, SENT, datetime(2024, 3, 3))
    assert S.read_alerts(spark, root).collect() == []  # due, but not past it
    watch(spark, root, 1, [], newest)
    assert sorted(r.transfer_number for r in S.read_alerts(spark, root).collect()) == ["A", "B", "C"]
    watch(spark, root, 2, CLOSED, datetime(2024, 3, 5))
    first, due = datetime(2024, 3, 1), datetime(2024, 3, 3)
    wanted = [("B", first, due, datetime(2024, 3, 3, 0, 0, 1)), ("C", first, due, None)]
    assert sorted(tuple(r) for r in S.read_alerts(spark, root).collect()) == wanted


@pytest.mark.parametrize("order", list(permutations(range(3)))[1::2])
def test_alerts_do_not_depend_on_the_order_of_batches(spark, order):
    root, batches = work_dir(spark, "test-alerts"), [SENT[:2], SENT[2:], CLOSED]
    for batch in (*order, order[0]):
        watch(spark, root, batch, batches[batch], datetime(2024, 3, 4 + batch))
    assert sorted(r.transfer_number for r in S.read_alerts(spark, root).collect()) == ["B", "C"]


def test_no_messages_no_alerts(spark):
    root = work_dir(spark, "test-alerts")
    S.watch_batch(spark.createDataFrame([], "publish_time timestamp"), trusted(spark, []), root, 0)
    assert S.read_alerts(spark, root).collect() == []

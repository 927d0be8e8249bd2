"""Status periods, losses in transit and stock on hand, on small made-up events."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedlake.plans import misc, movements
from feedlake.session import work_dir

TRUSTED = ("Ibt_Number string, IBT_Status string, Source_Location_Code string, Destination_Location_Code string, "
           "Order_Line array<struct<Product_Code:string,Quantity:long>>, type string, at string, id string")


@pytest.fixture(scope="module")
def trusted(spark):
    rows = [
        ("t1", "SENT", "a", "b", [("p", 5), ("p", 1), ("q", 2), (None, 9)], "DISPATCHED", "2024-03-02", "1"),
        (" T1 ", "DONE", "a", " b", [("p", 4), ("q", 2), ("r", 1)], "RECEIVED", "2024-03-04", "3"),
        ("T1", "DONE", "a", "b", [("p", 100)], "RECEIVED", "2024-03-03", "2"),       # replaced by the later receipt
        ("T1", "NEW", "a", "b", None, "CREATED", "2024-03-01", "0"),                 # arrives last, comes first
        ("T2", None, "a", "b", [("p", 3)], "DISPATCHED", "2024-03-05", "4"),         # not received yet
        ("T2", None, "a", "b", [("p", None)], "DISPATCHED", "9999-03-05", "5"),      # no year: the earliest
        (None, "NEW", "a", "b", [("p", 7)], "DISPATCHED", "2024-03-05", "6"),
    ]
    time = F.col("at").cast("timestamp")
    info = F.struct(F.col("type").alias("Event_Type"), time.alias("Event_Date_Time"), time.alias("Processing_Date_Time"), F.col("id").alias("Message_ID"))
    return spark.createDataFrame(rows, TRUSTED).withColumn("Base_Info", info).drop("type", "at", "id")


def test_status_periods(trusted):
    found = movements.status_periods(misc.transfer_events(trusted)).orderBy("transfer_number", "position").collect()
    day = lambda t: t and t.strftime("%d")
    assert [(r.transfer_number, r.position, r.status, r.valid_to and (r.valid_to - r.valid_from).days, r.events) for r in found] == [
        ("T1", 1, "NEW", 1, 1), ("T1", 2, "SENT", 1, 1), ("T1", 3, "DONE", None, 2), ("T2", 1, None, None, 1)]
    assert all(day(a.valid_to) == day(b.valid_from) for a, b in zip(found[:2], found[1:3]))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1, 0), (1, 2, 0, 2)])
def test_late_events_correct_stored_periods(spark, trusted, order):
    events, root = misc.transfer_events(trusted), work_dir(spark, "test-history")
    for batch in order:
        movements.record_events(events.where(F.col("message_id").cast("int") % 3 == batch), root, batch)
    assert sorted(map(str, movements.read_history(spark, root).collect())) == sorted(map(str, movements.status_periods(events).collect()))


def test_discrepancies(trusted):
    found = {(r.transfer_number, r.product_code): (int(r.dispatched), int(r.received), int(r.difference)) for r in movements.receipt_discrepancies(trusted).collect()}
    assert found == {("T1", "p"): (6, 4, -2), ("T1", "r"): (0, 1, 1)}


def test_stock_position(spark, trusted):
    counts = [("A", "p", 10, "2024-03-01", "m", 0), ("a ", "p", 50, "2024-02-01", "m", 1), ("A", "q", 5, "2024-03-03", "m", 2),
              ("b", "p", 1, "2024-03-01", "m", 3), ("b", "p", None, "2024-03-09", "m", 4), ("b", "p", 8, "9999-03-01", "m", 5), (None, "p", 1, "2024-03-01", "m", 6)]
    counts = spark.createDataFrame(counts, "locationCode string, productCode string, countedQty long, t string, message_id string, position int").withColumn(
        "countedAt", F.col("t").cast("timestamp"))
    found = {(r.location, r.product_code): (r.counted, r.moved_in, r.moved_out, r.stock) for r in movements.stock_position(counts, trusted).collect()}
    assert found == {("A", "p"): (10, Decimal(0), Decimal(9), Decimal(1)), ("A", "q"): (5, Decimal(0), Decimal(0), Decimal(5)),
                     ("B", "p"): (1, Decimal(4), Decimal(0), Decimal(5))}

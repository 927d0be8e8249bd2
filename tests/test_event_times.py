"""Reports on event times read only the message columns they need, and read mixed spellings right."""
import json
from datetime import date, datetime

import pytest

from feedlake.plans import transfers
from feedlake.sources.messages import MESSAGE_TABLE

BODIES = [{"createdAt": "2026-03-01T10:20:30.5Z", "updatedAt": "02/03/2026 01:02:03"}, {"createdDateTime": "29-Mar", "updatedAt": None},
          {"createdAt": "soon", "updatedDateTime": "2026-03-04 00:30:00.000 JST"}, {"createdAt": 20260301}, {}]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up messages, one of them delivered twice."""
    path = str(tmp_path_factory.mktemp("times"))
    rows = [(json.dumps({"payload": body}).encode(), {"origin": "test"}, str(i), datetime(2026, 3, 5), "k") for i, body in enumerate([*BODIES, BODIES[0]])]
    rows[-1] = (*rows[-1][:2], "0", *rows[-1][3:])
    spark.createDataFrame(rows, MESSAGE_TABLE).write.parquet(f"{path}/transfer_messages.parquet")
    return path


def test_times_and_dates(spark, folder):
    stamps = {r.message_id: (r.raw, r.value and r.value.isoformat(), r.ok) for r in transfers.coerce_timestamp_job(spark, folder).selectExpr(
        "message_id", "raw", "to_timestamp_ntz(date_format(value, 'yyyy-MM-dd HH:mm:ss.SSS')) AS value", "ok").collect()}
    assert stamps == {"0": ("2026-03-01T10:20:30.5Z", "2026-03-01T10:20:30.005000", True), "1": ("29-Mar", "9999-03-29T00:00:00", True),
                      "2": ("soon", None, False), "3": ("20260301", None, False)}
    dates = {r.message_id: (r.value, r.ok) for r in transfers.coerce_date_job(spark, folder).collect()}
    assert dates == {"0": (date(2026, 3, 2), True), "1": (None, False), "2": (date(2026, 3, 3), True)}
    assert {r.message_id: r.bad_fields for r in transfers.parse_mixed_event_times_job(spark, folder).collect()} == {"0": 0, "1": 1, "2": 1, "3": 1, "4": 0}


@pytest.mark.parametrize("job", [transfers.coerce_timestamp_job, transfers.coerce_date_job, transfers.parse_mixed_event_times_job])
def test_attributes_are_not_read(spark, folder, job):
    plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "attributes" not in plan

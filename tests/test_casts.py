import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedlake.functions import coerce, timestamps

UTC = dt.timezone.utc


def _eval(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    out = fn(F.col("t"))
    return [tuple(r) for r in df.select(out.value.alias("v"), out.ok.alias("ok")).collect()]


def test_numeric_cuts_toward_zero(spark):
    got = _eval(spark, ["1.9999999999", "-1.9999999999", "1e3", "9e-10", "abc", "", " 1", "1,5",
                        "12.50", ".5", "5.", "1E+2", "-0.0000000001", "1e400", "0e999",
                        "123456789012345678901234567890", "12345678901234567890123456789"], coerce.to_numeric)
    assert got[0] == (Decimal("1.999999999"), True)
    assert got[1] == (Decimal("-1.999999999"), True)
    assert got[2] == (Decimal("1000"), True)
    assert got[3] == (Decimal("0"), True)
    assert [ok for _, ok in got[4:8]] == [False] * 4
    assert got[8] == (Decimal("12.5"), True)
    assert got[9] == (Decimal("0.5"), True)
    assert got[10] == (Decimal("5"), True)
    assert got[11] == (Decimal("100"), True)
    assert got[12] == (Decimal("0"), True)
    assert got[13] == (None, False)
    assert got[14] == (Decimal("0"), True)
    assert got[15] == (None, False)
    assert got[16] == (Decimal("12345678901234567890123456789"), True)


def test_integer(spark):
    got = _eval(spark, ["42", "+42", "042", "1.0", "1e3", " 1", "9223372036854775808", "-9223372036854775808", None],
                coerce.to_integer)
    assert got == [(42, True), (42, True), (42, True), (None, False), (None, False), (None, False),
                   (None, False), (-9223372036854775808, True), (None, False)]


def test_float(spark):
    got = _eval(spark, ["19.99", "16777217", " 1.5 ", "1.5f", "abc", "", "inf", "nan", "NaN", "-Infinity", "1e39", "2D"],
                coerce.to_float)
    assert got[0] == (19.99, True)
    assert got[1] == (16777216.0, True)
    assert got[2] == (1.5, True) and got[3] == (1.5, True)
    assert [ok for _, ok in got[4:8]] == [False] * 4
    assert math.isnan(got[8][0]) and got[8][1]
    assert got[9] == (float("-inf"), True)
    assert got[10] == (float("inf"), True)
    assert got[11] == (2.0, True)


def test_boolean(spark):
    got = _eval(spark, ["1", "true", "TRUE", "0", "yes", "t", "2", "", "True "], coerce.to_boolean)
    assert [v for v, _ in got] == [True, True, True, False, False, False, False, False, False]
    assert all(ok for _, ok in got)


TIMESTAMP_CASES = [
    ("2024-03-05T10:15:30.123Z", dt.datetime(2024, 3, 5, 10, 15, 30, 123000)),
    ("2024-03-05 10:15:30.123 PST", dt.datetime(2024, 3, 5, 18, 15, 30, 123000)),
    ("05/03/2024T10:15:30.123Z", dt.datetime(2024, 3, 5, 10, 15, 30, 123000)),
    ("05/03/2024 10:15:30", dt.datetime(2024, 3, 5, 10, 15, 30)),
    ("2024-03-05T10:15:30+0200", dt.datetime(2024, 3, 5, 8, 15, 30)),
    ("2024-03-05T01:15:30+02:00", dt.datetime(2024, 3, 4, 23, 15, 30)),
    ("2024-03-05T10:15:30.123+02:00", dt.datetime(2024, 3, 5, 10, 15, 30, 123000)),
    ("2024-03-05 10:15:30+02:00", dt.datetime(2024, 3, 5, 10, 15, 30)),
    ("2024-03-05T10:15:30.5Z", dt.datetime(2024, 3, 5, 10, 15, 30, 5000)),
    ("2024-03-05T10:15:30.123456Z", dt.datetime(2024, 3, 5, 10, 15, 30)),
    ("2024-03-05T10:15", dt.datetime(2024, 3, 5, 10, 15)),
    ("2024-03-05T10:15:60", dt.datetime(2024, 3, 5, 10, 15)),
    ("2024-03-05 10:15", dt.datetime(2024, 3, 5)),
    ("2024-03-05T25:00:00", dt.datetime(2024, 3, 5)),
    ("2024-3-5", dt.datetime(2024, 3, 5)),
    ("05-Mar", "9999-03-05 00:00:00"),
    ("05-Mar-2024", "9999-03-05 00:00:00"),
    ("1970-06-01", "9999-06-01 00:00:00"),
    ("2024-02-30", None),
    ("29-Feb", None),
    ("05-03-2024", None),
    ("1709633730", None),
    ("", None),
    ("  ", None),
    ("N/A", None),
    ("2026-03-29T23:59:05-0500", dt.datetime(2026, 3, 30, 4, 59, 5)),
    ("2026-03-30 17:06:47.111 IST", dt.datetime(2026, 3, 30, 11, 36, 47, 111000)),
]


def test_timestamp_fixture_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMESTAMP_CASES], "t string")
    rows = df.select(F.date_format(timestamps.coerce_timestamp(F.col("t")), "yyyy-MM-dd HH:mm:ss.SSS").alias("v")).collect()
    for (text, expected), row in zip(TIMESTAMP_CASES, rows):
        if expected is None:
            want = None
        elif isinstance(expected, str):
            want = expected + ".000"
        else:
            want = expected.strftime("%Y-%m-%d %H:%M:%S.") + f"{expected.microsecond // 1000:03d}"
        assert row.v == want, text


def test_pattern_numbers_and_sentinel_options(spark):
    df = spark.createDataFrame([("2024-03-05T10:15:30.123Z",), ("05-Mar",), ("1970-06-01",), ("x",)], "t string")
    parsed = timestamps.parse_mixed(F.col("t"))
    rows = df.select(
        parsed.pattern.alias("p"),
        F.date_format(timestamps.apply_sentinel(parsed, "yearless_only"), "yyyy-MM-dd").alias("y"),
        F.date_format(timestamps.apply_sentinel(parsed, None), "yyyy-MM-dd").alias("n"),
    ).collect()
    assert [r.p for r in rows] == [2, 21, 19, 0]
    assert [r.y for r in rows] == ["2024-03-05", "9999-03-05", "1970-06-01", None]
    assert [r.n for r in rows] == ["2024-03-05", "1970-03-05", "1970-06-01", None]


def test_date_after_utc_conversion(spark):
    df = spark.createDataFrame([("2026-03-05T01:15:30+02:00",), ("1970-01-02",)], "t string")
    rows = df.select(timestamps.coerce_date(F.col("t")).alias("d")).collect()
    assert rows[0].d == dt.date(2026, 3, 4)
    assert rows[1].d == dt.date(9999, 1, 2)


def test_usual_times_need_no_full_parse(spark):
    """Usual spellings are read field by field, to the same instant as by the full parser; all others are left to it."""
    usual = ["2026-03-01T07:04:15.452Z", "2026-03-01T07:04:15.5", "2026-03-01T07:04:15Z", "2026-03-01T07:04:15+05:30", "2026-03-01T07:04:15-0330",
             "2026-03-01T07:04", "2026-03-01 07:04:15.452 IST", "2026-03-01 07:04:15", "1970-05-06", "29/02/2024", "01/03/2026T07:04:15.452Z", "01/03/2026 07:04:15"]
    other = ["2026-02-30", "2026-03-01T24:00:00", "2026-03-01 07:04", "2026-03-01T07:04:15.1000", "2026-03-01 07:04:15.452 XYZ", "2026-3-1", "05-MAR", "N/A", ""]
    df = spark.createDataFrame([(t,) for t in usual + other], "t string")
    full = timestamps.parse_mixed(F.col("t"))
    df = df.select("t", timestamps._plain_instant(F.col("t")).alias("plain"), full.instant.alias("full"), timestamps.apply_sentinel(full).alias("final"))
    rows = timestamps.with_parsed(df, {"staged": F.col("t")}).collect()
    assert {r.t for r in rows if r.plain is not None} == set(usual)
    assert all(r.plain == r.full for r in rows if r.plain is not None)
    assert all(r.staged == r.final for r in rows)

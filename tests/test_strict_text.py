from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedlake.functions import coerce
from feedlake.functions import json as J

# Deliberately corrupted JSON, made up for the test.
BROKEN = ['{"a":1}{"b":2}', '{"a":1} junk}', '{1:2}', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1', '', ' ', '[1]', '{"a":01}']


def test_only_one_whole_object_parses(spark):
    good = ['{"a":1}', ' {"a": 1.50}\n', '{"a":{"1":[1,2]}}', '{}']
    rows = spark.createDataFrame([(t,) for t in BROKEN + good], "t string").select("t", J.parse_object(F.col("t")).isNotNull().alias("ok")).collect()
    assert {r.t for r in rows if r.ok} == set(good)


@pytest.mark.parametrize(("text", "value"), [("0" * 70 + "12.5", "12.5"), ("1e-99999999999", "0"), ("0e99999999999", "0"), ("1e99999999999", None),
                                             ("1.5\n", None), ("0." + "0" * 70 + "1e71", "1"), ("-12e-1", "-1.2"), (".", None)])
def test_numbers_of_any_length(spark, text, value):
    found = spark.createDataFrame([(text,)], "t string").select(coerce.to_numeric(F.col("t")).value.alias("v")).first().v
    assert found == (None if value is None else Decimal(value))


def test_text_ends_where_it_ends(spark):
    row = spark.createDataFrame([("42\n", " a  ")], "i string, t string").select(
        coerce.to_integer(F.col("i")).value.alias("i"), coerce.trim_controls(F.col("t")).alias("t")).first()
    assert row.i is None and row.t == "a  "

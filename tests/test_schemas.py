import pytest
from pyspark.sql.types import StructType

from feedlake.sources.schemas import read_table_fields, to_struct_type, type_texts

COLUMNS = "table_name string, position int, field_path string, field_type string, field_mode string"


def test_type_texts(spark, small_dir):
    """The texts, read by Spark, are the types that tables are created with."""
    stored = spark.read.parquet(f"{small_dir}/table_fields.parquet")
    odd = spark.createDataFrame([("t", 2, "b", "record", "repeated"), ("t", 7, "b.y", "FLOAT", "NULLABLE"), ("t", 5, "b.z", "RECORD", "NULLABLE"),
                                 ("t", 6, "b.z.k", "GEOGRAPHY", "REPEATED"), ("t", 1, "a", "NUMERIC", "REQUIRED"), ("t", 1, "a", "NUMERIC", "REQUIRED")], COLUMNS)
    fields = stored.select(odd.columns).union(odd)
    found = type_texts(fields).orderBy("table_name", "position").collect()
    assert [tuple(r)[1:] for r in found if r.table_name == "t"] == [
        (1, "a", "DECIMAL(38,9)", True), (2, "b", "ARRAY<STRUCT<z:STRUCT<k:ARRAY<STRING>>,y:DOUBLE>>", False)]
    for table in {r.table_name for r in found}:
        columns = ", ".join(f"`{r.field_name}` {r.spark_type}" for r in found if r.table_name == table)
        assert StructType.fromDDL(columns) == to_struct_type(read_table_fields(fields, table))


def test_fields_without_their_record_are_an_error(spark):
    with pytest.raises(Exception, match="no record a.b"):
        type_texts(spark.createDataFrame([("t", 1, "x", "STRING", ""), ("t", 2, "a.b.c", "STRING", "")], COLUMNS)).collect()
    assert type_texts(spark.createDataFrame([], COLUMNS)).count() == 0

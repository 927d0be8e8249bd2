"""Results of successive steps as tables in the shared folder, each of which replaces the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.session import work_dir


class StoredSteps:
    """Stores one step after another; a lost executor costs no more than the step it was working on."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.base, self.count = spark, work_dir(spark, name), 0

    def store(self, rows: DataFrame) -> DataFrame:
        """The same rows, read from a new table. The table of the step before is then removed."""
        path = f"{self.base}/{self.count}"
        rows.write.option("compression", "zstd").parquet(path)
        if self.count:
            old = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.base}/{self.count - 1}")
            old.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
        self.count += 1
        return self.spark.read.schema(rows.schema).parquet(path)

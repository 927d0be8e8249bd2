"""Session settings the jobs rely on, and the shared work folder they write under."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings every feedlake job needs:
# - all times are UTC (formatting of publish times, calendar days, hours);
# - a key repeated inside one JSON object keeps its last value, as producers expect;
# - generated methods stay short enough for the JVM to compile them (it only interprets those above 8000 bytes).
REQUIRED_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the library depends on and return the session."""
    for key, value in REQUIRED_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint folder).
    Jobs never fall back to a machine-local temporary folder: on a cluster only a shared
    folder survives the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach"
        )
    return str(base).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/feedlake/{name}-{uuid.uuid4().hex[:12]}"

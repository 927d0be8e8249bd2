"""Message envelopes: the fixed shape every feed reads, batch or streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, MapType, StringType, StructField, StructType, TimestampType

# The envelope every decoder consumes.
ENVELOPE = StructType([
    StructField("payload", BinaryType()),
    StructField("attributes", MapType(StringType(), StringType())),
    StructField("message_id", StringType()),
    StructField("publish_time", TimestampType()),
])

# A stored message table: the envelope plus the broker's ordering key.
MESSAGE_TABLE = StructType(list(ENVELOPE.fields) + [StructField("ordering_key", StringType())])


def table_path(base_dir: str, name: str) -> str:
    """Location of a stored table ``name`` under ``base_dir`` (one Parquet dataset each)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a stored table by name."""
    return spark.read.parquet(table_path(base_dir, name))


def to_envelope(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project any message DataFrame onto the envelope schema (plus ``keep`` columns)."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE.fields]
    return df.select(*cols, *keep)


def read_messages(
    spark: SparkSession,
    path: str,
    stream: bool = False,
    keep: tuple[str, ...] = (),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a message table or stream into the envelope, with a fixed schema (no inference).

    Redelivered rows are kept; later steps treat one ``message_id`` as one message.
    """
    schema = MESSAGE_TABLE
    if stream:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.parquet(path)
    else:
        df = spark.read.schema(schema).parquet(path)
    return to_envelope(df, keep)


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message: redeliveries share id, bytes and publish time, so keep one."""
    return df.dropDuplicates(["message_id"])


def read_message_stream(spark: SparkSession, base_dir: str, name: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored message table ``name`` under ``base_dir`` as a stream (fixed schema).

    The table may be one file or a folder of files; files that are added later are read by later
    micro-batches.
    """
    reader = spark.readStream.schema(MESSAGE_TABLE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{table_path(base_dir, name)}*")

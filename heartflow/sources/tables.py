"""Tables stored as Parquet under one folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HEARTBEAT_LOG = "heartbeat_log"
DEVICE_MESSAGES = "device_messages"
ALERT_REQUESTS = "alert_requests"
RECEIVED_PUSHES = "received_pushes"
LABELED_READINGS = "labeled_readings"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table.  Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a table's files: each new file is picked up once,
    and progress is kept in the query's checkpoint."""
    # Files count as new whatever their age: the source would otherwise skip
    # those a week older than the newest it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(hpath):
        # A table stored as one file: watch its folder for that name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)

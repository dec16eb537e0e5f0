"""Integrity views of the landed heartbeat log: copies, producer retries,
offset coverage, late records and key distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heartflow.functions.json import only_object, parse_objects, utf8_text
from heartflow.operators.parse import on_topic
from heartflow.operators.records import distinct_records
from heartflow.operators.sequence import max_before
from heartflow.plans.detection import heartbeat_log
from heartflow.schema import CONSTANT_KEY, READING_SCHEMA

LOG_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

# Offsets per block when stitching per-partition running values.
OFFSET_BLOCK = 100_000

# Reference SQL (DuckDB dialect, tables as views under their names) for the
# views below that plain SQL states directly; tests compare the jobs with it.
PARTITION_OFFSETS_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM heartbeat_log)
GROUP BY topic, "partition"
"""

PRODUCER_RETRY_DUPLICATES_SQL = """
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS copies
FROM (SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM heartbeat_log WHERE topic = 'heartbeat')
GROUP BY "partition", key, value, "timestamp"
HAVING count(*) >= 2
"""

RECORDS_PER_KEY_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", key FROM heartbeat_log WHERE topic = 'heartbeat')
SELECT key, count(*) AS records, count(*) / (SELECT count(*) FROM r) AS share
FROM r GROUP BY key
"""

DEDUP_LOG_RECORDS_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM heartbeat_log
"""


def _heartbeat_records(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Distinct heartbeat-topic records, projected to ``columns`` first."""
    return distinct_records(on_topic(heartbeat_log(spark, folder)).select(*columns))


def dedup_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """The log with rows landed twice removed: one row per (topic,
    partition, offset), all seven columns unchanged.  Producer retries (same
    content at a new offset) stay."""
    return distinct_records(heartbeat_log(spark, folder).select(*LOG_COLUMNS))


def producer_retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Readings written more than once by the producer: records of one
    partition with equal key, value and timestamp at different offsets."""
    r = _heartbeat_records(spark, folder, "partition", "offset", "key", "value", "timestamp")
    groups = r.groupBy("partition", "key", "value", "timestamp").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("copies"),
    )
    return groups.where(F.col("copies") >= 2).select("partition", "first_offset", "last_offset", "copies")


def partition_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per (topic, partition): distinct offsets, offset range, offsets
    missing from that range, and the time range."""
    r = distinct_records(heartbeat_log(spark, folder).select("topic", "partition", "offset", "timestamp"))
    return (
        r.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("min_timestamp"),
            F.max("timestamp").alias("max_timestamp"),
        )
        .withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
        .select("topic", "partition", "records", "min_offset", "max_offset", "missing", "min_timestamp", "max_timestamp")
    )


def out_of_order_records(spark: SparkSession, folder: str) -> DataFrame:
    """Late records: producer time earlier than that of some record logged
    before them in the same partition, with how late, in microseconds.  The
    running maximum is built per block of offsets, so a partition is not
    one task."""
    r = _heartbeat_records(spark, folder, "partition", "offset", "timestamp")
    r = r.withColumn("_us", F.unix_micros("timestamp"))
    m = max_before(r, ["partition"], "offset", "_us", OFFSET_BLOCK, "_max_before")
    late = m.where(F.col("_max_before") > F.col("_us"))
    return late.select(
        "partition",
        "offset",
        "timestamp",
        (F.col("_max_before") - F.col("_us")).alias("lateness_us"),
    )


def records_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Records per log key (nulls together) and each key's share."""
    r = _heartbeat_records(spark, folder, "partition", "offset", "key")
    counts = r.groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    total = r.agg(F.count(F.lit(1)).alias("_n"))
    return counts.crossJoin(F.broadcast(total)).select(
        "key", "records", (F.col("records") / F.col("_n")).alias("share")
    )


def key_device_mismatch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How records are keyed relative to their reading's DEVICE_ID: no key,
    no device, matching, the constant key, or another device."""
    log = on_topic(heartbeat_log(spark, folder))
    text = utf8_text(F.col("value"))
    device = only_object(parse_objects(text, READING_SCHEMA))["DEVICE_ID"]
    r = distinct_records(log.select("partition", "offset", "key", device.alias("DEVICE_ID")))
    kind = (
        F.when(F.col("key").isNull(), "no_key")
        .when(F.col("DEVICE_ID").isNull(), "no_device")
        .when(F.col("key") == F.encode(F.col("DEVICE_ID"), "UTF-8"), "match")
        .when(F.col("key") == F.lit(CONSTANT_KEY), "constant")
        .otherwise("other")
    )
    return r.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("records"))


__all__ = [
    "dedup_log_records",
    "key_device_mismatch_counts",
    "out_of_order_records",
    "partition_offsets",
    "producer_retry_duplicates",
    "records_per_key",
]

"""Kafka topics as streaming sources and sinks.

The Kafka connector package (``spark-sql-kafka-0-10``) must be on the
classpath; the same jobs run over a folder of files with the Kafka record
layout (see :func:`heartflow.sources.tables.stream_table`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: str = "earliest",
    group_id: str | None = None,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Stream one topic from ``starting`` offsets.  ``max_offsets_per_trigger``
    bounds a micro-batch so a backlog is read in slices; ``min_partitions``
    splits busy Kafka partitions over more tasks.  If records expired before
    they were read, the query fails instead of skipping them."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("failOnDataLoss", "true")
    )
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def write_topic(records: DataFrame, servers: str, topic: str | None = None) -> None:
    """Write a batch of ``key``/``value`` (and optional ``topic``) rows to
    Kafka; the producer batches per task."""
    if topic and "topic" in records.columns:
        records = records.drop("topic")
    writer = records.write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic:
        writer = writer.option("topic", topic)
    writer.save()

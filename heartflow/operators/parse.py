"""Turn raw log records into typed readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heartflow.functions.json import only_object, parse_objects, utf8_text
from heartflow.schema import HEARTBEAT_TOPIC, READING_SCHEMA

LOG_POSITION = ("topic", "partition", "offset", "timestamp")


def on_topic(log: DataFrame, topic: str = HEARTBEAT_TOPIC) -> DataFrame:
    """Records of exactly one topic (case and white space count).  The filter
    reaches the Parquet scan or the Kafka subscription."""
    return log.where(F.col("topic") == F.lit(topic))


def parse_payload(
    df: DataFrame,
    value: str = "value",
    schema: T.StructType = READING_SCHEMA,
    keep: Sequence[str] = LOG_POSITION,
    flag: str | None = "malformed",
) -> DataFrame:
    """Parse ``value`` (UTF-8 JSON bytes) against ``schema`` and expand it.

    Returns ``keep`` + the schema's fields (+ a boolean ``flag`` that is true
    when the bytes are null, not valid UTF-8, or not one JSON object; such
    rows have every field null).  The payload is parsed once per row: the
    parse sits inside a generator, so later filters on the fields cannot be
    pushed back into copies of it.
    """
    kept, text, parsed = [F.col(k) for k in keep], F.col("_text"), F.col("_parsed")
    texts = df.select(*keep, utf8_text(F.col(value)).alias("_text"))
    done = texts.select(F.inline(F.array(F.struct(*kept, only_object(parse_objects(text, schema)).alias("_parsed")))))
    cols = kept + [parsed[f].alias(f) for f in schema.fieldNames()]
    if flag:
        cols.append(parsed.isNull().alias(flag))
    return done.select(*cols)


def parse_readings(log: DataFrame, schema: T.StructType = READING_SCHEMA, topic: str = HEARTBEAT_TOPIC) -> DataFrame:
    """Every record of ``topic`` with its log position and the typed reading
    fields; unparseable records are kept as all-null rows flagged
    ``malformed``.  Works on batch and streaming log frames."""
    return parse_payload(on_topic(log, topic), schema=schema)

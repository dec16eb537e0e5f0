"""Log-record identity: copies, positions and alert ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITION = ("partition", "offset")


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per log record.

    Rows landed twice are whole-row copies, and every column derived from a
    record is a function of that record, so dropping equal rows leaves one
    row per log position.  This is a hash aggregate on the row itself (with
    map-side combining), cheaper than keeping the first of each key.  Apply
    it as late as possible, on the narrowest frame.
    """
    return df.distinct()


def alert_id(topic: Column | None = None, partition: Column | None = None, offset: Column | None = None) -> Column:
    """Stable id of a log record, ``<topic>-<partition>-<offset>``: the same
    on every run and replay, distinct between records, so a receiver can
    drop repeats."""
    topic = topic if topic is not None else F.col("topic")
    partition = partition if partition is not None else F.col("partition")
    offset = offset if offset is not None else F.col("offset")
    return F.concat_ws("-", topic, partition.cast("string"), offset.cast("string"))

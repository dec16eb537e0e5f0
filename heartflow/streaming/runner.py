"""Starting, restarting and driving streaming queries."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: str | None = "1 second",
    once: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Start in append/update mode with an explicit checkpoint.

    The checkpoint holds committed offsets and state, so a restart with the
    same location resumes after the last committed micro-batch.  ``once``
    processes everything available and stops (for scheduled runs and tests);
    otherwise ``trigger`` is a processing-time interval, or the default
    trigger when None.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if once:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``once=True`` to finish; failures in a
    micro-batch are raised here."""
    query.awaitTermination()
    return query


def app_arguments(description: str, argv: Sequence[str] | None = None, trigger: str | None = "1 second") -> argparse.Namespace:
    """Common command line of the streaming applications."""
    p = argparse.ArgumentParser(description=description)
    p.add_argument("--source", required=True, help="folder holding the input tables")
    p.add_argument("--sink", required=True, help="folder the job writes its tables to")
    p.add_argument("--checkpoint", required=True, help="checkpoint folder of this query")
    p.add_argument("--trigger", default=trigger, help="processing-time trigger, e.g. '1 second'")
    p.add_argument("--once", action="store_true", help="process what is available, then stop")
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    p.add_argument("--kafka-servers", default=None, help="read or write Kafka instead of files")
    p.add_argument("--kafka-group-id", default=None)
    p.add_argument("--max-offsets-per-trigger", type=int, default=100_000, help="Kafka records per micro-batch")
    p.add_argument("--min-partitions", type=int, default=None, help="tasks that read a Kafka topic at least")
    p.add_argument("--model", default=None, help="folder of a saved model; the fixed rule if not given")
    p.add_argument("--endpoint", default=None, help="notification endpoint for alert posts")
    p.add_argument("--timeout", type=float, default=5.0, help="seconds per alert post")
    p.add_argument("--master", default=None)
    return p.parse_args(argv)

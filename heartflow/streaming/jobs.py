"""Streaming jobs over the heartbeat log and the broker landing.

Each job is a streaming DataFrame chain (the same operators as the batch
queries) feeding a ``foreachBatch`` handler that writes idempotently, so a
micro-batch replayed after a failure or restart leaves the same tables.

Run an application with, for example::

    spark-submit run_stream.py detect --source IN --sink OUT --checkpoint CP
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heartflow.functions.time import utc_date, utc_minute
from heartflow.operators.alerts import alert_payload
from heartflow.operators.parse import parse_readings
from heartflow.operators.records import alert_id
from heartflow.operators.score import FIXED_RULE
from heartflow.operators.training import HeartModel
from heartflow.operators.validate import validate_bodies
from heartflow.plans.detection import POSITION, classify, monitor_frame, score_classified
from heartflow.plans.fleet import ALERT_STATUS, ORDER, READING_STATUS, latest_by
from heartflow.plans.relay import quarantined, relay_records
from heartflow.plans.training import train_model
from heartflow.schema import (
    ALERT_REQUEST_SCHEMA,
    DEVICE_ID,
    DEVICE_MESSAGE_SCHEMA,
    FIXED_VOCABULARY,
    LOG_SCHEMA,
    REASON_INCOMPLETE,
    REASON_MALFORMED,
    REASON_NON_FINITE,
    REASON_UNSEEN,
)
from heartflow.session import ship_package
from heartflow.sinks.delivery import deliver, push_payload, write_outcomes
from heartflow.sinks.outbox import Outbox
from heartflow.sinks.tables import BUCKETS, DailyTable, VersionedTable
from heartflow.sinks.transport import DryRunPushes, dry_run_factory, http_factory
from heartflow.sources.kafka import read_topic, write_topic
from heartflow.sources.tables import ALERT_REQUESTS, DEVICE_MESSAGES, HEARTBEAT_LOG, stream_table
from heartflow.streaming.runner import app_arguments, run_to_end, start

POSITION_KEYS = ["partition", "offset"]


def log_stream(spark: SparkSession, source: str, max_files: int | None = None, kafka_servers: str | None = None, **kafka_options) -> DataFrame:
    """The heartbeat log as a stream: a Kafka topic (with the options of
    :func:`read_topic`) or the log table's files."""
    if kafka_servers:
        return read_topic(spark, kafka_servers, "heartbeat", **kafka_options)
    return stream_table(spark, source, HEARTBEAT_LOG, LOG_SCHEMA, max_files)


def detection_metrics(scored: DataFrame) -> DataFrame:
    """Attach per-batch counts (read, dropped by reason, scored, alerted) as
    observed metrics of the query; no rows are printed."""
    r = F.col("reason")
    return scored.observe(
        "detection_counts",
        F.count(F.lit(1)).alias("records"),
        F.count_if(r == REASON_MALFORMED).alias("malformed"),
        F.count_if(r == REASON_INCOMPLETE).alias("incomplete"),
        F.count_if(r == REASON_UNSEEN).alias("unseen_category"),
        F.count_if(r == REASON_NON_FINITE).alias("non_finite"),
        F.count_if(r.isNull()).alias("scored"),
        F.count_if(F.col("prediction") == 1).alias("alerts"),
    )


class DetectionBatch:
    """Per micro-batch: write rejected records and new alerts, and post every
    alert of the batch that no recorded attempt has delivered.

    After every ``compact_every`` batches the small files of both tables are merged.
    Files that only older versions need are removed then, but for those of the newest
    ``keep`` versions, which may still be read."""

    def __init__(
        self,
        sink: str,
        make_transport: Callable[[], object],
        vocabulary: Mapping = FIXED_VOCABULARY,
        compact_every: int = 100,
        keep: int = 60,
    ):
        self.sink = sink.rstrip("/")
        self.make_transport = make_transport
        self.vocabulary = vocabulary
        self.compact_every, self.keep = compact_every, keep
        self.tables: dict[str, DailyTable] = {}

    def compact(self) -> None:
        for table in self.tables.values():
            table.compact()
            table.expire(self.keep)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not self.tables:
            self.tables = {name: DailyTable(spark, f"{self.sink}/{name}", POSITION_KEYS) for name in ("alerts", "rejected")}
        day = utc_date(F.col("timestamp")).alias("_day")
        # Kept before anything reads it, so that the metrics count it once.
        batch = batch.persist()
        try:
            rejected = batch.where(F.col("reason").isNotNull()).select(*POSITION, "reason", day)
            self.tables["rejected"].insert_new(rejected, "_day")
            alerts = alert_payload(batch.where(F.col("reason").isNull()), vocabulary=self.vocabulary, extra=[day]).distinct()
            self.tables["alerts"].insert_new(alerts, "_day")
            outbox = Outbox(spark, f"{self.sink}/attempts")
            outbox.post(outbox.pending(alerts, narrow=True), self.make_transport)
        finally:
            batch.unpersist()
        if (batch_id + 1) % self.compact_every == 0:
            self.compact()


def detection_stream(
    spark: SparkSession,
    log: DataFrame,
    sink: str,
    checkpoint: str,
    make_transport: Callable[[], object],
    model=FIXED_RULE,
    vocabulary: Mapping = FIXED_VOCABULARY,
    trigger: str | None = "1 second",
    once: bool = False,
    handler: DetectionBatch | None = None,
) -> StreamingQuery:
    """Detect alerts continuously: parse, clean, encode and score each
    micro-batch, then write and post through :class:`DetectionBatch` (``handler``,
    or one with the usual upkeep)."""
    scored = detection_metrics(score_classified(classify(log, vocabulary), model, vocabulary))
    writer = scored.writeStream.outputMode("append").foreachBatch(handler or DetectionBatch(sink, make_transport, vocabulary))
    return start(writer, checkpoint, trigger, once, name="detect_alerts")


def print_rows(rows: Iterable[Row]) -> None:
    for row in rows:
        print(row[0], flush=True)


class PrintBatch:
    """Prints every row of a micro-batch as a JSON line, on the executor that holds
    it; with ``record`` set, the printed rows are also kept per batch."""

    def __init__(self, record: str | None = None):
        self.record = record

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        ship_package(batch.sparkSession)
        batch = batch.persist()
        try:
            batch.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).foreachPartition(print_rows)
            if self.record:
                batch.write.mode("overwrite").parquet(f"{self.record.rstrip('/')}/batch_id={batch_id}")
        finally:
            batch.unpersist()


def monitor_stream(log: DataFrame, checkpoint: str, record: str | None = None, once: bool = False) -> StreamingQuery:
    """Print parsed records with the monitor schema; never stops on a bad
    value."""
    writer = monitor_frame(log).writeStream.outputMode("append").foreachBatch(PrintBatch(record))
    return start(writer, checkpoint, trigger=None, once=once, name="monitor_readings")


class RelayBatch:
    """Per micro-batch: relayed records to the log (files, or Kafka when
    servers are given) and refused messages to the quarantine."""

    def __init__(self, sink: str, kafka_servers: str | None = None):
        self.sink = sink.rstrip("/")
        self.kafka_servers = kafka_servers

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            records = relay_records(batch)
            if self.kafka_servers:
                write_topic(records.select("key", "value", "topic"), self.kafka_servers)
            records.write.mode("overwrite").parquet(f"{self.sink}/log/batch_id={batch_id}")
            quarantined(batch).write.mode("overwrite").parquet(f"{self.sink}/quarantine/batch_id={batch_id}")
        finally:
            batch.unpersist()


def relay_stream(
    messages: DataFrame, sink: str, checkpoint: str, kafka_servers: str | None = None, trigger: str | None = "1 second", once: bool = False
) -> StreamingQuery:
    writer = messages.writeStream.outputMode("append").foreachBatch(RelayBatch(sink, kafka_servers))
    return start(writer, checkpoint, trigger, once, name="relay")


def retry_alerts(spark: SparkSession, sink: str, make_transport: Callable[[], object]) -> None:
    """Post again every alert in a detection job's ``sink`` that is still due."""
    outbox = Outbox(spark, f"{sink.rstrip('/')}/attempts")
    alerts = DailyTable(spark, f"{sink.rstrip('/')}/alerts", POSITION_KEYS).read()
    if alerts is not None:
        outbox.post(outbox.pending(alerts), make_transport)


REJECTED_REQUEST = "request_id long, received_at timestamp, body string, bad_fields array<string>"


class NotifyBatch:
    """Per micro-batch: invalid alert requests to the quarantine with their
    failing fields, valid ones to their phones, with the outcome of every
    send.  A replayed batch sends again and replaces its own outcomes."""

    def __init__(self, sink: str, make_transport: Callable[[], object]):
        self.sink = sink.rstrip("/")
        self.make_transport = make_transport

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        requests = validate_bodies(batch, keep=("request_id", "received_at")).persist()
        try:
            rejected = requests.where(~F.col("valid")).select("request_id", "received_at", "body", "bad_fields")
            rejected.write.mode("overwrite").parquet(f"{self.sink}/quarantine/batch_id={batch_id}")
            pushes = requests.where("valid").select("request_id", push_payload(F.col("_fields")).alias("payload"))
            write_outcomes(deliver(pushes, "request_id", "payload", self.make_transport, "push"), f"{self.sink}/delivery", batch_id)
        finally:
            requests.unpersist()


def notify_stream(
    requests: DataFrame, sink: str, checkpoint: str, make_transport: Callable[[], object], trigger: str | None = "1 second", once: bool = False
) -> StreamingQuery:
    """Turn alert requests into push messages continuously."""
    writer = requests.writeStream.outputMode("append").foreachBatch(NotifyBatch(sink, make_transport))
    return start(writer, checkpoint, trigger, once, name="notify")


class StatusBatch:
    """Keeps a table of one row per key up to date: each micro-batch rewrites the
    buckets that it changes.  Versions beyond the newest ``keep`` are removed."""

    def __init__(self, path: str, keys: list[str], buckets: int = BUCKETS, keep: int = 60):
        self.path, self.keys, self.buckets, self.keep = path, keys, buckets, keep
        self.table: VersionedTable | None = None

    def upsert(self, rows: DataFrame, newer_by: Sequence[str] = ()) -> None:
        if self.table is None:
            self.table = VersionedTable(rows.sparkSession, self.path, self.keys, self.buckets)
        self.table.upsert(rows, newer_by)
        self.table.expire(self.keep)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.upsert(batch)


class LatestBatch(StatusBatch):
    """Keeps the newest row of each device by (timestamp, offset, partition), so
    arrival order and copies do not matter."""

    def __init__(self, path: str, columns: list[str], **options):
        super().__init__(path, [DEVICE_ID], **options)
        self.columns = columns

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.upsert(latest_by(batch, DEVICE_ID, ORDER, self.columns), newer_by=ORDER)


def latest_reading_stream(
    log: DataFrame, table: str, checkpoint: str, trigger: str | None = "1 second", once: bool = False, buckets: int = BUCKETS
) -> StreamingQuery:
    readings = parse_readings(log).where(F.col(DEVICE_ID).isNotNull())
    writer = readings.writeStream.outputMode("append").foreachBatch(LatestBatch(table, READING_STATUS, buckets=buckets))
    return start(writer, checkpoint, trigger, once, name="latest_reading")


def _alerts_with_time(log: DataFrame) -> DataFrame:
    scored = score_classified(classify(log))
    return scored.where(F.col("prediction") == 1).select(
        "partition",
        "offset",
        "timestamp",
        alert_id().alias("alert_id"),
        DEVICE_ID,
        "RestingBP",
        "MaxHR",
        F.col("Oldpeak").cast("double").alias("Oldpeak"),
    )


def latest_alert_stream(
    log: DataFrame, table: str, checkpoint: str, trigger: str | None = "1 second", once: bool = False, buckets: int = BUCKETS
) -> StreamingQuery:
    writer = _alerts_with_time(log).writeStream.outputMode("append").foreachBatch(LatestBatch(table, ALERT_STATUS, buckets=buckets))
    return start(writer, checkpoint, trigger, once, name="latest_alert")


def ingest_rate_stream(log: DataFrame, table: str, checkpoint: str, trigger: str | None = "1 second", once: bool = False) -> StreamingQuery:
    """Records per UTC minute of producer time, topic and partition.  A
    streaming aggregation keeps the running counts in checkpointed state
    (one small row per minute and partition); each micro-batch upserts the
    minutes it changed.  No watermark: late rows still count."""
    counts = log.groupBy(utc_minute(F.col("timestamp")).alias("minute"), "topic", "partition").agg(
        F.count(F.lit(1)).alias("records")
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(StatusBatch(table, ["minute", "topic", "partition"]))
    return start(writer, checkpoint, trigger, once, name="ingest_rate")


class AlertMinutesBatch:
    """Keep each alert once in an alerts table, then recount the days the batch
    touched and upsert their minutes."""

    def __init__(self, sink: str, compact_every: int = 100, keep: int = 60):
        self.sink = sink.rstrip("/")
        self.minutes = StatusBatch(f"{self.sink}/minutes", ["minute"])
        self.compact_every, self.keep = compact_every, keep
        self.alerts: DailyTable | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.alerts is None:
            self.alerts = DailyTable(batch.sparkSession, f"{self.sink}/alerts", POSITION_KEYS)
        batch = batch.withColumn("day", utc_date(F.col("timestamp"))).persist()
        try:
            self.alerts.insert_new(batch, "day")
            days = {str(r["day"]) for r in batch.select("day").distinct().collect()}
        finally:
            batch.unpersist()
        if days:
            minute = utc_minute(F.col("timestamp")).alias("minute")
            counts = self.alerts.read(buckets=days).groupBy(minute).agg(
                F.count(F.lit(1)).alias("alerts"), F.count_distinct(DEVICE_ID).alias("devices")
            )
            self.minutes.upsert(counts)
        if (batch_id + 1) % self.compact_every == 0:
            self.alerts.compact()
            self.alerts.expire(self.keep)


def alert_counts_stream(log: DataFrame, sink: str, checkpoint: str, trigger: str | None = "1 second", once: bool = False) -> StreamingQuery:
    alerts = _alerts_with_time(log).select("partition", "offset", "timestamp", DEVICE_ID)
    writer = alerts.writeStream.outputMode("append").foreachBatch(AlertMinutesBatch(sink))
    return start(writer, checkpoint, trigger, once, name="alert_counts_per_minute")


# ---------------------------------------------------------------- applications


def main(argv: list[str] | None = None) -> None:
    """``run_stream.py <train|detect|retry|monitor|relay|notify> --source ... --sink ... --checkpoint ...``"""
    from heartflow.session import build_session

    argv = list(sys.argv[1:] if argv is None else argv)
    if not argv:
        raise SystemExit("usage: run_stream.py <train|detect|retry|monitor|relay|notify> [options]")
    job, rest = argv[0], argv[1:]
    args = app_arguments(f"heartflow {job} stream", rest, trigger=None if job == "monitor" else "1 second")
    spark = build_session(f"heartflow-{job}", args.master)
    kafka = {
        "group_id": args.kafka_group_id,
        "max_offsets_per_trigger": args.max_offsets_per_trigger,
        "min_partitions": args.min_partitions,
    }
    if job == "detect":
        log = log_stream(spark, args.source, args.max_files_per_trigger, args.kafka_servers, **kafka)
        model = HeartModel.load(spark, args.model) if args.model else FIXED_RULE
        vocabulary = model.vocabulary if args.model else FIXED_VOCABULARY
        transport = http_factory(args.endpoint, args.timeout) if args.endpoint else dry_run_factory("alert_post")
        q = detection_stream(spark, log, args.sink, args.checkpoint, transport, model, vocabulary, args.trigger, args.once)
    elif job == "train":
        train_model(spark, args.source)[0].save(args.sink)
        return
    elif job == "retry":
        retry_alerts(spark, args.sink, http_factory(args.endpoint, args.timeout) if args.endpoint else dry_run_factory("alert_post"))
        return
    elif job == "monitor":
        log = log_stream(spark, args.source, args.max_files_per_trigger, args.kafka_servers, **kafka)
        q = monitor_stream(log, args.checkpoint, once=args.once)
    elif job == "relay":
        messages = stream_table(spark, args.source, DEVICE_MESSAGES, DEVICE_MESSAGE_SCHEMA, args.max_files_per_trigger)
        q = relay_stream(messages, args.sink, args.checkpoint, args.kafka_servers, args.trigger, args.once)
    elif job == "notify":
        requests = stream_table(spark, args.source, ALERT_REQUESTS, ALERT_REQUEST_SCHEMA, args.max_files_per_trigger)
        transport = http_factory(args.endpoint, args.timeout) if args.endpoint else partial(DryRunPushes, "push")
        q = notify_stream(requests, args.sink, args.checkpoint, transport, args.trigger, args.once)
    else:
        raise SystemExit(f"unknown job {job!r}")
    run_to_end(q)

"""Streaming queries run to completion over the tables in a folder.

Each function starts its stream over the folder's files with a fresh sink
and checkpoint under the session's shared folder, processes everything
available, and returns the table the stream wrote.  The same jobs run
continuously with :mod:`heartflow.streaming.jobs`.
"""

from __future__ import annotations

from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heartflow.operators.alerts import ALERT_COLUMNS
from heartflow.operators.encode import Vocabulary
from heartflow.operators.score import FIXED_RULE, PythonModel
from heartflow.operators.training import HeartModel
from heartflow.operators.parse import on_topic
from heartflow.plans.detection import detect_alerts
from heartflow.plans.notification import validated_requests
from heartflow.plans.training import fixed_rule_predictor, train_model
from heartflow.schema import ALERT_REQUEST_SCHEMA, DEVICE_ID, DEVICE_MESSAGE_SCHEMA, FIXED_VOCABULARY, LOG_SCHEMA
from heartflow.session import run_folder
from heartflow.sinks.delivery import OUTCOME_SCHEMA, alert_request_body, deliver, push_payload, write_outcomes
from heartflow.sinks.outbox import Outbox, alert_attempts
from heartflow.sinks.tables import AppendOnceTable, DailyTable, VersionedTable, stored
from heartflow.sinks.transport import DryRunPushes, FaultyEndpoint, dry_run_factory
from heartflow.sources.tables import ALERT_REQUESTS, DEVICE_MESSAGES, HEARTBEAT_LOG, read_table, stream_table
from heartflow.streaming import jobs
from heartflow.streaming.runner import run_to_end


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, HEARTBEAT_LOG, LOG_SCHEMA)


def _without_batch(df: DataFrame) -> DataFrame:
    return df.drop("batch_id")


def _detected(spark: SparkSession, folder: str, model=FIXED_RULE, vocabulary: Vocabulary = FIXED_VOCABULARY) -> DataFrame:
    """The alerts table of a detection stream over the log.  Alerts are posted
    through a dry-run transport (no endpoint is contacted)."""
    run = run_folder(spark, "detect_alerts_stream")
    post = dry_run_factory("alert_post")
    run_to_end(jobs.detection_stream(spark, _log(spark, folder), f"{run}/out", f"{run}/checkpoint", post, model, vocabulary, once=True))
    schema = detect_alerts(spark, folder).select(*ALERT_COLUMNS).schema
    alerts = DailyTable(spark, f"{run}/out/alerts", jobs.POSITION_KEYS).read()
    return spark.createDataFrame([], schema) if alerts is None else alerts


def compact_alerts_table(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Alerts and files of each day, after a detection stream has written its alerts
    in several micro-batches.  The small files are merged halfway, between two
    micro-batches, and at the end, and those merged are removed."""
    run = run_folder(spark, "compact_alerts_table")
    landed = f"{run}/in/{HEARTBEAT_LOG}.parquet"
    log = on_topic(read_table(spark, folder, HEARTBEAT_LOG))
    log.withColumn("landing", F.pmod(F.xxhash64("partition", "offset"), F.lit(batches))).write.partitionBy("landing").parquet(landed)
    files = len(spark.read.schema(LOG_SCHEMA).parquet(landed).inputFiles())
    source = stream_table(spark, f"{run}/in", HEARTBEAT_LOG, LOG_SCHEMA, max_files_per_trigger=max(1, ceil(files / batches)))
    post = dry_run_factory("alert_post")
    handler = jobs.DetectionBatch(f"{run}/out", post, compact_every=max(1, batches // 2), keep=1)
    run_to_end(jobs.detection_stream(spark, source, f"{run}/out", f"{run}/checkpoint", post, once=True, handler=handler))
    handler.compact()
    return DailyTable(spark, f"{run}/out/alerts", jobs.POSITION_KEYS).days().select("day", F.col("rows").alias("alerts"), "files")


def detect_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of the detection stream with the fixed rule."""
    return _detected(spark, folder)


def detect_alerts_python_model_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of the detection stream scored by a user's Python object, built
    once per Python worker (here one that computes the fixed rule)."""
    return _detected(spark, folder, PythonModel(fixed_rule_predictor))


def detect_alerts_saved_model_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of the detection stream with a classifier and encoders that were
    trained and saved before, and loaded once, before the stream starts."""
    path = run_folder(spark, "models")
    train_model(spark, folder)[0].save(path)
    model = HeartModel.load(spark, path)
    return _detected(spark, folder, model, model.vocabulary)


def notify_requests_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The notification stream over the alert requests; returns what became of
    each: rejected (with its failing fields), failed, or sent."""
    run = run_folder(spark, "notify_stream")
    requests = stream_table(spark, folder, ALERT_REQUESTS, ALERT_REQUEST_SCHEMA)
    run_to_end(jobs.notify_stream(requests, f"{run}/out", f"{run}/checkpoint", partial(DryRunPushes, "push"), once=True))
    rejected = AppendOnceTable(spark, f"{run}/out/quarantine", ["request_id"]).read(jobs.REJECTED_REQUEST)
    handled = AppendOnceTable(spark, f"{run}/out/delivery", ["id"]).read(OUTCOME_SCHEMA)
    return rejected.select(
        "request_id", F.lit("rejected").alias("outcome"), "bad_fields", F.lit(None).cast("string").alias("message_id")
    ).unionByName(
        handled.select(
            F.col("id").cast("bigint").alias("request_id"),
            F.col("status").alias("outcome"),
            F.array().cast("array<string>").alias("bad_fields"),
            "message_id",
        )
    )


def monitor_readings_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The monitor stream; returns every row it printed."""
    run = run_folder(spark, "monitor_readings_stream")
    run_to_end(jobs.monitor_stream(_log(spark, folder), f"{run}/checkpoint", record=f"{run}/printed", once=True))
    return _without_batch(spark.read.parquet(f"{run}/printed"))


def relay_device_messages_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The relay stream over the broker landing; returns the relayed log."""
    run = run_folder(spark, "relay_stream")
    messages = stream_table(spark, folder, DEVICE_MESSAGES, DEVICE_MESSAGE_SCHEMA)
    run_to_end(jobs.relay_stream(messages, f"{run}/out", f"{run}/checkpoint", once=True))
    return _without_batch(spark.read.parquet(f"{run}/out/log"))


def latest_reading_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "latest_reading_stream")
    run_to_end(jobs.latest_reading_stream(_log(spark, folder), f"{run}/status", f"{run}/checkpoint", once=True))
    return VersionedTable(spark, f"{run}/status", [DEVICE_ID]).read()


def latest_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "latest_alert_stream")
    run_to_end(jobs.latest_alert_stream(_log(spark, folder), f"{run}/status", f"{run}/checkpoint", once=True))
    return VersionedTable(spark, f"{run}/status", [DEVICE_ID]).read()


def ingest_rate_per_minute_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "ingest_rate_stream")
    run_to_end(jobs.ingest_rate_stream(_log(spark, folder), f"{run}/minutes", f"{run}/checkpoint", once=True))
    return VersionedTable(spark, f"{run}/minutes", ["minute", "topic", "partition"]).read()


def alert_counts_per_minute_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "alert_counts_stream")
    run_to_end(jobs.alert_counts_stream(_log(spark, folder), f"{run}/out", f"{run}/checkpoint", once=True))
    return VersionedTable(spark, f"{run}/out/minutes", ["minute"]).read()


def upsert_alerts_table(spark: SparkSession, folder: str, passes: int = 2) -> DataFrame:
    """Merge the detected alerts into a durable table by alert_id, once per
    full pass over the log (a replay); the final table has one row per
    alert whatever the number of passes."""
    table = VersionedTable(spark, run_folder(spark, "alerts_table"), ["alert_id"])
    for _ in range(passes):
        table.upsert(detect_alerts(spark, folder))
    return table.read()


def _sent(rows: DataFrame, run: str, key: str, payload: str, channel: str) -> DataFrame:
    """Send each row once, write the outcomes and return the written table."""
    write_outcomes(deliver(rows, key, payload, dry_run_factory(channel), channel), f"{run}/{channel}", 0)
    return _without_batch(rows.sparkSession.read.parquet(f"{run}/{channel}"))


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _pushes(spark: SparkSession, folder: str) -> DataFrame:
    valid = validated_requests(spark, folder).where(F.col("valid"))
    return valid.select("request_id", push_payload(F.col("_fields")).alias("payload"))


def post_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Post each detected alert once and record the outcomes; returns the
    request bodies, with the alert_id that goes alongside (not inside) for the
    receiver to drop repeats."""
    run = run_folder(spark, "post_alerts")
    bodies = detect_alerts(spark, folder).select("partition", "offset", "alert_id", alert_request_body().alias("body"))
    posts = _written(bodies, f"{run}/requests")
    _sent(posts, run, "alert_id", "body", "alert_post")
    return posts


def retry_undelivered_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Post again every alert that no recorded attempt delivered, and record the
    outcomes; returns the alerts that were due, with their failed attempts."""
    earlier = alert_attempts(read_table(spark, folder, "delivery_attempts"))
    outbox = Outbox(spark, run_folder(spark, "alert_attempts"), earlier)
    due = stored(outbox.pending(detect_alerts(spark, folder)), "due_alerts")
    outbox.post(due, dry_run_factory("alert_post"))
    return due.select("partition", "offset", "alert_id", DEVICE_ID, "failed_attempts", "last_attempt_at", "last_error")


def deliver_pending_alerts(spark: SparkSession, folder: str, runs: int = 3) -> DataFrame:
    """Posts alerts in several runs that know of each other only by the recorded
    attempts; returns how often each was posted and whether it arrived.  The
    endpoint is a stand-in that refuses some posts."""
    alerts = stored(detect_alerts(spark, folder), "pending_alerts")
    earlier = alert_attempts(read_table(spark, folder, "delivery_attempts"))
    path = run_folder(spark, "alert_attempts")
    for run in range(runs):
        outbox = Outbox(spark, path, earlier)
        outbox.post(outbox.pending(alerts), partial(FaultyEndpoint, "alert_post", refuse_odd=run == 0))
    outbox = Outbox(spark, path, earlier)
    old = earlier.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("earlier_attempts"))
    every = outbox.attempts().groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("attempts"), F.count("message_id").alias("delivered"))
    before = F.coalesce("earlier_attempts", F.lit(0))
    return (
        alerts.join(every, ["partition", "offset"], "left")
        .join(old, ["partition", "offset"], "left")
        .select(
            "partition",
            "offset",
            "alert_id",
            before.alias("earlier_attempts"),
            (F.coalesce("attempts", F.lit(0)) - before).alias("posts"),
            (F.coalesce("delivered", F.lit(0)) > 0).alias("delivered"),
        )
    )


def delivery_log(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every alert post and push send of one batch run, through
    dry-run transports: message id on success, error on failure."""
    run = run_folder(spark, "delivery_log")
    bodies = detect_alerts(spark, folder).select("alert_id", alert_request_body().alias("body"))
    posts = _sent(bodies, run, "alert_id", "body", "alert_post")
    return posts.unionByName(_sent(_pushes(spark, folder), run, "request_id", "payload", "push")).withColumn("batch_id", F.lit(0))


def send_push_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Send the push message of every valid alert request to its token once
    (dry-run transport) and return the recorded outcomes."""
    sent = _sent(_pushes(spark, folder), run_folder(spark, "push"), "request_id", "payload", "push")
    return sent.select(F.col("id").cast("bigint").alias("request_id"), "status", "message_id", "error")

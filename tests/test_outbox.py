"""Alerts stay due until an attempt delivers them."""

from functools import partial

from conftest import folder
from heartflow.plans import detection, streams
from heartflow.sinks.transport import FaultyEndpoint, dry_run_factory
from heartflow.sources.tables import stream_table
from heartflow.schema import LOG_SCHEMA
from heartflow.streaming import jobs
from heartflow.streaming.runner import run_to_end


def test_posts_over_several_runs(spark):
    attempts = [r for r in spark.read.parquet(f"{folder('odd')}/delivery_attempts.parquet").collect() if r["topic"] == "heartbeat"]
    alerts = detection.detect_alerts(spark, folder("odd")).collect()
    want = {}
    for alert in alerts:
        own = [r for r in attempts if (r["partition"], r["offset"]) == (alert["partition"], alert["offset"])]
        before = any(r["message_id"] is not None for r in own)
        posts = 0 if before else 3 if alert["DEVICE_ID"] == "" else 2 if alert["offset"] % 2 else 1
        want[alert["alert_id"]] = (len(own), posts, before or alert["DEVICE_ID"] != "")
    rows = streams.deliver_pending_alerts(spark, folder("odd")).collect()
    assert {r["alert_id"]: (r["earlier_attempts"], r["posts"], r["delivered"]) for r in rows} == want
    assert len(rows) == len(alerts) and {0, 1, 2} <= {posts for _, posts, _ in want.values()}


def test_retry_posts_only_what_the_stream_failed_to_deliver(spark, scratch):
    log = stream_table(spark, folder("sf0.001"), "heartbeat_log", LOG_SCHEMA)
    faulty = partial(FaultyEndpoint, "alert_post", refuse_odd=True)
    run_to_end(jobs.detection_stream(spark, log, f"{scratch}/out", f"{scratch}/cp", faulty, once=True))
    every = detection.detect_alerts(spark, folder("sf0.001")).count()
    failed = spark.read.parquet(f"{scratch}/out/attempts").where("message_id is null").count()
    assert 0 < failed < every
    for _ in range(2):
        jobs.retry_alerts(spark, f"{scratch}/out", dry_run_factory("alert_post"))
        attempts = spark.read.parquet(f"{scratch}/out/attempts")
        assert attempts.count() == every + failed
        assert attempts.where("message_id is not null").count() == every

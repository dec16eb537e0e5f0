"""Single cases that a value, a file or a model must survive."""

import os
import subprocess
import sys

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import REPO, folder
from heartflow.operators.encode import LearnedVocabulary, add_codes
from heartflow.operators.parse import parse_payload
from heartflow.operators.score import LinearRule, PythonModel, score_external
from heartflow.plans import detection, fleet, streams
from heartflow.plans.detection import detect, heartbeat_log
from heartflow.schema import LOG_SCHEMA
from heartflow.sinks.tables import AppendOnceTable
from heartflow.streaming.jobs import detection_stream, log_stream
from heartflow.sinks.transport import dry_run_factory


def test_text_that_is_not_one_object_is_malformed(spark):
    cases = {'{"Age":45}': 45, '{"Age":45} x': None, '{"Age":45}{"Age":46}': None, '{"Age":1},{"Age":2}': None, '[{"Age":1}]': None, "": None}
    rows = spark.createDataFrame([(t, bytearray(t.encode())) for t in cases], "text string, value binary")
    got = {r["text"]: r for r in parse_payload(rows, keep=("text",)).collect()}
    assert {t: r["Age"] for t, r in got.items()} == cases
    assert {t: r["malformed"] for t, r in got.items()} == {t: age is None for t, age in cases.items()}


def constant(value):
    """A factory of predictors that always answer ``value``."""

    class Constant:
        def predict(self, batch):
            return [value] * len(batch)

    return Constant


def test_every_predictor_gives_its_own_predictions(spark):
    rows = detect(heartbeat_log(spark, folder("sf0.001"))).select("partition", "offset", "Age").limit(20)
    for value in (0, 1, 0, 1, 1, 0):
        got = score_external(rows, constant(value), features=["Age"])
        assert {r["prediction"] for r in got.collect()} == {value}


def test_a_python_model_raises_the_rules_alerts(spark):
    log = heartbeat_log(spark, folder("sf0.001"))
    positive = lambda df: {tuple(r) for r in df.where("prediction = 1").select("partition", "offset").collect()}
    assert positive(detect(log, PythonModel(LinearRule))) == positive(detect(log)) != set()


def test_large_vocabulary_is_joined(spark):
    table = spark.range(12_000).select(F.lit("Sex").alias("field"), F.concat(F.lit("v"), "id").alias("value"), F.col("id").cast("int").alias("code"))
    rows = spark.createDataFrame([("v11999",), ("other",), (None,)], "Sex string")
    got = {r["Sex"]: r["Sex_code"] for r in add_codes(rows, LearnedVocabulary(table, ["Sex"]), "_code").collect()}
    assert got == {"v11999": 11_999, "other": None, None: None}


def test_table_survives_a_first_write_that_died(spark, scratch):
    os.makedirs(f"{scratch}/alerts/_temporary/0")
    table = AppendOnceTable(spark, f"{scratch}/alerts", ["partition", "offset"])
    rows = spark.createDataFrame([(0, 1, "a"), (0, 2, "b")], "partition int, offset long, x string")
    for _ in range(2):
        table.insert_new(rows)
    assert table.read(rows.schema).count() == 2


def test_metrics_count_each_record_once_and_an_empty_log_gives_no_alerts(spark, scratch):
    records = heartbeat_log(spark, folder("sf0.001"))
    records.write.parquet(f"{scratch}/in/heartbeat_log.parquet")
    query = detection_stream(spark, log_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/cp", dry_run_factory("a"), once=True)
    query.awaitTermination()
    seen = sum(p.observedMetrics["detection_counts"]["records"] for p in query.recentProgress if "detection_counts" in p.observedMetrics)
    assert seen == records.where("topic = 'heartbeat'").count()
    spark.createDataFrame([], LOG_SCHEMA).write.parquet(f"{scratch}/none/heartbeat_log.parquet")
    assert streams.detect_alerts_stream(spark, f"{scratch}/none").count() == 0


def test_application_starts_as_a_script(scratch):
    command = [sys.executable, os.path.join(REPO, "run_stream.py"), "monitor", "--source", folder("sf0.001"), "--sink", scratch]
    done = subprocess.run([*command, "--checkpoint", f"{scratch}/cp", "--once", "--master", "local[2]"], capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    # Executors print the rows, which Spark passes to the error stream.
    topics = pq.read_table(f"{folder('sf0.001')}/heartbeat_log.parquet", columns=["topic"])["topic"].to_pylist()
    assert sum(line.startswith('{"partition":') for line in done.stderr.splitlines()) == topics.count("heartbeat")


def test_new_fleet_views_follow_from_alerts_and_readings(spark):
    data = folder("odd")
    alerts = [r.asDict() for r in fleet._alerts_with_time(spark, data).collect()]
    windows = fleet.device_alert_rate_windowed(spark, data).collect()
    assert sum(r["alerts"] for r in windows) == 6 * len(alerts)
    last, end = {}, None
    for r in detection.parse_readings(spark, data).collect():
        end = max(end or r["timestamp"], r["timestamp"])
        if r["DEVICE_ID"] is not None:
            last[r["DEVICE_ID"]] = max(last.get(r["DEVICE_ID"], r["timestamp"]), r["timestamp"])
    stale = {d: t for d, t in last.items() if (end - t).total_seconds() > 86_400}
    assert {r["DEVICE_ID"]: r["last_reading"] for r in fleet.stale_devices(spark, data).collect()} == stale

    attempts = [r.asDict() for r in spark.read.parquet(f"{data}/delivery_attempts.parquet").where("topic = 'heartbeat'").collect()]
    receipts = [r.asDict() for r in spark.read.parquet(f"{data}/delivery_receipts.parquet").collect()]
    arrivals, failures = {}, {}
    for a in alerts:
        own = [t for t in attempts if (t["partition"], t["offset"]) == (a["partition"], a["offset"])]
        sent = {t["message_id"] for t in own} - {None}
        times = [r["received_at"] for r in receipts if r["message_id"] in sent and r["token"] == a["DEVICE_ID"]]
        arrivals[a["partition"], a["offset"]] = min(times, default=None)
        if not sent:
            latest = max(own, key=lambda t: (t["attempted_at"], t["attempt_id"]), default={})
            failures[a["partition"], a["offset"]] = (len(own), latest.get("error"))
    assert {(r["partition"], r["offset"]): r["received_at"] for r in fleet.alert_delivery_latency(spark, data).collect()} == arrivals
    due = streams.retry_undelivered_alerts(spark, data).collect()
    assert {(r["partition"], r["offset"]): (r["failed_attempts"], r["last_error"]) for r in due} == failures

import math

import pytest
from pyspark.sql import functions as F

from bruteforce import FIELDS, classify, log_records, score
from conftest import folder
from heartflow.plans import detection

SCALES = ["sf0.001", "odd", "sf0.01"]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.fixture(scope="module", params=SCALES)
def case(request, spark):
    d = folder(request.param)
    return d, log_records(f"{d}/heartbeat_log.parquet")


def test_parse_readings_match_row_by_row(spark, case):
    d, expected = case
    rows = detection.parse_readings(spark, d).collect()
    assert len(rows) == len(expected)
    for r in rows:
        exp = expected[(r["partition"], r["offset"])]["fields"]
        for f in FIELDS:
            assert _same(r[f], exp[f]), (r["partition"], r["offset"], f, r[f], exp[f])


def test_rejected_and_scored_partition_the_records(spark, case):
    d, expected = case
    rejected = {(r["partition"], r["offset"]): r["reason"] for r in detection.rejected_readings(spark, d).collect()}
    scored = {(r["partition"], r["offset"]): r for r in detection.scored_readings(spark, d).collect()}
    assert not set(rejected) & set(scored)
    assert set(rejected) | set(scored) == set(expected)
    for key, rec in expected.items():
        reason, enc = classify(rec)
        if reason:
            assert rejected[key] == reason, key
        else:
            row = scored[key]
            assert row["score"] == pytest.approx(score(enc), abs=1e-9)
            assert row["prediction"] == int(score(enc) > 0)
            for c in ["Sex", "ChestPainType", "RestingECG", "ExerciseAngina", "ST_Slope"]:
                assert row[c] == enc[c]


def test_alerts_are_the_positive_scored_records(spark, case):
    d, expected = case
    alerts = detection.detect_alerts(spark, d).collect()
    want = set()
    for key, rec in expected.items():
        reason, enc = classify(rec)
        if reason is None and score(enc) > 0:
            want.add(key)
    assert {(a["partition"], a["offset"]) for a in alerts} == want
    ids = [a["alert_id"] for a in alerts]
    assert len(set(ids)) == len(ids)
    for a in alerts:
        assert a["prediction"] == 1 and a["Sex"] in ("0", "1") and a["ST_Slope"] in ("0", "1", "2")
        assert a["alert_id"] == f"heartbeat-{a['partition']}-{a['offset']}"


def test_labels_follow_codes(spark):
    d = folder("sf0.01")
    codes = detection.detect_alerts(spark, d).select("alert_id", F.col("Sex").alias("code"))
    labels = detection.alerts_with_labels(spark, d).select("alert_id", F.col("Sex").alias("label"))
    pairs = {(r["code"], r["label"]) for r in codes.join(labels, "alert_id").collect()}
    assert pairs <= {("0", "F"), ("1", "M")}


def test_detection_counts_laws(spark):
    d = folder("odd")
    c = detection.detection_counts(spark, d).first()
    assert c["records"] == c["malformed"] + c["incomplete"] + c["unseen_category"] + c["non_finite"] + c["scored"]
    assert c["alerts"] == detection.detect_alerts(spark, d).count()
    assert c["records"] == detection.parse_readings(spark, d).count()


def test_monitor_keeps_every_landed_row(spark):
    d = folder("odd")
    log = spark.read.parquet(f"{d}/heartbeat_log.parquet").where("topic = 'heartbeat'")
    assert detection.monitor_readings(spark, d).count() == log.count()
    assert "DEVICE_ID" not in detection.monitor_readings(spark, d).columns


def test_json_is_parsed_once(spark):
    plan = detection.detect_alerts(spark, folder("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan

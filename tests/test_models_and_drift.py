"""Detection streams with other models, the notification stream, drift and
baselines, each compared with a batch query or plain Python."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from conftest import folder
from heartflow.plans import detection, fleet, streams, training
from heartflow.operators.alerts import alert_payload
from heartflow.operators.score import PythonModel
from heartflow.schema import FEATURES, NUMERIC
from heartflow.sinks.tables import DailyTable
from heartflow.streaming import jobs


def rows(df):
    return Counter(map(str, df.collect()))


def test_python_model_stream_raises_the_alerts_of_the_fixed_rule(spark):
    found = rows(streams.detect_alerts_python_model_stream(spark, folder("odd")))
    assert found and found == rows(detection.detect_alerts(spark, folder("odd")))


def test_saved_model_stream_equals_batch_detection(spark):
    found = rows(streams.detect_alerts_saved_model_stream(spark, folder("odd")))
    assert found and found == rows(training.detect_alerts_trained_model(spark, folder("odd")))


def test_baseline_is_the_previous_day_of_the_same_device(spark):
    scored = detection.scored_readings(spark, folder("odd")).collect()
    by_device = defaultdict(list)
    for r in scored:
        by_device[r.DEVICE_ID].append(r)
    found = {(r.partition, r.offset): r for r in fleet.device_baseline_deviation(spark, folder("odd")).collect()}
    assert len(found) == len(scored)
    for r in scored:
        ages = [((r.timestamp - o.timestamp).total_seconds(), o.MaxHR) for o in by_device[r.DEVICE_ID]]
        before = [hr for age, hr in ages if 0 < age <= 86400]
        got = found[r.partition, r.offset]
        assert got.baseline_readings == len(before)
        if before:
            assert got.deviation == pytest.approx(r.MaxHR - sum(before) / len(before))
        else:
            assert got.baseline_max_hr is None and got.deviation is None


def test_drift_equals_plain_python(spark):
    live = detection.parse_readings(spark, folder("odd")).toPandas().to_dict("list")
    trained = pq.read_table(f"{folder('odd')}/labeled_readings.parquet").to_pydict()

    def values(side, name):
        kept = [v for v in side[name] if v is not None and v == v and v not in (float("inf"), float("-inf"))]
        return ["ST" if name == "RestingECG" and v == "Abnormal" else v for v in kept]

    found = {r.feature: r for r in training.feature_drift(spark, folder("odd")).collect()}
    assert sorted(found) == sorted(FEATURES)
    for name in FEATURES:
        a, b = values(live, name), values(trained, name)
        ca, cb = Counter(a), Counter(b)
        if name in NUMERIC:
            x = y = drift = 0
            for v in sorted({*a, *b}):
                x, y = x + ca[v], y + cb[v]
                drift = max(drift, abs(x / len(a) - y / len(b)))
        else:
            drift = sum(abs(ca[v] / len(a) - cb[v] / len(b)) for v in {*a, *b}) / 2
        assert (found[name].live_values, found[name].training_values) == (len(a), len(b))
        assert found[name].drift == pytest.approx(drift)


def test_python_models_see_each_reading_once(spark):
    scored = detection.detect(detection.heartbeat_log(spark, folder("sf0.001")), PythonModel(training.fixed_rule_predictor))
    plan = alert_payload(scored)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_saved_training_is_loaded_by_the_detection_job(spark, scratch):
    jobs.main(["train", "--source", folder("sf0.001"), "--sink", f"{scratch}/model", "--checkpoint", f"{scratch}/none"])
    arguments = ["--source", folder("sf0.001"), "--sink", f"{scratch}/out", "--checkpoint", f"{scratch}/cp"]
    jobs.main(["detect", *arguments, "--model", f"{scratch}/model", "--once"])
    want = training.detect_alerts_trained_model(spark, folder("sf0.001"))
    got = DailyTable(spark, f"{scratch}/out/alerts", jobs.POSITION_KEYS).read().select(want.columns)
    assert got.count() and not got.exceptAll(want).count() and not want.exceptAll(got).count()

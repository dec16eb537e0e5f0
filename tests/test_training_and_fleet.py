from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bruteforce import classify, log_records
from conftest import folder
from heartflow.plans import fleet, logs, training
from heartflow.schema import FEATURES


def test_logistic_coefficients_match_newton_solution(spark):
    d = folder("sf0.01")
    got = {r["feature"]: r["coefficient"] for r in training.train_logistic_coefficients(spark, d).collect()}
    vocab = {}
    for r in training.fit_encoders(spark, d).collect():
        vocab.setdefault(r["field"], {})[r["value"]] = r["code"]
    rows = pq.read_table(f"{d}/labeled_readings.parquet").to_pylist()
    xs, ys = [], []
    for r in rows:
        if r["HeartDisease"] is None or any(r[f] is None for f in FEATURES) or not np.isfinite(r["Oldpeak"]):
            continue
        if r["sample_id"] % 5 == 0:
            continue
        if r["RestingECG"] == "Abnormal":
            r["RestingECG"] = "ST"
        xs.append([vocab[f][r[f]] if f in vocab else float(r[f]) for f in FEATURES])
        ys.append(2 * r["HeartDisease"] - 1)
    x, y = np.array(xs, dtype=float), np.array(ys, dtype=float)
    sd = x.std(axis=0)
    x = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    a = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(a.shape[1])
    pen = np.full(a.shape[1], 0.01)
    pen[-1] = 0.0
    for _ in range(50):
        z = y * (a @ w)
        p = 1 / (1 + np.exp(z))
        grad = -(a.T @ (y * p)) / len(y) + pen * w
        hess = (a.T * (p * (1 - p))) @ a / len(y) + np.diag(pen)
        w -= np.linalg.solve(hess, grad)
    want = dict(zip(FEATURES + ["(intercept)"], w))
    for k, v in want.items():
        assert abs(got[k] - v) <= max(1e-4, 1e-3 * abs(v)), (k, got[k], v)


def test_encoders_number_sorted_values(spark):
    rows = training.fit_encoders(spark, folder("odd")).collect()
    by_field = {}
    for r in rows:
        by_field.setdefault(r["field"], []).append((r["code"], r["value"]))
    for field, items in by_field.items():
        items.sort()
        assert [c for c, _ in items] == list(range(len(items)))
        values = [v for _, v in items]
        assert values == sorted(values)
        assert "Abnormal" not in values


def test_trained_model_beats_the_floor_and_survives_save(spark):
    d = folder("sf0.01")
    labels = spark.read.parquet(f"{d}/labeled_readings.parquet").select("sample_id", "HeartDisease")
    first = training.train_heart_model(spark, d)
    acc = first.join(labels, "sample_id").select(F.avg((F.col("prediction") == F.col("HeartDisease")).cast("double"))).first()[0]
    assert acc >= 0.7
    again = training.score_with_saved_model(spark, d)
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0


def test_external_predictor_equals_the_rule(spark):
    d = folder("odd")
    ext = training.score_external_predictor(spark, d).withColumnRenamed("prediction", "p")
    from heartflow.plans import detection

    joined = detection.scored_readings(spark, d).join(ext, ["partition", "offset"])
    assert joined.count() == detection.scored_readings(spark, d).count()
    assert joined.where("p != prediction").count() == 0


def test_alert_intervals_and_late_records_match_plain_python(spark):
    d = folder("odd")
    recs = log_records(f"{d}/heartbeat_log.parquet")
    from bruteforce import score

    alerts = []
    for (p, o), rec in recs.items():
        reason, enc = classify(rec)
        if reason is None and score(enc) > 0:
            alerts.append((rec["fields"]["DEVICE_ID"], rec["timestamp"], o, p))
    alerts.sort()
    want = {}
    for i, (dev, ts, o, p) in enumerate(alerts):
        prev = alerts[i - 1] if i and alerts[i - 1][0] == dev else None
        want[(p, o)] = prev[1].replace(tzinfo=None) if prev else None
    got = {(r["partition"], r["offset"]): r["previous_timestamp"] for r in fleet.alert_intervals(spark, d).collect()}
    assert got == want

    by_part = {}
    for (p, o), rec in recs.items():
        by_part.setdefault(p, []).append((o, rec["timestamp"]))
    late = {}
    for p, items in by_part.items():
        best = None
        for o, ts in sorted(items):
            if best is not None and ts < best:
                late[(p, o)] = (best - ts) // timedelta(microseconds=1)
            best = ts if best is None else max(best, ts)
    got = {(r["partition"], r["offset"]): r["lateness_us"] for r in logs.out_of_order_records(spark, d).collect()}
    assert got == late


def test_approximate_views_hold_their_bounds(spark):
    d = folder("sf0.01")
    exact = {r["day"]: r["devices"] for r in fleet.active_devices_daily(spark, d).collect()}
    for r in fleet.distinct_devices_daily_approx(spark, d).collect():
        assert abs(r["devices_estimate"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]
    scored = fleet._scored(spark, d).withColumn("day", F.to_date("timestamp")).select("day", "RestingBP", "MaxHR").collect()
    per_day = {}
    for r in scored:
        per_day.setdefault(r["day"], []).append(r)
    for q in fleet.vitals_quantiles_daily_approx(spark, d).collect():
        rows = per_day[q["day"]]
        n = len(rows)
        for col, got, level in [("RestingBP", q["resting_bp_p50"], 0.5), ("MaxHR", q["max_hr_p95"], 0.95)]:
            values = sorted(r[col] for r in rows)
            lo, hi = values.index(got), n - values[::-1].index(got) - 1
            assert got in values and min(abs(lo + 1 - level * n), abs(hi + 1 - level * n)) <= 0.01 * n + 1 or lo <= level * n <= hi + 1
    heavy = fleet.heavy_hitter_devices_approx(spark, d).collect()
    total = fleet._readings(spark, d).select("partition", "offset").distinct().count()
    assert heavy and all(r["records_estimate"] >= 0.009 * total for r in heavy)

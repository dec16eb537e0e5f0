"""Contents of the fleet, request and training-set views, each worked out again
in plain Python from the parsed records."""

import json
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from bruteforce import FIELDS, VOCAB, classify, log_records, score
from conftest import folder
from heartflow.plans import fleet, logs, training

ODD = folder("odd")


def plain(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def counted(rows) -> Counter:
    """Rows with how often each occurs; floats to nine digits."""
    return Counter(tuple(map(plain, row)) for row in rows)


def check(df: DataFrame, want) -> None:
    want = counted(want)
    assert want, "the tables hold no case of this view"
    assert counted(df.collect()) == want


def mean(values):
    return sum(values) / len(values) if values else None


@pytest.fixture(scope="module")
def records():
    """Every heartbeat record with its outcome: ``reason``, ``codes``, ``alert``."""
    out = []
    for (partition, offset), record in log_records(f"{ODD}/heartbeat_log.parquet").items():
        reason, codes = classify(record)
        out.append({
            **record["fields"], "partition": partition, "offset": offset, "time": record["timestamp"].replace(tzinfo=None),
            "reason": reason, "codes": codes, "alert": reason is None and score(codes) > 0,
        })
    return out


def grouped(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


def of_devices(records):
    return [r for r in records if r["DEVICE_ID"] is not None]


def alerts(records):
    return [r for r in records if r["alert"]]


def scored(records):
    return [r for r in records if r["reason"] is None]


def test_category_value_counts(spark, records):
    check(fleet.category_value_counts(spark, ODD), [(*k, n) for k, n in Counter((f, r[f]) for r in records for f in VOCAB).items()])


def test_unseen_category_values(spark, records):
    unseen = Counter()
    for r in records:
        if r["reason"] in ("malformed", "incomplete"):
            continue
        for field, known in VOCAB.items():
            value = "ST" if field == "RestingECG" and r[field] == "Abnormal" else r[field]
            if value not in known:
                unseen[field, value] += 1
    check(fleet.unseen_category_values(spark, ODD), [(*k, n) for k, n in unseen.items()])


def test_device_quality_report(spark, records):
    want = []
    for device, rows in grouped(of_devices(records), lambda r: r["DEVICE_ID"]):
        reasons = Counter(r["reason"] for r in rows)
        parts = [reasons[k] for k in ("incomplete", "unseen_category", "non_finite", None)]
        want.append((device, len(rows), *parts, len(alerts(rows))))
    check(fleet.device_quality_report(spark, ODD), want)


def test_feature_summary_by_prediction(spark, records):
    fields = ("RestingBP", "Cholesterol", "MaxHR", "Oldpeak")
    groups = grouped(scored(records), lambda r: int(r["alert"]))
    check(
        fleet.feature_summary_by_prediction(spark, ODD),
        [(p, len(rows), *(mean([float(r[f]) for r in rows]) for f in fields)) for p, rows in groups],
    )


def test_latest_alert_is_by_time_then_offset_then_partition(spark, records):
    want = []
    for device, rows in grouped(alerts(records), lambda r: r["DEVICE_ID"]):
        last = max(rows, key=lambda r: (r["time"], r["offset"], r["partition"]))
        want.append((device, *(last[c] for c in ("time", "partition", "offset", "RestingBP", "MaxHR", "Oldpeak"))))
    check(fleet.latest_alert(spark, ODD).select("DEVICE_ID", "timestamp", "partition", "offset", "RestingBP", "MaxHR", "Oldpeak"), want)


def test_alerts_per_device_and_top_devices(spark, records):
    groups = grouped(alerts(records), lambda r: r["DEVICE_ID"])
    want = [(d, len(rows), min(r["time"] for r in rows), max(r["time"] for r in rows)) for d, rows in groups]
    check(fleet.alerts_per_device(spark, ODD), want)
    first = sorted(want, key=lambda w: (-w[1], w[0]))[:20]
    check(fleet.top_alert_devices(spark, ODD), [(i + 1, d, n) for i, (d, n, *_) in enumerate(first)])


def test_alerts_hourly(spark, records):
    groups = grouped(scored(records), lambda r: r["time"].replace(minute=0, second=0, microsecond=0))
    check(fleet.alerts_hourly(spark, ODD), [(h, len(rows), len(alerts(rows)), len(alerts(rows)) / len(rows)) for h, rows in groups])


def test_alerts_by_profile(spark, records):
    groups = grouped(scored(records), lambda r: (r["Sex"], r["Age"] // 10 * 10))
    check(fleet.alerts_by_profile(spark, ODD), [(*k, len(rows), len(alerts(rows)), len(alerts(rows)) / len(rows)) for k, rows in groups])


def test_device_daily_summary(spark, records):
    want = []
    for key, rows in grouped(of_devices(records), lambda r: (r["DEVICE_ID"], r["time"].date())):
        good = scored(rows)
        highest = max((r["RestingBP"] for r in good), default=None)
        want.append((*key, len(rows), len(good), len(alerts(rows)), mean([r["MaxHR"] for r in good]), highest))
    check(fleet.device_daily_summary(spark, ODD), want)


def test_active_and_new_devices_daily(spark, records):
    days = grouped(records, lambda r: r["time"].date())
    check(fleet.active_devices_daily(spark, ODD), [(d, len(rows), len({r["DEVICE_ID"] for r in rows} - {None})) for d, rows in days])
    devices = grouped(of_devices(records), lambda r: r["DEVICE_ID"])
    check(fleet.new_devices_daily(spark, ODD), Counter(min(r["time"] for r in rows).date() for _, rows in devices).items())


def test_median_heart_rate_is_near_the_middle(spark, records):
    got = {r["DEVICE_ID"]: r for r in fleet.device_max_hr_median_approx(spark, ODD).collect()}
    groups = dict(grouped(scored(records), lambda r: r["DEVICE_ID"]))
    assert got.keys() == groups.keys()
    for device, rows in groups.items():
        rates = sorted(r["MaxHR"] for r in rows)
        middle = rates[max(0, len(rates) // 2 - 1) : len(rates) // 2 + 1]
        assert got[device]["readings"] == len(rates)
        assert middle[0] <= got[device]["max_hr_median"] <= middle[-1]


def test_key_device_mismatch_counts(spark, records):
    rows = pq.read_table(f"{ODD}/heartbeat_log.parquet", columns=["topic", "partition", "offset", "key"]).to_pylist()
    keys = {(r["partition"], r["offset"]): r["key"] for r in rows if r["topic"] == "heartbeat"}
    kinds = Counter()
    for r in records:
        key, device = keys[r["partition"], r["offset"]], r["DEVICE_ID"]
        if key is None:
            kinds["no_key"] += 1
        elif device is None:
            kinds["no_device"] += 1
        elif key == device.encode():
            kinds["match"] += 1
        else:
            kinds["constant" if key == b"device_id" else "other"] += 1
    check(logs.key_device_mismatch_counts(spark, ODD), kinds.items())


def test_training_set_profile(spark):
    table = pq.read_table(f"{ODD}/labeled_readings.parquet").to_pydict()
    names = [f for f in FIELDS if f in table] + ["HeartDisease"]
    check(
        training.training_set_profile(spark, ODD),
        [(c, len(table[c]), table[c].count(None), len(set(table[c]) - {None})) for c in names],
    )

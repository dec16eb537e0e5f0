"""Thinned-out alerts, against a plain loop over each device's alerts."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from bruteforce import classify, log_records, score
from conftest import folder
from heartflow.operators.throttle import throttle
from heartflow.plans import fleet

HOUR = timedelta(hours=1)


def thinned(events):
    """``(device, time, offset, partition)`` that pass, with those held back."""
    by_device = defaultdict(list)
    for device, *place in events:
        by_device[device].append(tuple(place))
    out = {}
    for device, places in by_device.items():
        last = None
        for place in sorted(places):
            if last is None or place[0] >= last[0] + HOUR:
                last = place
                out[(device, *last)] = 0
            else:
                out[(device, *last)] += 1
    return out


def test_alerts_equal_a_plain_loop(spark):
    alerts = []
    for (partition, offset), record in log_records(f"{folder('odd')}/heartbeat_log.parquet").items():
        reason, codes = classify(record)
        if reason is None and score(codes) > 0:
            alerts.append((record["fields"]["DEVICE_ID"], record["timestamp"].replace(tzinfo=None), offset, partition))
    rows = fleet.throttle_alerts(spark, folder("odd")).collect()
    assert {(r["DEVICE_ID"], r["timestamp"], r["offset"], r["partition"]): r["held_back"] for r in rows} == thinned(alerts)
    assert len(rows) + sum(r["held_back"] for r in rows) == len(alerts)
    assert all(r["alert_id"] == f"heartbeat-{r['partition']}-{r['offset']}" for r in rows)


def test_busy_devices_gaps_and_equal_times(spark):
    draw, start = random.Random(2), datetime(2026, 3, 2)
    minutes = [draw.randrange(0, 60 * 24 * 6) for _ in range(1500)] + [0, 0, 60, 60, 119, 120, 121, 60 * 24 * 30]
    events = [("busy", start + timedelta(minutes=m), n, n % 3) for n, m in enumerate(minutes)]
    events += [(f"d{n % 40}", start + timedelta(minutes=draw.randrange(0, 3000)), 10_000 + n, 0) for n in range(200)]
    df = spark.createDataFrame([*events, (None, start, 1, 1)], "device string, at timestamp, offset long, partition int")
    rows = throttle(df, "device", "at", ["offset", "partition"], 3_600_000_000).collect()
    assert {tuple(r)[:-1]: r["held_back"] for r in rows} == thinned(events)
    assert throttle(df.limit(0), "device", "at", ["offset", "partition"], 3_600_000_000).collect() == []

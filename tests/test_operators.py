import math
import random

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from heartflow.operators.parse import parse_payload
from heartflow.operators.sequence import max_before, previous_in_order
from heartflow.schema import READING_SCHEMA
from heartflow.sinks.delivery import deliver

# Readings made up for these tests: each case changes one thing in a
# valid record.
GOOD = '{"Age":45,"Sex":"M","ChestPainType":"ATA","RestingBP":120,"Cholesterol":200,"FastingBS":0,"RestingECG":"Normal","MaxHR":150,"ExerciseAngina":"N","Oldpeak":1.1,"ST_Slope":"Up","DEVICE_ID":"dev-0"}'


def _parse(spark, values):
    rows = [Row(partition=0, offset=i, value=v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, value binary")
    out = parse_payload(df, keep=("offset",)).orderBy("offset").collect()
    return out


def test_parse_edge_cases(spark):
    cases = [
        GOOD,
        GOOD.replace('"Age":45', '"Age":"45"'),
        GOOD.replace('"Age":45', '"Age":45.0'),
        GOOD.replace('"Age":45', '"Age":3000000000'),
        GOOD.replace('"Age":45', '"age":45'),
        GOOD.replace('"Age":45', '"Age":45,"Age":46'),
        GOOD.replace('"Sex":"M"', '"Sex":1'),
        GOOD.replace('"Oldpeak":1.1', '"Oldpeak":"1.5"'),
        GOOD.replace('"Oldpeak":1.1', '"Oldpeak":NaN'),
        GOOD.replace('"Oldpeak":1.1', '"Oldpeak":Infinity'),
        GOOD.replace('"', "'"),
        "[" + GOOD + "]",
        GOOD[:40],
        "{}",
        "null",
        "reading unavailable",
        "",
        '{"Oldpeak":"x"}',
    ]
    values = [c.encode() for c in cases] + [None, b'{"Age":52,\xff\xfe"Sex":"F"}']
    out = _parse(spark, values)
    assert out[0]["Age"] == 45 and out[0]["Oldpeak"] == pytest.approx(1.1, rel=1e-7) and not out[0]["malformed"]
    assert [out[i]["Age"] for i in (1, 2, 3, 4)] == [None] * 4
    assert out[5]["Age"] == 46
    assert out[6]["Sex"] == "1"
    assert out[7]["Oldpeak"] is None
    assert math.isnan(out[8]["Oldpeak"]) and math.isinf(out[9]["Oldpeak"])
    assert out[10]["Age"] == 45 and not out[10]["malformed"]
    assert [out[i]["malformed"] for i in range(11, 20)] == [True, True, False, True, True, True, False, True, True]
    assert out[13]["Age"] is None  # '{}' is an object with no known fields
    assert out[17]["Oldpeak"] is None and not out[17]["malformed"]
    for i in (11, 12, 14, 15, 16, 18, 19):
        assert all(out[i][f] is None for f in READING_SCHEMA.fieldNames())


def test_previous_in_order_matches_a_plain_sort(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        dev = "hot" if rng.random() < 0.4 else f"d{rng.randint(0, 30)}"
        rows.append((dev, rng.randint(0, 5000), i % 3, i))
    df = spark.createDataFrame(rows, "dev string, ts bigint, part int, off bigint")
    got = previous_in_order(df, ["dev"], ["ts", "off", "part"], "ts", F.floor(F.col("ts") / 50), "prev").collect()
    got = {(r["part"], r["off"]): r["prev"] for r in got}
    by_dev = {}
    for dev, ts, part, off in rows:
        by_dev.setdefault(dev, []).append((ts, off, part))
    want = {}
    for items in by_dev.values():
        items.sort()
        for j, (ts, off, part) in enumerate(items):
            want[(part, off)] = items[j - 1][0] if j else None
    assert got == want


def test_max_before_matches_a_running_max(spark):
    rng = random.Random(5)
    rows = [(p, off, rng.randint(0, 10_000)) for p in range(3) for off in rng.sample(range(5000), 800)]
    df = spark.createDataFrame(rows, "p int, off bigint, v bigint")
    got = {(r["p"], r["off"]): r["m"] for r in max_before(df, ["p"], "off", "v", 97, "m").collect()}
    want = {}
    for p in range(3):
        best = None
        for _, off, v in sorted(r for r in rows if r[0] == p):
            want[(p, off)] = best
            best = v if best is None else max(best, v)
    assert got == want


def test_delivery_logs_every_outcome(spark):
    class FlakyTransport:
        def send(self, payload, key):
            if key.endswith("3"):
                raise TimeoutError("no answer")
            return f"id-{key}"

    def _flaky():
        return FlakyTransport()

    df = spark.createDataFrame([(str(i), '{"a": %d}' % i) for i in range(40)], "id string, body string").repartition(4)
    out = {r["id"]: r for r in deliver(df, "id", "body", _flaky, "alert_post").collect()}
    assert len(out) == 40
    for k, r in out.items():
        if k.endswith("3"):
            assert r["status"] == "failed" and r["message_id"] is None and "TimeoutError" in r["error"]
        else:
            assert r["status"] == "sent" and r["message_id"] == f"id-{k}"

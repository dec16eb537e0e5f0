"""Groups of linked tokens against a plain search."""

import random

from conftest import folder
from heartflow.operators.linking import linked_groups
from heartflow.plans import detection, fleet


def groups(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    tops = {}
    for start in sorted(near):
        ready = [start]
        while ready:
            node = ready.pop()
            if node not in tops:
                tops[node] = start
                ready += near[node]
    return tops


def test_groups_equal_a_plain_search(spark):
    draw = random.Random(3)
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(200)]
    star = [("hub", f"s{i}") for i in range(500)]
    loose = [(f"x{draw.randrange(300)}", f"x{draw.randrange(300)}") for _ in range(150)]
    links = [(a, b) for a, b in chain + star + loose + star[:9] if a != b]
    found = linked_groups(spark.createDataFrame([*links, ("alone", "alone")], "a string, b string")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.top for r in found} == groups(links)
    assert linked_groups(spark.createDataFrame([], "a string, b string")).count() == 0


def test_tokens_of_a_phone(spark):
    data = folder("odd")
    device = {(r.partition, r.offset): r.DEVICE_ID for r in detection.parse_readings(spark, data).collect()}
    receipts = spark.read.parquet(f"{data}/delivery_receipts.parquet").collect()
    messages = {}
    for r in receipts:
        messages.setdefault(r.message_id, set()).add(r.token)
    for r in spark.read.parquet(f"{data}/delivery_attempts.parquet").where("topic = 'heartbeat' and message_id is not null").collect():
        messages.setdefault(r.message_id, set()).update({device.get((r.partition, r.offset))} - {None})
    phones = groups([(min(tokens), t) for tokens in messages.values() for t in tokens])
    every = {*device.values(), *(r.token for r in receipts)} - {None}
    found = fleet.link_renewed_tokens(spark, data).collect()
    assert len(found) == len(every)
    assert {r.token: r.phone for r in found} == {t: phones.get(t, t) for t in every}

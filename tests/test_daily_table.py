"""The alerts table in files by day, and merging its small files."""

import os
from collections import Counter

from conftest import folder
from heartflow.plans import fleet, streams
from heartflow.sinks.tables import DailyTable

SCHEMA = "partition int, offset long, text string, day date"


def stored_files(path):
    return {f"data/{os.path.relpath(os.path.join(d, f), path + '/data')}" for d, _, names in os.walk(f"{path}/data") for f in names if f.endswith(".parquet")}


def content(table):
    return sorted(map(tuple, table.read().collect()))


def test_merging_keeps_every_row_once_and_replays_add_nothing(spark, scratch):
    path = f"{scratch}/alerts"
    table = DailyTable(spark, path, ["partition", "offset"])
    assert table.compact() is None and table.read() is None and table.days().count() == 0
    batches = []
    for b in range(5):
        rows = [(i % 2, 100 * b + i, os.urandom(40).hex()) for i in range(40)]
        days = spark.createDataFrame([(*r, None) for r in rows + rows[:3]], SCHEMA).selectExpr(
            "partition", "offset", "text", "date_add(date'2026-03-02', int(offset % 3)) day"
        )
        batches.append((rows, days))
        table.insert_new(days, "day")
    want = sorted(r for rows, _ in batches for r in rows)
    assert content(table) == want
    assert all(r.files >= 5 for r in table.days().collect())
    assert table.compact() == 5
    assert content(table) == want == content(DailyTable(spark, path, ["partition", "offset"]))
    assert [(r.rows, r.files) for r in table.days().orderBy("day").collect()] == [(n, 1) for _, n in sorted(Counter(o % 3 for _, o, _ in want).items())]
    # A batch written before the merge comes again; nothing is left to merge.
    assert table.insert_new(batches[0][1], "day") is None
    assert table.insert_new(batches[0][1].limit(0), "day") is None
    assert table.compact() is None
    table.expire(keep=1)
    assert stored_files(path) == {name for own in table.version(5)["files"].values() for name, _ in own}
    assert content(table) == want


def test_a_batch_adds_one_file_for_each_day(spark, scratch):
    table = DailyTable(spark, f"{scratch}/alerts", ["partition", "offset"])
    rows = spark.range(0, 4000, 1, 8).selectExpr("int(id % 4) partition", "id offset", "string(id) text", "date_add(date'2026-03-02', int(id % 5)) day")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    # Small partitions stay apart, as in a micro-batch.
    spark.conf.set(coalesce, "false")
    try:
        table.insert_new(rows, "day")
    finally:
        spark.conf.set(coalesce, before)
    assert [(r.rows, r.files) for r in table.days().collect()] == [(800, 1)] * 5


def test_large_files_stay_as_they_are(spark, scratch):
    table = DailyTable(spark, f"{scratch}/alerts", ["partition", "offset"])
    day = "date'2026-03-02' day"
    for start, rows in ((0, 4000), (4000, 20), (5000, 20)):
        table.insert_new(spark.range(start, start + rows, 1, 1).selectExpr("0 partition", "id offset", "sha2(string(id), 256) text", day).coalesce(1), "day")
    before = dict(map(tuple, table.version(2)["files"]["2026-03-02"]))
    size = max(before.values())
    large = {name for name, n in before.items() if n >= size}
    assert len(large) == 1 and len(before) == 3
    assert table.compact(size) == 3
    after = {name: n for name, n in table.version(3)["files"]["2026-03-02"]}
    assert large <= after.keys() and len(after) == 2
    assert table.read().count() == 4040


def test_alerts_of_a_compacted_stream(spark):
    found = {r.day: (r.alerts, r.files) for r in streams.compact_alerts_table(spark, folder("odd")).collect()}
    alerts = Counter(r.timestamp.date() for r in fleet._alerts_with_time(spark, folder("odd")).select("timestamp").collect())
    assert found == {day: (n, 1) for day, n in alerts.items()}

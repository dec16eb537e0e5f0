"""Versions of the status tables, one for each day that changes them."""

from collections import defaultdict
from functools import reduce

from conftest import folder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heartflow.functions.time import utc_date
from heartflow.plans import fleet


def test_sizes_of_every_version(spark):
    rows = defaultdict(list)
    for r in fleet.snapshot_table_size(spark, folder("odd")).orderBy("table_name", "day").collect():
        rows[r["table_name"]].append(r)
    for name, query in {"latest_reading": fleet.latest_reading, "latest_alert": fleet.latest_alert}.items():
        versions = rows[name]
        assert [r["rows"] for r in versions] == sorted(r["rows"] for r in versions)
        assert versions[-1]["rows"] == query(spark, folder("odd")).count()
        assert all(0 <= r["own_bytes"] <= r["bytes"] and r["bytes"] > 0 for r in versions)


def test_three_versions_stay(spark):
    rows = fleet.expire_table_versions(spark, folder("odd")).orderBy("table_name", "day").collect()
    for name, query in {"latest_reading": fleet.latest_reading, "latest_alert": fleet.latest_alert}.items():
        versions = [r for r in rows if r["table_name"] == name]
        assert [r["kept"] for r in versions] == [False] * (len(versions) - 3) + [True] * 3
        assert [r["rows"] is None for r in versions] == [not r["kept"] for r in versions]
        assert versions[-1]["rows"] == query(spark, folder("odd")).count()


def test_daily_updates_come_from_one_pass_over_the_log(spark, monkeypatch):
    reads, updates, log = [], defaultdict(list), fleet.heartbeat_log
    monkeypatch.setattr(fleet, "heartbeat_log", lambda *a: reads.append(a) or log(*a))
    monkeypatch.setattr(fleet.VersionedTable, "upsert", lambda table, batch, newer_by: updates[table].append(batch))
    tables = fleet._status_by_day(spark, folder("odd"))
    assert len(reads) == 1
    sources = {"latest_reading": (fleet._readings, fleet.READING_STATUS), "latest_alert": (fleet._alerts_with_time, fleet.ALERT_STATUS)}
    for name, (source, columns) in sources.items():
        by_day = source(spark, folder("odd")).withColumn("day", utc_date(F.col("timestamp")))
        want = fleet.latest_by(by_day, fleet.DEVICE_ID, fleet.ORDER, columns, ["day"]).drop("day")
        got = reduce(DataFrame.unionByName, updates[tables[name][0]]).select(want.columns)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))

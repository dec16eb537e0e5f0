"""Tables in buckets and versions."""

import os

from heartflow.sinks.tables import VersionedTable

SCHEMA = "device string, at long, value string"


def content(df):
    return sorted(map(tuple, df.collect()))


def stored_files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(f"{path}/data") for f in names if f.endswith(".parquet")}


def test_an_update_rewrites_only_the_buckets_it_changes(spark, scratch):
    path = f"{scratch}/status"
    table = VersionedTable(spark, path, ["device"], buckets=8)
    rows = {f"d{i}": (f"d{i}", 1, "a") for i in range(100)}
    assert table.upsert(spark.createDataFrame(list(rows.values()), SCHEMA), newer_by=["at"]) == 0
    before = stored_files(path)
    one = spark.createDataFrame([("d7", 2, "b"), ("d8", 0, "late"), ("d9", 1, "a")], SCHEMA)
    assert table.upsert(one, newer_by=["at"]) == 1
    assert len(stored_files(path) - before) == 1
    assert content(table.read()) == sorted((rows | {"d7": ("d7", 2, "b")}).values())
    assert content(table.read(0)) == sorted(rows.values())
    # A replay, also by a later run, changes nothing.
    assert VersionedTable(spark, path, ["device"]).upsert(one, newer_by=["at"]) is None
    assert table.versions() == [0, 1]


def test_old_versions_go_with_the_files_only_they_need(spark, scratch):
    path = f"{scratch}/status"
    table = VersionedTable(spark, path, ["device"], buckets=4)
    for n in range(6):
        table.upsert(spark.createDataFrame([(f"d{i}", n, None) for i in range(n, n + 3)], SCHEMA))
    kept = {n: content(table.read(n)) for n in (3, 4, 5)}
    assert table.expire(keep=3) == [0, 1, 2]
    assert table.expire(keep=3) == []
    assert {n: content(table.read(n)) for n in table.versions()} == kept
    needed = {f"{path}/{name}" for n in kept for own in table.version(n)["files"].values() for name, _ in own}
    assert stored_files(path) == needed
    assert table.upsert(spark.createDataFrame([("d0", 9, "x")], SCHEMA)) == 6
    # What an earlier run has written stays.
    assert VersionedTable(spark, path, ["device"]).expire(keep=1) == []
    assert table.versions() == [3, 4, 5, 6]


def test_empty_update(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/status", ["device"])
    assert table.read() is None
    assert table.upsert(spark.createDataFrame([], SCHEMA)) is None
    assert table.versions() == []

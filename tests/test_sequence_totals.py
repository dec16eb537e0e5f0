"""Running totals over keys that are cut into ranges."""

from collections import defaultdict

from heartflow.operators.sequence import totals_before


def test_totals_before_equal_a_loop(spark):
    # Key "a" holds most rows; times repeat, and a null key is a key of its own.
    rows = [("a" if i % 3 else None if i % 2 else "b", i * 7919 % 500 // 3, i % 11) for i in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        frame = spark.createDataFrame(rows, "key string, at int, value int")
        found = totals_before(frame, ["key"], ["at"], ["value"])
        got = sorted(map(str, found.collect()))
        ranges = found.inputFiles()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(ranges) > 2  # key "a" is in several
    at = defaultdict(int)
    for key, when, value in rows:
        at[key, when] += value
    before, so_far = {}, defaultdict(int)
    for key, when in sorted(at, key=lambda k: k[1]):
        before[key, when] = so_far[key]
        so_far[key] += at[key, when]
    want = spark.createDataFrame([(*r, before[r[:2]]) for r in rows], "key string, at int, value int, value_before long")
    assert got == sorted(map(str, want.collect()))
    assert totals_before(frame.limit(0), ["key"], ["at"], ["value"]).count() == 0

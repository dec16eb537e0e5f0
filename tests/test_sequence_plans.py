"""Order-dependent views parse the log once and keep null keys."""

from pyspark.sql import functions as F

from conftest import folder
from heartflow.operators.sequence import max_before, previous_in_order
from heartflow.plans import fleet


def test_alert_intervals_parses_the_log_once(spark):
    intervals = fleet.alert_intervals(spark, folder("sf0.001"))
    intervals.collect()
    # The plan as it ran, without the one that adaptive execution started from.
    plan = intervals._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("from_json") == 1
    assert plan.count("FileScan") == 1


def test_rows_with_a_null_key_follow_each_other_across_blocks(spark):
    rows = [(k, i, 100 - i) for k in (None, "a") for i in (0, 1, 10, 35, 36)]
    df = spark.createDataFrame(rows, "k string, i int, v int")
    before = previous_in_order(df, ["k"], ["i"], "i", F.floor(F.col("i") / 10), "before").collect()
    assert {(r.k, r.i, r.before) for r in before} == {
        (k, *pair) for k in (None, "a") for pair in ((0, None), (1, 0), (10, 1), (35, 10), (36, 35))
    }
    highest = max_before(df, ["k"], "i", "v", 10, "highest").collect()
    assert {(r.k, r.i, r.highest) for r in highest} == {(k, i, None if i == 0 else 100) for k in (None, "a") for i in (0, 1, 10, 35, 36)}

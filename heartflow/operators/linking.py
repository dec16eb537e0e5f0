"""Group things that are linked to each other over any number of steps.

Every node points to the smallest of its neighbours and itself.  These chains are
followed to their ends in doubling steps, each group found so far becomes one node,
and the links left between groups are treated alike.  The number of nodes at least
halves each time, and no group has to fit in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heartflow.sinks.tables import stored


def ends_of_chains(up: DataFrame) -> DataFrame:
    """``node`` and the ``top`` that it reaches; a top points to itself."""
    while True:
        above = up.select(F.col("node").alias("top"), F.col("top").alias("above"))
        up = stored(up.join(above, "top").select("node", F.col("above").alias("top"), (F.col("above") != F.col("top")).alias("moved")), "chains")
        if up.where("moved").isEmpty():
            return up.select("node", "top")


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``top``, the smallest node of its group, for all nodes of
    ``links`` (``a``, ``b``: not null, of one type).  A link of a node to itself
    counts as none; repeated links change nothing."""
    either = F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("near")), F.struct(F.col("b").alias("node"), F.col("a").alias("near")))
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    groups = links.select(F.col("a").alias("node"), F.col("a").alias("top")).limit(0)
    while not links.isEmpty():
        nearest = links.select(F.inline(either)).groupBy("node").agg(F.least("node", F.min("near")).alias("top"))
        tops = ends_of_chains(nearest)
        above = tops.select(F.col("node").alias("top"), F.col("top").alias("above"))
        known = groups.join(above, "top", "left").select("node", F.coalesce("above", "top").alias("top"))
        groups = stored(known.union(tops.join(groups, "node", "left_anti")), "groups")
        for end in ("a", "b"):
            links = links.join(tops.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("top", end)
        links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    return groups

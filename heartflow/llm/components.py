"""Connected components of a graph given as a table of links.

Each round points every node's neighbours to the smallest node near it, first
among larger and then among smaller neighbours, until all point to the
smallest node of their component.  Links, components and nodes stay on the
executors; a node with many links is aggregated before its rows are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heartflow.llm.tables import saved


def _pointed(links: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` as ``b`` and the smallest of ``a`` and its neighbours."""
    least = saved(links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least")), "least")
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of all nodes in ``links``
    (``a``, ``b``, comparable values of one type)."""
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))

    def summary(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    down = saved(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, summary(down)
    while now != before:
        # Every larger neighbour of a node points to the smallest around it.
        large = _pointed(down.select(F.inline(both))).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = saved(large.filter("a != b").distinct(), "links")
        # Every smaller neighbour, and the node itself, point to the smallest.
        small = _pointed(large)
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", F.col("least").alias("b")))
        down = saved(small.filter("a != b").distinct(), "links")
        before, now = now, summary(down)
    roots = down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

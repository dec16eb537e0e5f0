"""Assign documents to shards by a hierarchical weighted hash tree.

The tree has regions, racks and shards.  A document descends level by level:
every child of the current node draws a number from a hash of the child and
the document's key, exponentially distributed with the child's weight as its
rate, and the smallest draw wins.  A child thus wins in proportion to its
weight, and a change of weights moves documents only into or out of the
subtrees whose weights changed.

``Tree.grown`` adds capacity as a subtree of its own.  No existing weight
changes, so documents move only into the new shard.

A null key is a key like any other; null text has no bytes.  Equal rows get
one shard and different slots.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heartflow.sources.tables import read_table

# Slots are numbered bucket by bucket within a shard, so that no task sorts a
# whole shard.  The bucket sizes are shards x BUCKETS rows at most.
BUCKETS = 1024


@dataclass(frozen=True)
class Tree:
    """Weights of shards, by region and rack.  Shards, racks and regions are
    numbered in reading order."""

    regions: tuple[tuple[tuple[float, ...], ...], ...]

    @staticmethod
    def even(regions: int, racks: int, shards: int) -> Tree:
        return Tree((((1.0,) * shards,) * racks,) * regions)

    def grown(self, weight: float = 1.0) -> Tree:
        return Tree((*self.regions, ((weight,),)))

    def levels(self) -> list[list[list[tuple[int, float]]]]:
        """For each level, the children (number, weight) of each parent."""
        racks = [r for region in self.regions for r in region]
        numbers = [iter(range(10**9)) for _ in range(3)]

        def numbered(level: int, groups: list[list[float]]) -> list[list[tuple[int, float]]]:
            return [[(next(numbers[level]), w) for w in group] for group in groups]

        return [
            numbered(0, [[sum(map(sum, region)) for region in self.regions]]),
            numbered(1, [[sum(rack) for rack in region] for region in self.regions]),
            numbered(2, [list(rack) for rack in racks]),
        ]


def draws(key: Column, depth: int) -> Callable[[Column], Column]:
    """The draw of a child for a key; the smallest of its siblings' wins."""

    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(depth), child["node"], key), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["node"].alias("node"))

    return draw


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that a key descends to."""
    node = F.lit(0)
    for depth, parents in enumerate(tree.levels()):
        children = F.array(*[
            F.array(*[F.struct(F.lit(n).alias("node"), F.lit(float(w)).alias("weight")) for n, w in group]) for group in parents
        ])
        node = F.array_min(F.transform(F.element_at(children, node + 1), draws(key, depth)))["node"]
    return node


def assign_shards(docs: DataFrame, tree: Tree, id_col: str = "doc_id", text_col: str = "text", carried: tuple[str, ...] = ()) -> DataFrame:
    """Shard and slot of every document: ``key``, ``size`` (UTF-8 bytes plus an
    eight-byte header), ``text_crc32``, ``shard``, ``slot`` (gapless from 0 in
    each shard) and ``grown_shard``, its shard after one more is added; and the
    ``carried`` columns in a struct ``row``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    placed = docs.select(
        F.col(id_col).alias("key"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"),
    ).select(
        "*",
        shard_of(F.col("key"), tree).alias("shard"),
        shard_of(F.col("key"), tree.grown()).alias("grown_shard"),
        F.pmod(F.xxhash64("key", "text_crc32"), F.lit(BUCKETS)).cast("int").alias("bucket"),
    )
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "bucket")
        .agg(F.count("*").alias("n"))
        .select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    place = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("key", "text_crc32", "size"))
    return (
        placed.withColumn("place", place)
        .join(F.broadcast(starts), ["shard", "bucket"])
        .select("key", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot"), "grown_shard", "row")
    )


#: 24 shards: two regions of three racks with four shards each.
PRODUCTION_TREE = Tree.even(2, 3, 4)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard, slot and shard after growth of every document."""
    return assign_shards(read_table(spark, folder, "documents"), PRODUCTION_TREE).select(
        F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )

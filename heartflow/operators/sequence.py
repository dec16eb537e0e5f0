"""Order-dependent operators that stay parallel under skewed keys.

A plain window partitioned by device (or by log partition) sends every row
of a key to one task.  One device can send a third of all readings, and a
log has only a few partitions, so the operators below split each key into
ordered blocks, work inside blocks with ordinary windows, and stitch the
blocks together through a small per-block summary.  Results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heartflow.sinks.tables import stored


def with_seeds(tagged: DataFrame, seeds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each block's ``_seed`` to its rows.

    The keys are compared null-safely: null is a key like any other, and Spark
    adds no filter to one side only, which would keep the two sides from
    sharing a shuffle.
    """
    names = {k: f"_seed{i}" for i, k in enumerate([*keys, "_block"])}
    seeds = seeds.withColumnsRenamed(names)
    same = [F.col(k).eqNullSafe(F.col(name)) for k, name in names.items()]
    return tagged.join(seeds, same, "left").drop(*names.values())


def previous_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: str,
    block: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the ``carry`` value of the row just before each row in
    its key group, rows ordered by ``order`` (null for a group's first row).

    ``block`` must be non-decreasing in ``order`` within a key (for example
    the hour of a timestamp that leads ``order``).  Rows are windowed per
    (key, block); the last row of each block seeds the first row of the next
    non-empty block.
    """
    keys = list(keys)
    tagged = df.withColumn("_block", block)
    w = Window.partitionBy(*keys, "_block").orderBy(*order)
    tagged = tagged.withColumn("_prev_in_block", F.lag(F.col(carry)).over(w)).withColumn(
        "_first_in_block", F.row_number().over(w) == 1
    )
    # A maximum per block would not need ``df`` free of copies, so Spark would
    # compute ``df`` a second time for it; this reads the rows shuffled above.
    last = tagged.withColumn("_more", F.lead(F.lit(True)).over(w)).where(F.col("_more").isNull())
    w_blocks = Window.partitionBy(*keys).orderBy("_block")
    seeds = last.select(*keys, "_block", F.lag(carry).over(w_blocks).alias("_seed"))
    joined = with_seeds(tagged, seeds, keys)
    prev = F.when(F.col("_first_in_block"), F.col("_seed")).otherwise(F.col("_prev_in_block"))
    return joined.withColumn(out, prev).drop("_block", "_prev_in_block", "_first_in_block", "_seed")


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    block_size: int,
    out: str,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same key with a
    smaller ``order`` (null when there is none).

    ``order`` is a number split into blocks of ``block_size``; each block
    takes a running maximum of its own rows and the maximum of all earlier
    blocks, which a small per-block table supplies.
    """
    keys = list(keys)
    tagged = df.withColumn("_block", F.floor(F.col(order) / F.lit(block_size)))
    w = (
        Window.partitionBy(*keys, "_block")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    tagged = tagged.withColumn("_max_in_block", F.max(value).over(w))
    per_block = tagged.groupBy(*keys, "_block").agg(F.max(value).alias("_block_max"))
    w_blocks = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    seeds = per_block.select(*keys, "_block", F.max("_block_max").over(w_blocks).alias("_seed"))
    joined = with_seeds(tagged, seeds, keys)
    best = F.greatest(F.col("_max_in_block"), F.col("_seed"))
    return joined.withColumn(out, best).drop("_block", "_max_in_block", "_seed")


def totals_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Add ``<value>_before`` for each of ``values``: its sum over the rows of the
    same key that come before the row in ``order`` (0 if there are none).  Rows
    equal in ``order`` are not before each other.

    Spark cuts the rows into ranges of about equal size, whatever the keys, and
    these are the blocks.  They are written once: ranges drawn anew after the loss
    of an executor could differ.
    """
    keys = list(keys)
    ranges = stored(df.repartitionByRange(*keys, *order).withColumn("_block", F.spark_partition_id()), "ranges")
    w = Window.partitionBy(*keys, "_block").orderBy(*order)
    peers = w.rangeBetween(Window.currentRow, Window.currentRow)
    per_block = ranges.groupBy(*keys, "_block").agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    seeds = per_block.select(*keys, "_block", F.struct(*[F.sum(v).over(earlier).alias(v) for v in values]).alias("_seed"))
    inside = ranges.withColumns({f"{v}_before": F.coalesce(F.sum(v).over(w), F.lit(0)) - F.coalesce(F.sum(v).over(peers), F.lit(0)) for v in values})
    whole = {f"{v}_before": F.col(f"{v}_before") + F.coalesce(F.col("_seed")[v], F.lit(0)) for v in values}
    return with_seeds(inside, seeds, keys).withColumns(whole).drop("_block", "_seed")

"""Thin out events that follow each other too closely.

Of the events of one key, in order, the first passes; then the first that comes at
least ``gap`` after it; and so on.  Which events pass depends on all before them,
but no key is worked through in one task: every event points to the one that would
pass next if it passed itself, and these chains are followed in doubling steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heartflow.sinks.tables import stored


def with_next(events: DataFrame, key: str, time: str, order: Sequence[str], gap: int) -> DataFrame:
    """Adds ``_block`` (the event's stretch of time, ``gap`` microseconds long),
    ``_nth`` (its place there), ``_id`` and ``_next``, the id of the first event of
    its key at least ``gap`` after it.

    That event is in the next block or, if no later one is there, the first of a
    block after it.
    """
    at = F.unix_micros(time)
    block = F.floor(at / F.lit(gap))
    place = F.struct(at.alias("at"), *order)
    in_block = Window.partitionBy(key, "_block")
    placed = events.withColumns({"_block": block, "_id": place}).withColumn("_nth", F.row_number().over(in_block.orderBy("_id")))
    # Each event a second time, as a question to the block after its own.
    asked = F.array(
        F.struct(F.col("_block").alias("_seen"), at.alias("_at"), F.lit(1).alias("_event"), F.col("_id").alias("_found")),
        F.struct((F.col("_block") + 1).alias("_seen"), (at + gap).alias("_at"), F.lit(0).alias("_event"), F.lit(None).alias("_found")),
    )
    both = placed.select("*", F.inline(asked))
    # From the last to the first, so that the event seen last is the one after.
    backwards = Window.partitionBy(key, "_seen").orderBy(F.desc("_at"), F.desc("_event"), F.desc("_id"))
    answered = both.withColumn("_next", F.last("_found", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0)))
    blocks = both.groupBy(F.col(key).alias("_key"), F.col("_seen").alias("_of")).agg(F.min("_found").alias("_first"))
    later = Window.partitionBy("_key").orderBy(F.desc("_of")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_key", "_of", F.last("_first", ignorenulls=True).over(later).alias("_later"))
    return (
        answered.filter("_event = 0")
        .join(blocks, (F.col(key) == F.col("_key")) & (F.col("_seen") == F.col("_of")), "left")
        .withColumn("_next", F.coalesce("_next", "_later"))
        .drop("_seen", "_at", "_event", "_found", "_key", "_of", "_later")
    )


def chained(links: DataFrame, starts: DataFrame) -> DataFrame:
    """The ids that the chains of ``links`` (``_id`` to ``_next``) pass from
    ``starts`` on.  Each step doubles the length of the jumps."""
    reached, jumps = starts, links.filter("_next is not null")
    while not jumps.isEmpty():
        reached = stored(reached.union(reached.join(jumps, "_id").select(F.col("_next").alias("_id"))), "throttle_reached")
        farther = jumps.select(F.col("_id").alias("_next"), F.col("_next").alias("_after"))
        jumps = stored(jumps.join(farther, "_next").select("_id", F.col("_after").alias("_next")), "throttle_jumps")
    return reached


def throttle(events: DataFrame, key: str, time: str, order: Sequence[str], gap: int, held_back: str = "held_back") -> DataFrame:
    """The events that pass, each with the number of those held back between it
    and the next that passes.

    ``order`` names the columns that order events of equal ``time`` and tell them
    apart; ``gap`` is in microseconds.  Events without a key are left out.
    """
    linked = stored(with_next(events.filter(F.col(key).isNotNull()), key, time, order, gap), "throttle_events")
    blocks = linked.groupBy(F.col(key).alias("_key"), F.col("_block").alias("_of")).agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    by_block = Window.partitionBy("_key").orderBy("_of")
    before = F.coalesce(F.sum("_n").over(by_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("_n").over(Window.partitionBy("_key"))
    blocks = stored(blocks.select("_key", "_of", "_first", before.alias("_before"), total.alias("_total")), "throttle_blocks")
    passed = chained(linked.select("_id", "_next"), blocks.filter("_before = 0").select(F.col("_first").alias("_id")))
    # At most one event of a block passes, so that a key has few rows from here on.
    rows = linked.join(passed, "_id").join(blocks, (F.col(key) == F.col("_key")) & (F.col("_block") == F.col("_of")))
    place = F.col("_before") + F.col("_nth")
    following = F.lead(place).over(Window.partitionBy(key).orderBy("_block"))
    return rows.withColumn(held_back, F.coalesce(following, F.col("_total") + 1) - place - 1).select(*events.columns, held_back)

"""Render pairs of a preferred and a rejected conversation for training.

Both conversations are turns (``conv_id``, ``turn``, ``role``, ``text``).  The
longest prefix of equal turns is rendered once, as the prompt.  What follows in
each conversation is a completion, in segments that say whether they count for
the loss: an assistant's words and its end mark do, everything else is masked.

A turn reads ``<|role|>text<|end|>``.  In roles and texts, ``<|`` becomes
``<||``, so that no text can imitate a mark, and a rendering can be undone.

Repeated turns of a conversation count once; of different turns with one number,
all stay, ordered by role and text.  A null role or text is empty.  Turns
without ``conv_id`` belong to no conversation and are left out, as are
conversations that lack a partner.  If one conversation is the beginning of the
other, its completion has no segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENTS = "array<struct<text:string,trained:boolean>>"


def turns(conversations: DataFrame, name: str) -> DataFrame:
    """One row per conversation: its turns in order."""
    said = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    ordered = F.array_sort(F.collect_set(said))
    return (
        conversations.filter("conv_id is not null")
        .groupBy("conv_id")
        .agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(name))
    )


def escaped(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def opening(turn: Column) -> Column:
    return F.concat(F.lit("<|"), escaped(turn["role"]), F.lit("|>"))


def closing(turn: Column) -> Column:
    return F.concat(escaped(turn["text"]), F.lit("<|end|>"))


def segments(turn: Column) -> Column:
    """A turn's role mark, always masked, and its words."""
    return F.array(
        F.struct(opening(turn).alias("text"), F.lit(False).alias("trained")),
        F.struct(closing(turn).alias("text"), (turn["role"] == "assistant").alias("trained")),
    )


def format_preferences(preferred: DataFrame, rejected: DataFrame) -> DataFrame:
    """``conv_id``, ``prompt_turns`` (their number), ``prompt``, and ``chosen`` and
    ``rejected``, each an array of segments (``text``, ``trained``)."""
    both = turns(preferred, "a").join(turns(rejected, "b"), "conv_id")
    same = F.transform(F.arrays_zip("a", "b"), lambda pair: pair["a"].eqNullSafe(pair["b"]))
    first_other = F.array_position(same, False)
    both = both.withColumn("prompt_turns", F.when(first_other > 0, first_other - 1).otherwise(F.size("a")).cast("int"))

    def completion(side: str) -> Column:
        rest = F.slice(side, F.col("prompt_turns") + 1, F.size(side))
        return F.flatten(F.transform(rest, segments)).cast(SEGMENTS)

    prompt = F.transform(F.slice("a", F.lit(1), F.col("prompt_turns")), lambda t: F.concat(opening(t), closing(t)))
    return both.select(
        "conv_id", "prompt_turns", F.array_join(prompt, "").alias("prompt"), completion("a").alias("chosen"), completion("b").alias("rejected")
    )

"""From raw documents to training shards, in five stages.

Each stage takes the documents that the one before has kept and returns those
it keeps, with all their columns; the last adds where each is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heartflow.llm import contamination, langid, mixing, sharding, simhash
from heartflow.llm.tables import saved, word_count
from heartflow.sources.tables import read_table

# A text is in no language if none holds this share of its words.
LEAST_SHARE = 0.4


def in_a_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters or without a main language.

    Where the labels are too few to tell languages apart, every document with
    letters stays.
    """
    model = langid.language_model(docs)
    if not model.learned:
        return docs.filter(F.col("text").rlike(langid.LETTER))
    found = langid.identify(docs, model, F.col("text"))
    return found.filter((F.col("lang_pred") != langid.UNDETERMINED) & (F.col("score") >= LEAST_SHARE)).select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark."""
    found = contamination.items_in(F.col("text"), read_table(spark, folder, "benchmark"))
    return docs.filter(F.size(found) == 0)


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draws documents to the standard mixture; one drawn twice is there twice."""
    sized = mixing.sized_documents(docs, word_count(F.col("text")), F.array("source"))
    drawn = mixing.draw_documents(sized, mixing.plan_mixture(sized, mixing.standard_targets))
    return drawn.select("doc", F.explode("lots")).select("doc.*")


def in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places every document in a shard and a slot, which take the place of columns
    of these names."""
    placed = sharding.assign_shards(docs, sharding.PRODUCTION_TREE, carried=tuple(docs.columns))
    others = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*others, "shard", "slot")


STAGES = [
    ("language", in_a_language),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("mixture", mixed_by_source),
    ("shards", in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs

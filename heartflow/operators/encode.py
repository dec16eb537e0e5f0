"""Category aliases and label encoding.

The fixed vocabulary is a handful of labels per field, so it travels inside the
plan as a literal map: no join, no shuffle, and no skew from the few hot labels
every row shares.  A learned vocabulary can grow with the data; it stays a table
and is joined, by whatever join its size suits.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heartflow.schema import CATEGORICAL


class LearnedVocabulary:
    """The codes of categorical fields as a table ``field``, ``value``, ``code``."""

    def __init__(self, table: DataFrame, fields: Sequence[str] = CATEGORICAL):
        self.table = table
        self.fields = list(fields)

    def __iter__(self) -> Iterator[str]:
        return iter(self.fields)

    def __contains__(self, field: str) -> bool:
        return field in self.fields


Vocabulary = Mapping[str, Mapping[str, int]] | LearnedVocabulary


def _literal_map(mapping: Mapping) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def rewrite_aliases(value: Column, aliases: Mapping[str, str]) -> Column:
    """Replace whole values found in ``aliases``; others pass unchanged."""
    out = value
    for old, new in aliases.items():
        out = F.when(value == F.lit(old), F.lit(new)).otherwise(out)
    return out


def code_of(value: Column, mapping: Mapping[str, int]) -> Column:
    """Integer code of ``value`` by exact match, or null when unseen."""
    if not mapping:
        return F.lit(None).cast("int")
    return F.try_element_at(_literal_map(mapping), value).cast("int")


def label_of(code: Column, mapping: Mapping[str, int]) -> Column:
    """Label of an integer code, or null when the code is unknown."""
    inverse = {v: k for k, v in mapping.items()}
    if not inverse:
        return F.lit(None).cast("string")
    return F.try_element_at(_literal_map(inverse), code)


def add_codes(df: DataFrame, vocabulary: Vocabulary, suffix: str) -> DataFrame:
    """Add the code of each vocabulary field as ``<field><suffix>``, null for
    values that the vocabulary lacks."""
    for field in vocabulary:
        if isinstance(vocabulary, LearnedVocabulary):
            own = vocabulary.table.where(F.col("field") == field).select(F.col("value").alias("_value"), F.col("code").alias(field + suffix))
            df = df.join(own, F.col(field) == F.col("_value"), "left").drop("_value")
        else:
            df = df.withColumn(field + suffix, code_of(F.col(field), vocabulary[field]))
    return df

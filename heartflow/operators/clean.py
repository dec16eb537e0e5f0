"""Decide which readings can be scored, and why the others cannot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heartflow.operators.encode import Vocabulary, add_codes, rewrite_aliases
from heartflow.schema import (
    ECG_ALIASES,
    FIXED_VOCABULARY,
    READING_COLUMNS,
    REASON_INCOMPLETE,
    REASON_MALFORMED,
    REASON_NON_FINITE,
    REASON_UNSEEN,
)

CODE_SUFFIX = "_code"


def incomplete(columns: Sequence[str] = READING_COLUMNS) -> Column:
    """True when any column is null or Oldpeak is NaN."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    if "Oldpeak" in columns:
        cond = cond | F.isnan(F.col("Oldpeak"))
    return cond


def non_finite(column: str = "Oldpeak") -> Column:
    return F.col(column).isin(float("inf"), float("-inf"))


def classify_readings(
    readings: DataFrame,
    vocabulary: Vocabulary = FIXED_VOCABULARY,
    aliases: Mapping[str, str] = ECG_ALIASES,
    alias_column: str = "RestingECG",
    malformed: str | None = "malformed",
    required: Sequence[str] = READING_COLUMNS,
) -> DataFrame:
    """Rewrite aliases, encode categories, and set ``reason``.

    Adds ``<field>_code`` for each vocabulary field and ``reason``: the first
    of malformed, incomplete, unseen_category and non_finite that applies,
    or null when the reading can be scored.  Unseen values never fail the
    query; they only route the row aside.
    """
    df = readings.withColumn(alias_column, rewrite_aliases(F.col(alias_column), aliases))
    df = add_codes(df, vocabulary, CODE_SUFFIX)
    unseen = F.lit(False)
    for column in vocabulary:
        unseen = unseen | F.col(column + CODE_SUFFIX).isNull()
    reason = (
        F.when(incomplete(required), F.lit(REASON_INCOMPLETE))
        .when(unseen, F.lit(REASON_UNSEEN))
        .when(non_finite(), F.lit(REASON_NON_FINITE))
    )
    if malformed:
        reason = F.when(F.col(malformed), F.lit(REASON_MALFORMED)).otherwise(reason)
    return df.withColumn("reason", reason)

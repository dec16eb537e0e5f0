"""Alerts and the messages built from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heartflow.operators.clean import CODE_SUFFIX
from heartflow.operators.records import alert_id
from heartflow.schema import CATEGORICAL, DEVICE_ID, FEATURES, FIXED_VOCABULARY

ALERT_COLUMNS = ["partition", "offset", "alert_id", *FEATURES, DEVICE_ID, "prediction"]


def alert_fields(labels: bool = False, vocabulary: Mapping = FIXED_VOCABULARY) -> list[Column]:
    """The 13 alert fields of a scored reading.

    Categoricals are their codes as decimal strings (``"1"``), or, with
    ``labels=True``, the label that was encoded.  Oldpeak is the parsed
    32-bit value widened to double, so 1.1 goes out as 1.100000023841858.
    """
    out = []
    for f in FEATURES:
        if f in CATEGORICAL and f in vocabulary:
            src = F.col(f) if labels else F.col(f + CODE_SUFFIX).cast("string")
            out.append(src.alias(f))
        elif f == "Oldpeak":
            out.append(F.col(f).cast("double").alias(f))
        else:
            out.append(F.col(f))
    out.append(F.col(DEVICE_ID))
    out.append(F.col("prediction").cast("int").alias("prediction"))
    return out


def alert_payload(
    scored: DataFrame, labels: bool = False, vocabulary: Mapping = FIXED_VOCABULARY, extra: Sequence[Column] = ()
) -> DataFrame:
    """Positive readings as alerts: log position, ``alert_id``, the 13 alert
    fields and ``extra`` columns."""
    return scored.where(F.col("prediction") == 1).select(
        "partition", "offset", alert_id().alias("alert_id"), *alert_fields(labels, vocabulary), *extra
    )

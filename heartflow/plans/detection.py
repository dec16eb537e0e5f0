"""The detection job: parse, clean, encode, score and alert.

``detect`` is one stateless chain of narrow transformations, the same for a
batch read of the log and for a stream.  Landed copies of a record are
removed at the end of each query, on its narrowest frame, because rows
derived from copies are copies themselves.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heartflow.operators.alerts import ALERT_COLUMNS, alert_payload
from heartflow.operators.clean import CODE_SUFFIX, classify_readings
from heartflow.operators.parse import parse_readings as parse_log
from heartflow.operators.records import distinct_records
from heartflow.operators.score import FIXED_RULE, LinearRule
from heartflow.schema import (
    DEVICE_ID,
    FEATURES,
    FIXED_VOCABULARY,
    MONITOR_SCHEMA,
    READING_COLUMNS,
    REASON_INCOMPLETE,
    REASON_MALFORMED,
    REASON_NON_FINITE,
    REASON_UNSEEN,
)
from heartflow.sources.tables import HEARTBEAT_LOG, read_table

POSITION = ["partition", "offset", "timestamp"]


def model_inputs(vocabulary: Mapping = FIXED_VOCABULARY) -> dict[str, str]:
    """Feature name -> column holding its encoded value."""
    return {f: (f + CODE_SUFFIX if f in vocabulary else f) for f in FEATURES}


def classify(log: DataFrame, vocabulary: Mapping = FIXED_VOCABULARY) -> DataFrame:
    """Every heartbeat record, parsed, alias-rewritten and encoded, with its
    rejection ``reason`` (null when it can be scored)."""
    return classify_readings(parse_log(log), vocabulary)


def score_classified(classified: DataFrame, model=FIXED_RULE, vocabulary: Mapping = FIXED_VOCABULARY) -> DataFrame:
    """Add ``score`` and ``prediction`` to accepted rows (null on rejected
    rows).  A linear rule is one expression evaluated in the same pass;
    other models score the accepted rows only."""
    inputs = model_inputs(vocabulary)
    accepted = F.col("reason").isNull()
    if isinstance(model, LinearRule):
        s = model.score_column({f: F.col(c) for f, c in inputs.items()})
        return classified.withColumn("score", F.when(accepted, s)).withColumn(
            "prediction", F.when(accepted, (F.col("score") > 0).cast("int"))
        )
    scored = model.transform(classified.where(accepted), inputs)
    if "score" not in scored.columns:
        scored = scored.withColumn("score", F.lit(None).cast("double"))
    rejected = (
        classified.where(~accepted)
        .withColumn("score", F.lit(None).cast("double"))
        .withColumn("prediction", F.lit(None).cast("int"))
    )
    return scored.unionByName(rejected)


def detect(log: DataFrame, model=FIXED_RULE, vocabulary: Mapping = FIXED_VOCABULARY) -> DataFrame:
    """Scored readings only: every accepted record with its codes, score
    and prediction (copies not yet removed)."""
    inputs = model_inputs(vocabulary)
    classified = classify(log, vocabulary)
    if isinstance(model, LinearRule):
        s = model.score_column({f: F.col(c) for f, c in inputs.items()})
        return (
            classified.where(F.col("reason").isNull())
            .withColumn("score", s)
            .withColumn("prediction", (F.col("score") > 0).cast("int"))
        )
    return model.transform(classified.where(F.col("reason").isNull()), inputs)


def scored_columns(vocabulary: Mapping = FIXED_VOCABULARY) -> list:
    cols = [F.col(c) for c in POSITION]
    for f in FEATURES:
        if f in vocabulary:
            cols.append(F.col(f + CODE_SUFFIX).alias(f))
        elif f == "Oldpeak":
            cols.append(F.col(f).cast("double").alias(f))
        else:
            cols.append(F.col(f))
    cols += [F.col(DEVICE_ID), F.col("score").cast("double").alias("score"), F.col("prediction").cast("int").alias("prediction")]
    return cols


def heartbeat_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, HEARTBEAT_LOG)


# ---------------------------------------------------------------- queries


def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every heartbeat record with its log position and the twelve typed
    reading fields; unparseable records are all-null rows."""
    parsed = parse_log(heartbeat_log(spark, folder))
    return distinct_records(parsed.select(*POSITION, *READING_COLUMNS))


def rejected_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: every record the detection job does not score, with the
    first reason it fails."""
    classified = classify(heartbeat_log(spark, folder))
    return distinct_records(classified.where(F.col("reason").isNotNull()).select(*POSITION, "reason"))


def scored_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted record scored by the fixed rule, negatives included,
    with encoded features, score and prediction."""
    return distinct_records(detect(heartbeat_log(spark, folder)).select(*scored_columns()))


def detect_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per positive reading, categoricals as code strings and a
    stable ``alert_id``."""
    return distinct_records(alert_payload(detect(heartbeat_log(spark, folder)))).select(*ALERT_COLUMNS)


def alerts_with_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts with readable category labels instead of codes."""
    return distinct_records(alert_payload(detect(heartbeat_log(spark, folder)), labels=True)).select(*ALERT_COLUMNS)


def outcomes(log: DataFrame, model=FIXED_RULE, vocabulary: Mapping = FIXED_VOCABULARY) -> DataFrame:
    """One row per distinct record: position, DEVICE_ID, timestamp,
    ``reason`` and ``prediction`` — the narrow frame the per-run metrics and
    per-device reports aggregate."""
    scored = score_classified(classify(log, vocabulary), model, vocabulary)
    return distinct_records(
        scored.select(
            *POSITION,
            DEVICE_ID,
            "reason",
            "prediction",
            "RestingBP",
            "MaxHR",
        )
    )


def detection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-run metrics: records read, dropped by reason, scored, alerted and
    devices alerted.  One row; zeros, never nulls."""
    o = outcomes(heartbeat_log(spark, folder))
    r = F.col("reason")
    alert = F.col("prediction") == 1
    return o.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(r == REASON_MALFORMED).alias("malformed"),
        F.count_if(r == REASON_INCOMPLETE).alias("incomplete"),
        F.count_if(r == REASON_UNSEEN).alias("unseen_category"),
        F.count_if(r == REASON_NON_FINITE).alias("non_finite"),
        F.count_if(r.isNull()).alias("scored"),
        F.count_if(alert).alias("alerts"),
        F.count_distinct(F.when(alert, F.col(DEVICE_ID))).alias("devices_alerted"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in [
        "records", "malformed", "incomplete", "unseen_category", "non_finite", "scored", "alerts", "devices_alerted"]])


def monitor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Heartbeat records parsed with the eleven-field monitor schema, every
    landed row kept, nothing cleaned or scored."""
    return monitor_frame(heartbeat_log(spark, folder))


def monitor_frame(log: DataFrame) -> DataFrame:
    """Monitor view of a batch or streaming log frame."""
    return parse_log(log).select(*POSITION, *MONITOR_SCHEMA.fieldNames())


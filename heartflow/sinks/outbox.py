"""One record of every attempt to deliver an alert.

Detection streams and retries add their attempts to the same table and read from
it what is still due, so a failed alert is posted until one attempt delivers it,
and never again after that.  A run that died between sending and recording sends
again, under the same alert id, by which the receiver can drop repeats.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heartflow.operators.records import alert_id
from heartflow.schema import HEARTBEAT_TOPIC
from heartflow.sinks.delivery import alert_request_body, deliver
from heartflow.sinks.tables import path_exists

ATTEMPT = "partition int, offset long, attempt_id long, attempted_at timestamp, message_id string, error string"
POSITION = ["partition", "offset"]


def alert_attempts(attempts: DataFrame) -> DataFrame:
    """Attempts that an older detector recorded for readings of the log."""
    return attempts.where(F.col("topic") == HEARTBEAT_TOPIC).select(*[name.split(" ")[0] for name in ATTEMPT.split(", ")])


class Outbox:
    """The attempts table under ``path``, with those of an ``earlier`` record."""

    def __init__(self, spark: SparkSession, path: str, earlier: DataFrame | None = None):
        self.spark, self.path, self.earlier = spark, path, earlier

    def recorded(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], ATTEMPT)
        return self.spark.read.schema(ATTEMPT).parquet(self.path)

    def attempts(self) -> DataFrame:
        return self.recorded() if self.earlier is None else self.recorded().unionByName(self.earlier)

    def pending(self, alerts: DataFrame, narrow: bool = False) -> DataFrame:
        """The alerts that no attempt has delivered, with ``failed_attempts`` and
        the latest one's ``last_attempt_at`` and ``last_error``.  ``narrow`` reads
        only attempts in the alerts' range of offsets, which suits a micro-batch."""
        attempts = self.attempts()
        if narrow:
            attempts = attempts.where(F.col("offset").between(*alerts.agg(F.min("offset"), F.max("offset")).first()))
        history = attempts.groupBy(*POSITION).agg(
            F.count("message_id").alias("_delivered"),
            F.count(F.lit(1)).alias("_attempts"),
            F.max(F.struct("attempted_at", "attempt_id", "error")).alias("_last"),
        )
        return (
            alerts.join(history, POSITION, "left")
            .where(F.coalesce("_delivered", F.lit(0)) == 0)
            .withColumns(
                {
                    "failed_attempts": F.coalesce("_attempts", F.lit(0)),
                    "last_attempt_at": F.col("_last.attempted_at"),
                    "last_error": F.col("_last.error"),
                }
            )
            .drop("_delivered", "_attempts", "_last")
        )

    def post(self, alerts: DataFrame, make_transport: Callable[[], object]) -> None:
        """Posts each of the alerts once and records every outcome."""
        posts = alerts.select(alert_id(topic=F.lit(HEARTBEAT_TOPIC)).alias("alert_id"), alert_request_body().alias("body"))
        place = [F.regexp_extract("id", r"-(\d+)-(\d+)$", i + 1).cast(kind).alias(c) for i, (c, kind) in enumerate(zip(POSITION, ("int", "long"), strict=True))]
        deliver(posts, "alert_id", "body", make_transport, "alert_post").select(
            *place, F.lit(None).cast("long").alias("attempt_id"), F.current_timestamp().alias("attempted_at"), "message_id", "error"
        ).write.mode("append").parquet(self.path)

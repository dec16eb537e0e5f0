"""Sending alerts and push messages from executors, with an outcome per
message.

Sends run inside ``mapInPandas``: each task builds one transport and sends
its rows, so delivery is spread over the cluster instead of looping on the
driver.  Every row yields an outcome, failures included, and the outcome
frame is written once per micro-batch: a second action on the same lazy
frame would send again.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heartflow.operators.validate import field_texts
from heartflow.session import ship_package
from heartflow.schema import ALERT_FIELDS, DEVICE_ID, FEATURES, PUSH_BODY, PUSH_TITLE

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def deliver(df: DataFrame, id_col: str, payload_col: str, make_transport: Callable[[], object], channel: str) -> DataFrame:
    """Send ``payload_col`` of every row with ``make_transport().send`` and
    return ``(id, channel, status, message_id, error)`` per row."""

    ship_package(df.sparkSession)

    def run(batches):
        transport = None
        for batch in batches:
            if batch.empty:
                continue
            if transport is None:
                transport = make_transport()
            rows = []
            for key, payload in zip(batch["id"], batch["payload"]):
                try:
                    mid = transport.send(payload, key)
                    rows.append((key, channel, "sent", str(mid), None))
                except Exception as e:
                    rows.append((key, channel, "failed", None, f"{type(e).__name__}: {e}"))
            yield pd.DataFrame(rows, columns=["id", "channel", "status", "message_id", "error"])

    staged = df.select(F.col(id_col).cast("string").alias("id"), F.col(payload_col).alias("payload"))
    return staged.mapInPandas(run, OUTCOME_SCHEMA)


def alert_request_body() -> Column:
    """JSON body posted for an alert row (13 fields, alert_id not inside)."""
    return F.to_json(F.struct(*[F.col(f) for f in [*FEATURES, DEVICE_ID, "prediction"]]))


def push_payload(fields: Column) -> Column:
    """Push message for a validated request: token, notification title and
    body, and every alert field as text in the data map."""
    texts = field_texts(fields)
    data = F.map_from_arrays(F.array(*[F.lit(f) for f in ALERT_FIELDS]), F.array(*texts))
    return F.to_json(
        F.struct(
            F.try_variant_get(fields[DEVICE_ID], "$", "string").alias("token"),
            F.struct(F.lit(PUSH_TITLE).alias("title"), F.lit(PUSH_BODY).alias("body")).alias("notification"),
            data.alias("data"),
        )
    )


def write_outcomes(outcomes: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's outcomes to ``<path>/batch_id=<n>``; a replayed
    batch replaces its own folder."""
    outcomes.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

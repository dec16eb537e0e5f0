"""Fleet views over the detection job's output: current status per device,
alert statistics, daily activity and data-quality profiles.

All are aggregations with map-side combining, so a device that sends a
large share of the readings is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heartflow.functions.text import labelled, positional_text
from heartflow.functions.time import micros_between, utc_date, utc_hour
from heartflow.operators.clean import classify_readings, incomplete
from heartflow.operators.encode import code_of, label_of, rewrite_aliases
from heartflow.operators.linking import linked_groups
from heartflow.operators.parse import on_topic
from heartflow.operators.parse import parse_readings as parse_log
from heartflow.operators.records import alert_id, distinct_records
from heartflow.operators.sequence import previous_in_order, totals_before
from heartflow.operators.throttle import throttle
from heartflow.plans.detection import detect, heartbeat_log, outcomes, score_classified, scored_columns
from heartflow.schema import (
    CATEGORICAL,
    DEVICE_ID,
    DISPLAY_LINES,
    ECG_ALIASES,
    FEATURES,
    FIXED_VOCABULARY,
    HEARTBEAT_TOPIC,
    READING_COLUMNS,
    REASON_INCOMPLETE,
    REASON_NON_FINITE,
    REASON_UNSEEN,
)
from heartflow.session import run_folder
from heartflow.sinks.tables import VersionedTable, stored
from heartflow.sources.tables import read_table

ORDER = ["timestamp", "offset", "partition"]
# What the status tables hold for each device.
READING_STATUS = ["timestamp", "partition", "offset", *FEATURES]
ALERT_STATUS = ["timestamp", "partition", "offset", "alert_id", "RestingBP", "MaxHR", "Oldpeak"]


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return parse_log(heartbeat_log(spark, folder))


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_records(detect(heartbeat_log(spark, folder)).select(*scored_columns()))


def _alerts_with_time(spark: SparkSession, folder: str) -> DataFrame:
    scored = detect(heartbeat_log(spark, folder))
    return distinct_records(
        scored.where(F.col("prediction") == 1).select(
            "partition",
            "offset",
            "timestamp",
            alert_id().alias("alert_id"),
            DEVICE_ID,
            "RestingBP",
            "MaxHR",
            F.col("Oldpeak").cast("double").alias("Oldpeak"),
        )
    )


def latest_by(df: DataFrame, key: str, order: list[str], columns: list[str], within: Sequence[str] = ()) -> DataFrame:
    """The row with the greatest ``order`` per ``key`` (and ``within``), as a max over a
    struct led by the ordering fields: partial aggregation keeps one
    candidate per key in each task, so a hot key costs nothing extra."""
    rest = [c for c in columns if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return df.where(F.col(key).isNotNull()).groupBy(key, *within).agg(best).select(
        key, *within, *[F.col("_best")[c].alias(c) for c in columns]
    )


# ---------------------------------------------------------------- status


def latest_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Current reading of every device: the record with the latest
    (timestamp, offset, partition); late records never replace newer ones."""
    return latest_by(_readings(spark, folder), DEVICE_ID, ORDER, READING_STATUS)


def latest_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Current alert of every alerting device, as the phone's single
    notification slot shows it."""
    return latest_by(_alerts_with_time(spark, folder), DEVICE_ID, ORDER, ALERT_STATUS)


def _daily_updates(log: DataFrame) -> DataFrame:
    """For every device and day of the log, the newest reading (``latest_reading``) and
    the newest alert (``latest_alert``, or null), found in one pass over the log."""
    readings = parse_log(log)
    # Scoring rewrites this field; the status shows it as it was sent.
    sent = readings.withColumn("_sent_ecg", F.col("RestingECG"))
    scored = score_classified(classify_readings(sent)).withColumn("alert_id", alert_id())
    reading = F.struct(*ORDER, *[F.col("_sent_ecg" if f == "RestingECG" else f).alias(f) for f in FEATURES])
    alert = F.struct(*ORDER, "alert_id", "RestingBP", "MaxHR", F.col("Oldpeak").cast("double").alias("Oldpeak"))
    return (
        scored.where(F.col(DEVICE_ID).isNotNull())
        .groupBy(DEVICE_ID, utc_date(F.col("timestamp")).alias("day"))
        .agg(F.max(reading).alias("latest_reading"), F.max(F.when(F.col("prediction") == 1, alert)).alias("latest_alert"))
    )


def _status_by_day(spark: SparkSession, folder: str) -> dict[str, tuple[VersionedTable, dict[int, date]]]:
    """The status tables, brought up to date once for every day of the log, with
    the day that made each version."""
    out = {}
    updates = stored(_daily_updates(heartbeat_log(spark, folder)), "status_by_day", by="day")
    for name, columns in {"latest_reading": READING_STATUS, "latest_alert": ALERT_STATUS}.items():
        rows = updates.where(F.col(name).isNotNull()).select("day", DEVICE_ID, *[F.col(name)[c].alias(c) for c in columns])
        table, days = VersionedTable(spark, run_folder(spark, name), [DEVICE_ID]), {}
        for day in sorted(r["day"] for r in rows.select("day").distinct().collect()):
            version = table.upsert(rows.where(F.col("day") == day).drop("day"), newer_by=ORDER)
            if version is not None:
                days[version] = day
        out[name] = table, days
    return out


def snapshot_table_size(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and bytes of the status tables, version by version, and what removing
    one alone would free."""
    parts = []
    for name, (table, days) in _status_by_day(spark, folder).items():
        made = spark.createDataFrame(list(days.items()), "version int, day date")
        parts.append(table.sizes().join(F.broadcast(made), "version").select(F.lit(name).alias("table_name"), "day", "rows", "bytes", "own_bytes"))
    return parts[0].unionByName(parts[1])


def expire_table_versions(spark: SparkSession, folder: str, keep: int = 3) -> DataFrame:
    """Removes all but the newest versions of the status tables; returns every
    version with whether it stayed, and the rows then found in it."""
    parts = []
    for name, (table, days) in _status_by_day(spark, folder).items():
        table.expire(keep)
        rows = {version: table.read(version).count() for version in table.versions()}
        parts += [(name, day, version in rows, rows.get(version)) for version, day in days.items()]
    return spark.createDataFrame(parts, "table_name string, day date, kept boolean, rows long")


# ---------------------------------------------------------------- alerts


def alerts_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per device with the first and last alert time."""
    return _alerts_with_time(spark, folder).groupBy(DEVICE_ID).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min("timestamp").alias("first_alert"),
        F.max("timestamp").alias("last_alert"),
    )


def top_alert_devices(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` devices with the most alerts, ranked 1..n (ties broken by
    DEVICE_ID).  A top-k: each task keeps its best ``n`` before the merge."""
    top = alerts_per_device(spark, folder).orderBy(F.desc("alerts"), F.asc(DEVICE_ID)).limit(n)
    w = Window.orderBy(F.desc("alerts"), F.asc(DEVICE_ID))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), DEVICE_ID, "alerts")


def alerts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Scored readings, alerts and alert rate per UTC hour of record time."""
    s = _scored(spark, folder)
    return (
        s.groupBy(utc_hour(F.col("timestamp")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("scored"), F.count_if(F.col("prediction") == 1).alias("alerts"))
        .withColumn("alert_rate", F.col("alerts") / F.col("scored"))
    )


def alerts_by_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Alert rate by sex and ten-year age band over all scored readings."""
    s = _scored(spark, folder)
    sex = label_of(F.col("Sex"), FIXED_VOCABULARY["Sex"])
    band = (F.floor(F.col("Age") / 10) * 10).cast("int")
    return (
        s.groupBy(sex.alias("sex"), band.alias("age_band"))
        .agg(F.count(F.lit(1)).alias("scored"), F.count_if(F.col("prediction") == 1).alias("alerts"))
        .withColumn("alert_rate", F.col("alerts") / F.col("scored"))
    )


def alert_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Time since the device's previous alert, for every alert.  The
    previous alert is found per (device, hour) block and stitched across
    blocks, so a device with a huge share of alerts is still spread out."""
    a = _alerts_with_time(spark, folder).select("partition", "offset", "timestamp", DEVICE_ID)
    with_prev = previous_in_order(
        a, [DEVICE_ID], ORDER, "timestamp", utc_hour(F.col("timestamp")), "previous_timestamp"
    )
    return with_prev.select(
        DEVICE_ID,
        "partition",
        "offset",
        "timestamp",
        "previous_timestamp",
        micros_between(F.col("timestamp"), F.col("previous_timestamp")).alias("gap_us"),
    )


def feature_summary_by_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Mean vitals of readings the rule flags versus those it does not."""
    return _scored(spark, folder).groupBy("prediction").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("RestingBP").alias("mean_resting_bp"),
        F.avg("Cholesterol").alias("mean_cholesterol"),
        F.avg("MaxHR").alias("mean_max_hr"),
        F.avg("Oldpeak").alias("mean_oldpeak"),
    )


# ---------------------------------------------------------------- activity


def device_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and UTC day: records, scored, alerts, mean MaxHR and
    highest RestingBP over the scored readings."""
    o = outcomes(heartbeat_log(spark, folder)).where(F.col(DEVICE_ID).isNotNull())
    scored = F.col("reason").isNull()
    return o.groupBy(DEVICE_ID, utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(scored).alias("scored"),
        F.count_if(F.col("prediction") == 1).alias("alerts"),
        F.avg(F.when(scored, F.col("MaxHR"))).alias("mean_max_hr"),
        F.max(F.when(scored, F.col("RestingBP"))).alias("max_resting_bp"),
    )


def device_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: records that were incomplete, carried unseen categories
    or non-finite values, were scored, or alerted."""
    o = outcomes(heartbeat_log(spark, folder)).where(F.col(DEVICE_ID).isNotNull())
    r = F.col("reason")
    return o.groupBy(DEVICE_ID).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(r == REASON_INCOMPLETE).alias("incomplete"),
        F.count_if(r == REASON_UNSEEN).alias("unseen_category"),
        F.count_if(r == REASON_NON_FINITE).alias("non_finite"),
        F.count_if(r.isNull()).alias("scored"),
        F.count_if(F.col("prediction") == 1).alias("alerts"),
    )


def active_devices_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Records and distinct reporting devices per UTC day."""
    r = distinct_records(_readings(spark, folder).select("partition", "offset", "timestamp", DEVICE_ID))
    return r.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct(DEVICE_ID).alias("devices")
    )


def new_devices_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Devices first seen on each UTC day (late records included)."""
    r = _readings(spark, folder).where(F.col(DEVICE_ID).isNotNull())
    first = r.groupBy(DEVICE_ID).agg(F.min("timestamp").alias("first_seen"))
    return first.groupBy(utc_date(F.col("first_seen")).alias("day")).agg(
        F.count(F.lit(1)).alias("new_devices")
    )


# ---------------------------------------------------------------- approximate


def vitals_quantiles_daily_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily median and 95th percentile of RestingBP and MaxHR
    over scored readings (mergeable quantile sketches, rank error about
    1/accuracy of the day's rows)."""
    s = _scored(spark, folder)
    q = F.array(F.lit(0.5), F.lit(0.95))
    agg = s.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        F.percentile_approx("RestingBP", q, accuracy).alias("bp"),
        F.percentile_approx("MaxHR", q, accuracy).alias("hr"),
    )
    return agg.select(
        "day",
        F.col("bp")[0].cast("int").alias("resting_bp_p50"),
        F.col("bp")[1].cast("int").alias("resting_bp_p95"),
        F.col("hr")[0].cast("int").alias("max_hr_p50"),
        F.col("hr")[1].cast("int").alias("max_hr_p95"),
    )


def distinct_devices_daily_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct reporting devices per UTC day."""
    r = _readings(spark, folder).where(F.col(DEVICE_ID).isNotNull())
    return r.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct(DEVICE_ID, rsd).cast("bigint").alias("devices_estimate")
    )


def heavy_hitter_devices_approx(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Devices that send at least ``share`` of all heartbeat records.

    Per-device counts come from one aggregation with map-side combining
    (memory per task is bounded by the devices it sees, not by rows), so the
    reported counts are exact, well inside the allowed estimate error."""
    r = distinct_records(_readings(spark, folder).select("partition", "offset", DEVICE_ID))
    counts = r.groupBy(DEVICE_ID).agg(F.count(F.lit(1)).alias("records_estimate"))
    # The total needs no parse: positions are columns of the log.
    positions = on_topic(heartbeat_log(spark, folder)).select("partition", "offset").distinct()
    total = positions.agg(F.count(F.lit(1)).alias("_n"))
    return (
        counts.where(F.col(DEVICE_ID).isNotNull())
        .crossJoin(F.broadcast(total))
        .where(F.col("records_estimate") >= F.lit(share) * F.col("_n"))
        .select(DEVICE_ID, "records_estimate")
    )


def device_max_hr_median_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per device: exact scored-reading count and an approximate median
    MaxHR from a mergeable quantile sketch."""
    return _scored(spark, folder).where(F.col(DEVICE_ID).isNotNull()).groupBy(DEVICE_ID).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("MaxHR", 0.5, accuracy).cast("int").alias("max_hr_median"),
    )


# ---------------------------------------------------------------- categories


def category_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values of the five categorical fields before any rewrite, null
    included, with how many records carry each."""
    r = distinct_records(_readings(spark, folder).select("partition", "offset", *CATEGORICAL))
    pairs = F.inline(
        F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in CATEGORICAL])
    )
    return r.select(pairs).groupBy("field", "value").agg(F.count(F.lit(1)).alias("records"))


def unseen_category_values(spark: SparkSession, folder: str) -> DataFrame:
    """Categorical values of complete readings that the vocabulary does not
    know (after the RestingECG alias rewrite), with their counts."""
    r = _readings(spark, folder).where(~incomplete(READING_COLUMNS))
    r = r.withColumn("RestingECG", rewrite_aliases(F.col("RestingECG"), ECG_ALIASES))
    r = distinct_records(r.select("partition", "offset", *CATEGORICAL))
    unseen = [
        F.struct(F.lit(c).alias("field"), F.when(code_of(F.col(c), FIXED_VOCABULARY[c]).isNull(), F.col(c)).alias("value"))
        for c in CATEGORICAL
    ]
    return (
        r.select(F.inline(F.array(*unseen)))
        .where(F.col("value").isNotNull())
        .groupBy("field", "value")
        .agg(F.count(F.lit(1)).alias("records"))
    )


# ---------------------------------------------------------------- display


def format_reading_display(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven labelled lines the phone's status screen shows for each
    complete reading; Oldpeak as the shortest decimal of its 32-bit value."""
    present = F.lit(True)
    for f in FEATURES:
        present = present & F.col(f).isNotNull()
    r = _readings(spark, folder).where(present)
    cols = []
    for name, label, field, unit in DISPLAY_LINES:
        value = positional_text(F.col(field)) if field == "Oldpeak" else F.col(field).cast("string")
        cols.append(labelled(label, value, unit).alias(name))
    return distinct_records(r.select("partition", "offset", *cols))


def reading_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Each parsed reading as one JSON object without its null fields."""
    r = _readings(spark, folder)
    body = F.to_json(F.struct(*[F.col(c) for c in READING_COLUMNS]))
    return distinct_records(r.select("partition", "offset", body.alias("json")))


def device_alert_rate_windowed(spark: SparkSession, folder: str, length: str = "1 hour", every: str = "10 minutes") -> DataFrame:
    """Alerts of each device in sliding windows of record time, to judge how
    soon a device may alert again."""
    windows = F.window("timestamp", length, every)
    counts = _alerts_with_time(spark, folder).groupBy(DEVICE_ID, windows).agg(F.count(F.lit(1)).alias("alerts"))
    return counts.select(DEVICE_ID, F.col("window.start").alias("window_start"), "alerts")


def stale_devices(spark: SparkSession, folder: str, hours: int = 24) -> DataFrame:
    """Devices whose latest reading is more than ``hours`` older than the end
    of the log, for follow-up with their wearers."""
    last = _readings(spark, folder).groupBy(DEVICE_ID).agg(F.max("timestamp").alias("last_reading"))
    end = on_topic(heartbeat_log(spark, folder)).agg(F.max("timestamp").alias("_end"))
    age = micros_between(F.col("_end"), F.col("last_reading"))
    return (
        last.where(F.col(DEVICE_ID).isNotNull())
        .crossJoin(F.broadcast(end))
        .select(DEVICE_ID, "last_reading", age.alias("age_us"))
        .where(F.col("age_us") > hours * 3_600_000_000)
    )


def alert_delivery_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Time from each alert's reading to its arrival on the wearer's phone;
    null for alerts that never arrived."""
    alerts = _alerts_with_time(spark, folder).select("partition", "offset", DEVICE_ID, "timestamp")
    attempts = read_table(spark, folder, "delivery_attempts").where(F.col("topic") == HEARTBEAT_TOPIC)
    messages = attempts.select("partition", "offset", "message_id").where(F.col("message_id").isNotNull()).distinct()
    receipts = read_table(spark, folder, "delivery_receipts").groupBy("message_id", F.col("token").alias(DEVICE_ID)).agg(
        F.min("received_at").alias("received_at")
    )
    arrived = (
        alerts.join(messages, ["partition", "offset"])
        .join(receipts, ["message_id", DEVICE_ID])
        .groupBy("partition", "offset")
        .agg(F.min("received_at").alias("received_at"))
    )
    latency = micros_between(F.col("received_at"), F.col("timestamp"))
    return alerts.join(arrived, ["partition", "offset"], "left").withColumn("latency_us", latency)


def link_renewed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every push token with the smallest token of the same phone.

    A message sent to a token that was renewed meanwhile is received under the new
    one, so all tokens of a message belong to one phone."""
    readings = _readings(spark, folder).select("partition", "offset", F.col(DEVICE_ID).alias("token")).where("token is not null")
    attempts = read_table(spark, folder, "delivery_attempts").where((F.col("topic") == HEARTBEAT_TOPIC) & F.col("message_id").isNotNull())
    received = read_table(spark, folder, "delivery_receipts").select("message_id", "token")
    sent = attempts.join(readings, ["partition", "offset"]).select("message_id", "token")
    tokens = stored(sent.union(received).distinct(), "message_tokens")
    links = tokens.join(tokens.groupBy("message_id").agg(F.min("token").alias("a")), "message_id").select("a", F.col("token").alias("b"))
    phones = linked_groups(links).select(F.col("node").alias("token"), F.col("top").alias("phone"))
    every = readings.select("token").union(received.select("token")).distinct()
    return every.join(phones, "token", "left").select("token", F.coalesce("phone", "token").alias("phone"))


def device_baseline_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """How far each scored reading's MaxHR is from the mean of the same
    device's previous 24 hours.

    The history is the difference of two running totals, at the reading and 24
    hours before it, which costs the same however many readings it holds.  Both
    moments of a reading are rows of one sequence, which is cut into ranges of equal
    size, so a busy device is spread over many tasks."""
    readings = _scored(spark, folder).select("partition", "offset", DEVICE_ID, "timestamp", "MaxHR")
    at = F.unix_micros("timestamp")
    moments = readings.select("*", F.posexplode(F.array(at, at - 24 * 3_600_000_000)).alias("_old", "_us"))
    real = F.col("_old") == 0
    moments = moments.withColumns({"_n": F.when(real, 1).otherwise(0), "_hr": F.when(real, F.col("MaxHR")).otherwise(0)})
    totals = totals_before(moments, [DEVICE_ID], ["_us"], ["_n", "_hr"])

    def within(total: str) -> Column:
        return F.sum(F.when(real, F.col(total)).otherwise(-F.col(total)))

    return (
        totals.groupBy(*readings.columns)
        .agg(within("_n_before").alias("baseline_readings"), within("_hr_before").alias("_sum"))
        .withColumn("baseline_max_hr", F.try_divide("_sum", "baseline_readings"))
        .withColumn("deviation", F.col("MaxHR") - F.col("baseline_max_hr"))
        .drop("_sum")
    )


def throttle_alerts(spark: SparkSession, folder: str, hours: int = 1) -> DataFrame:
    """At most one alert per device and hour, with the number held back after
    each, so that a long episode does not flood the wearer's phone."""
    alerts = _alerts_with_time(spark, folder).select(DEVICE_ID, "partition", "offset", "timestamp", "alert_id")
    return throttle(alerts, DEVICE_ID, "timestamp", ["offset", "partition"], hours * 3_600_000_000)

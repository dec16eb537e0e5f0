"""Record layouts and fixed values shared by every job.

A *reading* is one JSON object sent by a phone.  Its first eleven fields, in
this order, are the classifier's features; ``DEVICE_ID`` is the phone's push
token and is carried alongside, never scored.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve reading fields in wire order, with their Spark types.
READING_FIELDS: list[tuple[str, T.DataType]] = [
    ("Age", T.IntegerType()),
    ("Sex", T.StringType()),
    ("ChestPainType", T.StringType()),
    ("RestingBP", T.IntegerType()),
    ("Cholesterol", T.IntegerType()),
    ("FastingBS", T.IntegerType()),
    ("RestingECG", T.StringType()),
    ("MaxHR", T.IntegerType()),
    ("ExerciseAngina", T.StringType()),
    ("Oldpeak", T.FloatType()),
    ("ST_Slope", T.StringType()),
    ("DEVICE_ID", T.StringType()),
]

READING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in READING_FIELDS])

# The monitor job reads the same object without the device id.
MONITOR_SCHEMA = T.StructType([f for f in READING_SCHEMA.fields if f.name != "DEVICE_ID"])

READING_COLUMNS = [n for n, _ in READING_FIELDS]
FEATURES = READING_COLUMNS[:11]
DEVICE_ID = "DEVICE_ID"

CATEGORICAL = ["Sex", "ChestPainType", "RestingECG", "ExerciseAngina", "ST_Slope"]
NUMERIC = [c for c in FEATURES if c not in CATEGORICAL]
INTEGER_FEATURES = ["Age", "RestingBP", "Cholesterol", "FastingBS", "MaxHR"]

# Older firmware reports an abnormal ECG as "Abnormal"; the encoders only
# know "ST".  Whole value, case-sensitive.
ECG_ALIASES = {"Abnormal": "ST"}

# Fixed vocabulary of the detection job: each label's code is its position in
# code-point order.
FIXED_VOCABULARY: dict[str, dict[str, int]] = {
    "Sex": {"F": 0, "M": 1},
    "ChestPainType": {"ASY": 0, "ATA": 1, "NAP": 2, "TA": 3},
    "RestingECG": {"Normal": 0, "ST": 1},
    "ExerciseAngina": {"N": 0, "Y": 1},
    "ST_Slope": {"Down": 0, "Flat": 1, "Up": 2},
}

# Weights and bias of the fixed linear alert rule over encoded features:
# 2*RestingBP + Cholesterol + 40*FastingBS + 60*ExerciseAngina
# + 40*Oldpeak - 40*ST_Slope - 740; it alerts when the score is above 0.
FIXED_RULE_WEIGHTS: dict[str, float] = {
    "RestingBP": 2.0,
    "Cholesterol": 1.0,
    "FastingBS": 40.0,
    "ExerciseAngina": 60.0,
    "Oldpeak": 40.0,
    "ST_Slope": -40.0,
}
FIXED_RULE_BIAS = -740.0

# Log topics and the raw log record layout (Kafka's source schema).
HEARTBEAT_TOPIC = "heartbeat"
WATCH_TOPIC = "watch/heartbeat"
CONSTANT_KEY = b"device_id"

LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

DEVICE_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("qos", T.IntegerType()),
        T.StructField("retained", T.BooleanType()),
        T.StructField("dup", T.BooleanType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

ALERT_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# An alert as posted to the notification service: the reading with Oldpeak
# widened to double, plus the prediction.  All thirteen fields are required.
ALERT_FIELDS = READING_COLUMNS + ["prediction"]
ALERT_INT_FIELDS = INTEGER_FEATURES + ["prediction"]
ALERT_STRING_FIELDS = CATEGORICAL + [DEVICE_ID]

# Push message text set by the notification service, and the defaults the
# phone shows when a received message lacks a title or body.
PUSH_TITLE = "Heart rate alert"
PUSH_BODY = "Emergency!!!"
DEFAULT_SHOWN_TITLE = "Heart Attack Alert"
DEFAULT_SHOWN_BODY = "Immediate medical attention required!"

# Reasons a record is not scored, in the order they are tested.
REASON_MALFORMED = "malformed"
REASON_INCOMPLETE = "incomplete"
REASON_UNSEEN = "unseen_category"
REASON_NON_FINITE = "non_finite"
REJECT_REASONS = [REASON_MALFORMED, REASON_INCOMPLETE, REASON_UNSEEN, REASON_NON_FINITE]

# Labelled display lines of the phone's status screen: (column, label, field, unit).
DISPLAY_LINES = [
    ("age_text", "Age", "Age", ""),
    ("sex_text", "Sex", "Sex", ""),
    ("chest_pain_text", "Chest Pain Type", "ChestPainType", ""),
    ("resting_bp_text", "Resting BP", "RestingBP", " mmHg"),
    ("cholesterol_text", "Cholesterol", "Cholesterol", " mg/dL"),
    ("fasting_bs_text", "Fasting Blood Sugar", "FastingBS", ""),
    ("resting_ecg_text", "Resting ECG", "RestingECG", ""),
    ("max_hr_text", "Max Heart Rate", "MaxHR", " bpm"),
    ("angina_text", "Exercise Angina", "ExerciseAngina", ""),
    ("oldpeak_text", "Oldpeak", "Oldpeak", ""),
    ("st_slope_text", "ST Slope", "ST_Slope", ""),
]

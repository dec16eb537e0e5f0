"""Training-set queries: profile, vocabulary, classifier, saved model,
and scoring with learned or user-supplied models."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heartflow.operators.clean import classify_readings, non_finite
from heartflow.operators.crossval import PENALTIES, losses
from heartflow.operators.encode import rewrite_aliases
from heartflow.operators.parse import parse_readings as parse_log
from heartflow.operators.records import distinct_records
from heartflow.operators.score import FIXED_RULE, LinearRule, score_external
from heartflow.operators.sequence import totals_before
from heartflow.operators.training import (
    LABEL,
    VECTOR,
    HeartModel,
    assemble,
    complete_labelled,
    encode_features,
    fit_classifier,
    fit_encoders as learn_encoders,
    holdout_split,
    learned,
)
from heartflow.plans.detection import detect, heartbeat_log, model_inputs, scored_columns
from heartflow.operators.alerts import ALERT_COLUMNS, alert_payload
from heartflow.schema import ECG_ALIASES, FEATURES, NUMERIC
from heartflow.session import run_folder
from heartflow.sinks.tables import stored
from heartflow.sources.tables import LABELED_READINGS, read_table

PROFILE_COLUMNS = [*FEATURES, LABEL]


def labeled_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LABELED_READINGS)


def fit_encoders(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary and integer code of every categorical feature, learned
    from the training set."""
    return learn_encoders(labeled_readings(spark, folder))


def training_set_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of the training set: total rows, nulls and distinct
    non-null values."""
    t = labeled_readings(spark, folder)
    aggs = [F.count(F.lit(1)).alias("_total")]
    for c in PROFILE_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"d_{c}"))
    wide = t.agg(*aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.col("_total").alias("total"),
                    F.col(f"n_{c}").cast("bigint").alias("nulls"),
                    F.col(f"d_{c}").cast("bigint").alias("distinct_values"),
                )
                for c in PROFILE_COLUMNS
            ]
        )
    )
    return wide.select(rows)


def evaluate_fixture_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of the fixed linear rule against training labels."""
    rows = complete_labelled(labeled_readings(spark, folder))
    classified = classify_readings(rows, malformed=None, required=FEATURES)
    inputs = model_inputs()
    score = FIXED_RULE.score_column({f: F.col(c) for f, c in inputs.items()})
    kept = classified.where(F.col("reason").isNull())
    return kept.groupBy(
        F.col(LABEL).cast("int").alias("label"), (score > 0).cast("int").alias("prediction")
    ).agg(F.count(F.lit(1)).alias("rows"))


def train_model(spark: SparkSession, folder: str) -> tuple[HeartModel, DataFrame]:
    """Learn encoders on the whole training table and the classifier on the
    training rows; return the model and the encoded-ready holdout rows."""
    labeled = labeled_readings(spark, folder)
    vocabulary = learned(learn_encoders(labeled))
    train, holdout = holdout_split(complete_labelled(labeled))
    return fit_classifier(train, vocabulary), holdout


def saved_model(model: HeartModel) -> HeartModel:
    """The model saved with its vocabulary to the shared folder and loaded from it,
    as a detection job does before it starts."""
    spark = model.vocabulary.table.sparkSession
    path = run_folder(spark, "models")
    model.save(path)
    return HeartModel.load(spark, path)


def _predict_holdout(model: HeartModel, holdout: DataFrame) -> DataFrame:
    encoded = encode_features(holdout, model.vocabulary)
    return model.transform(encoded).select(F.col("sample_id").cast("bigint"), "prediction")


def train_heart_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the classifier, save it with its encoders, and report the saved copy's
    predictions on the holdout."""
    model, holdout = train_model(spark, folder)
    return _predict_holdout(saved_model(model), holdout)


def score_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save model and vocabulary together to the shared folder, load
    them once in a fresh session, and score the holdout with the copy."""
    model, _ = train_model(spark, folder)
    path = run_folder(spark, "models")
    model.save(path)
    fresh = spark.newSession()
    loaded = HeartModel.load(fresh, path)
    _, holdout = holdout_split(complete_labelled(labeled_readings(fresh, folder)))
    return _predict_holdout(loaded, holdout)


def train_logistic_coefficients(spark: SparkSession, folder: str, l2: float = 0.005) -> DataFrame:
    """L2-regularised logistic regression on standardised encoded features.

    Minimises mean log-loss + ``l2`` * |w|^2 (intercept not penalised) over
    the training rows.  Means and population standard deviations come from
    one aggregate; MLlib's objective carries regParam/2 * |w|^2, so
    regParam = 2 * l2."""
    labeled = labeled_readings(spark, folder)
    vocabulary = learned(learn_encoders(labeled))
    train, _ = holdout_split(complete_labelled(labeled))
    enc = encode_features(train, vocabulary)
    stats = enc.agg(
        *[F.avg(F.col(f).cast("double")).alias(f"m_{f}") for f in FEATURES],
        *[F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}") for f in FEATURES],
    )
    std = enc.crossJoin(F.broadcast(stats)).select(
        *[
            F.when(F.col(f"s_{f}") > 0, (F.col(f).cast("double") - F.col(f"m_{f}")) / F.col(f"s_{f}"))
            .otherwise(F.lit(0.0))
            .alias(f)
            for f in FEATURES
        ],
        F.col(LABEL).cast("double").alias("label"),
    )
    lr = LogisticRegression(
        featuresCol=VECTOR,
        labelCol="label",
        regParam=2 * l2,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=1000,
        tol=1e-12,
    )
    fitted = lr.fit(assemble(std, FEATURES))
    rows = [(f, float(w)) for f, w in zip(FEATURES, fitted.coefficients.toArray())]
    rows.append(("(intercept)", float(fitted.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def cross_validate_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Mean log-loss of each penalty over five folds, copies of a record kept
    together.  The model with the best penalty (the larger on a tie) is fitted on all
    rows and saved with its encoders for the detection job."""
    labeled = labeled_readings(spark, folder)
    vocabulary = learned(learn_encoders(labeled))
    rows = complete_labelled(labeled)
    judged, found = losses(rows, vocabulary)
    best = min(zip(found, PENALTIES, strict=False), key=lambda pair: (pair[0], -pair[1]), default=(None, None))[1]
    if best is not None:
        saved_model(fit_classifier(rows, vocabulary, reg_param=2 * best))
    table = [(penalty, judged, loss, penalty == best) for penalty, loss in zip(PENALTIES, found, strict=False)]
    return spark.createDataFrame(table, "penalty double, rows long, log_loss double, chosen boolean")


def detect_alerts_trained_model(spark: SparkSession, folder: str) -> DataFrame:
    """The detection job with the learned vocabulary and trained classifier
    in place of the fixed rule, both saved before and loaded once; values outside
    the vocabulary are rejected.  Returns the alerts table that it writes."""
    model = saved_model(train_model(spark, folder)[0])
    scored = detect(heartbeat_log(spark, folder), model=model, vocabulary=model.vocabulary)
    return stored(distinct_records(alert_payload(scored, vocabulary=model.vocabulary)).select(*ALERT_COLUMNS), "alerts")


def fixed_rule_predictor() -> LinearRule:
    """Predictor factory for :func:`score_external_predictor`: the fixed
    linear rule as an object with ``predict``."""
    return LinearRule()


def score_external_predictor(spark: SparkSession, folder: str) -> DataFrame:
    """Score accepted readings with a user-supplied predictor object over
    Arrow batches (here the fixed rule, so results can be checked)."""
    scored = distinct_records(detect(heartbeat_log(spark, folder)).select(*scored_columns()))
    return score_external(scored, fixed_rule_predictor)


def feature_values(readings: DataFrame, live: bool) -> DataFrame:
    """How often each feature has each value: numbers and texts in a column of
    their own, counted as live or training values."""
    present = F.when(~F.isnan("Oldpeak") & ~non_finite(), F.col("Oldpeak"))
    rows = readings.withColumn("RestingECG", rewrite_aliases(F.col("RestingECG"), ECG_ALIASES)).withColumn("Oldpeak", present)
    number, text = F.lit(None).cast("double"), F.lit(None).cast("string")
    pairs = [
        F.struct(
            F.lit(f).alias("feature"),
            (text if f in NUMERIC else F.col(f)).alias("text"),
            (F.col(f).cast("double") if f in NUMERIC else number).alias("number"),
        )
        for f in FEATURES
    ]
    counts = rows.select(F.inline(F.array(*pairs))).where("text is not null or number is not null").groupBy("feature", "text", "number").count()
    n = F.col("count")
    return counts.select("feature", "text", "number", (n if live else F.lit(0)).alias("live"), (F.lit(0) if live else n).alias("training"))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far live readings have moved from the training set, per feature, from
    0 to 1: for numbers the greatest distance between the two cumulative
    distributions, for texts half the summed difference of the values' shares.

    Values are counted before anything is ordered, and a feature with many distinct
    values is ordered in several tasks."""
    log = distinct_records(parse_log(heartbeat_log(spark, folder)).select("partition", "offset", *FEATURES))
    values = feature_values(log, True).unionByName(feature_values(labeled_readings(spark, folder), False))
    counts = values.groupBy("feature", "text", "number").agg(F.sum("live").alias("live"), F.sum("training").alias("training"))
    ordered = totals_before(counts, ["feature"], ["text", "number"], ["live", "training"])
    features = spark.range(1).select(F.explode(F.array(*map(F.lit, FEATURES))).alias("feature"))
    totals = ordered.groupBy("feature").agg(F.sum("live").alias("live_values"), F.sum("training").alias("training_values"))

    def difference(live: Column, training: Column) -> Column:
        return F.abs(F.try_divide(live, "live_values") - F.try_divide(training, "training_values"))

    below = difference(F.col("live_before") + F.col("live"), F.col("training_before") + F.col("training"))
    at = difference(F.col("live"), F.col("training"))
    drift = ordered.join(F.broadcast(totals), "feature").groupBy("feature").agg(
        F.first("live_values").alias("live_values"),
        F.first("training_values").alias("training_values"),
        F.when(F.col("feature").isin(NUMERIC), F.max(below)).otherwise(F.sum(at) / 2).alias("drift"),
    )
    none = F.lit(0).cast("long")
    return features.join(drift, "feature", "left").select(
        "feature", F.coalesce("live_values", none).alias("live_values"), F.coalesce("training_values", none).alias("training_values"), "drift"
    )

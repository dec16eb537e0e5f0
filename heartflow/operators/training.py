"""Learning the encoders and the classifier, and keeping them together.

A scoring job needs a fitted classifier and one label encoder per
categorical column.  Both are learned with Spark, the vocabulary by a
distinct aggregate and the classifier with MLlib, and both are saved side
by side so a scoring job loads them once before it starts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heartflow.operators.encode import LearnedVocabulary, Vocabulary, add_codes, rewrite_aliases
from heartflow.operators.sequence import totals_before
from heartflow.schema import CATEGORICAL, ECG_ALIASES, FEATURES
from heartflow.session import run_folder

LABEL = "HeartDisease"
VECTOR = "_features"


def complete_labelled(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows with all 11 features and the label present and Oldpeak finite."""
    cond = F.col(label).isNotNull()
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    cond = cond & ~F.isnan("Oldpeak") & ~F.col("Oldpeak").isin(float("inf"), float("-inf"))
    return df.where(cond)


def holdout_split(df: DataFrame, key: str = "sample_id", folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Deterministic split: rows with ``key % folds == 0`` are the holdout."""
    hold = F.pmod(F.col(key), F.lit(folds)) == 0
    return df.where(~hold), df.where(hold)


def fit_encoders(
    df: DataFrame,
    columns: Sequence[str] = CATEGORICAL,
    aliases: Mapping[str, str] = ECG_ALIASES,
    alias_column: str = "RestingECG",
) -> DataFrame:
    """Vocabulary of each categorical column: ``(field, value, code)``.

    Aliases are rewritten first; distinct non-null values are compared
    exactly and numbered from 0 in code-point order.  The distinct step is
    an aggregate with map-side combining, so only distinct values are numbered,
    and a field with many of them is numbered in several tasks.
    """
    df = df.withColumn(alias_column, rewrite_aliases(F.col(alias_column), aliases))
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in columns]))
    values = df.select(pairs).where(F.col("value").isNotNull()).distinct()
    numbered = totals_before(values.withColumn("one", F.lit(1)), ["field"], ["value"], ["one"])
    return numbered.select("field", "value", F.col("one_before").cast("int").alias("code"))


def learned(encoders: DataFrame) -> LearnedVocabulary:
    """The encoder table written once, for all the joins with it."""
    path = run_folder(encoders.sparkSession, "vocabulary")
    encoders.write.parquet(path)
    return LearnedVocabulary(encoders.sparkSession.read.schema(encoders.schema).parquet(path))


def encode_features(df: DataFrame, vocabulary: Vocabulary, aliases: Mapping[str, str] = ECG_ALIASES) -> DataFrame:
    """Replace the categorical columns by their codes (after aliases) and
    widen Oldpeak to double; unseen values become null."""
    out = df.withColumn("RestingECG", rewrite_aliases(F.col("RestingECG"), aliases))
    out = add_codes(out, vocabulary, "_encoded")
    out = out.drop(*vocabulary).withColumnsRenamed({f + "_encoded": f for f in vocabulary})
    return out.withColumn("Oldpeak", F.col("Oldpeak").cast("double"))


def assemble(df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(inputs), outputCol=VECTOR, handleInvalid="error").transform(df)


class HeartModel:
    """A fitted classifier with the vocabulary it was trained on."""

    def __init__(self, classifier, vocabulary: LearnedVocabulary):
        self.classifier = classifier
        self.vocabulary = vocabulary

    def transform(self, df: DataFrame, inputs: Mapping[str, str] | None = None) -> DataFrame:
        """Add ``prediction`` (int) to rows whose features are encoded;
        ``inputs`` maps each feature to the column holding it."""
        inputs = dict(inputs or {f: f for f in FEATURES})
        assembled = assemble(df, [inputs[f] for f in FEATURES])
        model = self.classifier.copy()
        model.setFeaturesCol(VECTOR).setPredictionCol("_prediction")
        model.setRawPredictionCol("_raw").setProbabilityCol("_probability")
        out = model.transform(assembled)
        return out.withColumn("prediction", F.col("_prediction").cast("int")).drop(
            VECTOR, "_raw", "_probability", "_prediction"
        )

    def save(self, path: str) -> None:
        """Save the classifier and its vocabulary under one folder."""
        self.classifier.write().overwrite().save(f"{path}/classifier")
        self.vocabulary.table.write.mode("overwrite").parquet(f"{path}/vocabulary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "HeartModel":
        """Load a saved model once, before scoring starts."""
        classifier = LogisticRegressionModel.load(f"{path}/classifier")
        return cls(classifier, LearnedVocabulary(spark.read.parquet(f"{path}/vocabulary")))


def fit_classifier(
    train: DataFrame,
    vocabulary: LearnedVocabulary,
    label: str = LABEL,
    reg_param: float = 0.01,
    max_iter: int = 200,
) -> HeartModel:
    """Fit logistic regression on encoded training rows.  L-BFGS runs as
    tree aggregations over the partitions; the fit is deterministic for a
    given input."""
    encoded = encode_features(train, vocabulary)
    data = assemble(encoded, FEATURES).select(VECTOR, F.col(label).cast("double").alias("label"))
    lr = LogisticRegression(featuresCol=VECTOR, labelCol="label", regParam=reg_param, elasticNetParam=0.0, maxIter=max_iter)
    return HeartModel(lr.fit(data), vocabulary)

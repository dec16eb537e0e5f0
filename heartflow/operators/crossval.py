"""Choose the penalty of a logistic regression by cross-validation.

Equal rows are one row with a weight, so copies are always on the same side of a
split and a row repeated a million times costs no more than one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heartflow.operators.encode import LearnedVocabulary
from heartflow.operators.training import LABEL, VECTOR, assemble, encode_features
from heartflow.schema import FEATURES
from heartflow.sinks.tables import stored

PENALTIES = (0.0005, 0.005, 0.05, 0.5)


def weighted_folds(rows: DataFrame, key: str = "sample_id", folds: int = 5) -> DataFrame:
    """Distinct labelled rows with their number of ``copies`` and their ``fold``,
    which follows from the smallest key among them."""
    return rows.groupBy(*FEATURES, LABEL).agg(F.count(F.lit(1)).alias("copies"), F.pmod(F.min(key), F.lit(folds)).cast("int").alias("fold"))


def standardised(rows: DataFrame, train: DataFrame) -> DataFrame:
    """The features of ``rows`` with the mean and deviation that they have in
    ``train``; one that is constant there becomes 0."""
    n = F.sum("copies")
    means = train.agg(*[(F.sum(F.col("copies") * F.col(f)) / n).alias(f) for f in FEATURES]).first()
    squares = train.agg(*[(F.sum(F.col("copies") * (F.col(f) - means[f]) ** 2) / n).alias(f) for f in FEATURES]).first()
    return rows.withColumns({f: (F.col(f) - means[f]) / squares[f] ** 0.5 if squares[f] > 0 else F.lit(0.0) for f in FEATURES})


def losses(rows: DataFrame, vocabulary: LearnedVocabulary, penalties: Sequence[float] = PENALTIES) -> tuple[int, list[float]]:
    """The number of complete labelled ``rows``, and for each penalty their mean
    log-loss, each row judged by a model fitted without its fold.  Needs rows in at
    least two folds."""
    encoded = stored(encode_features(weighted_folds(rows), vocabulary).withColumn(LABEL, F.col(LABEL).cast("double")), "folds")
    judged, total = 0, [0.0] * len(penalties)
    for (fold,) in sorted(encoded.select("fold").distinct().collect()):
        held = F.col("fold") == fold
        scaled = standardised(encoded, encoded.where(~held)).persist()
        try:
            train = assemble(scaled.where(~held), FEATURES)
            sums = []
            for penalty in penalties:
                fitted = LogisticRegression(
                    featuresCol=VECTOR, labelCol=LABEL, weightCol="copies", regParam=2 * penalty, standardization=False, maxIter=1000, tol=1e-10
                ).fit(train)
                score = reduce(add, [F.col(f) * float(w) for f, w in zip(FEATURES, fitted.coefficients, strict=True)], F.lit(fitted.intercept))
                against = (1 - 2 * F.col(LABEL)) * score
                loss = F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(against)))
                sums.append(F.sum(F.col("copies") * loss))
            rows_held, *found = scaled.where(held).agg(F.sum("copies"), *sums).first()
        finally:
            scaled.unpersist()
        judged += rows_held
        total = [a + b for a, b in zip(total, found, strict=True)]
    return judged, [t / judged for t in total] if judged else []

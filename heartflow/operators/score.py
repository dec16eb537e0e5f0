"""Scoring encoded readings.

A model adds ``prediction`` (0 or 1) to a frame whose feature columns hold
encoded values in model order.  Three kinds are supported:

* :class:`LinearRule` — a weighted sum compiled to one column expression;
  it runs inside whole-stage code generation.
* :class:`SparkModel` — a fitted MLlib ``PipelineModel`` (see
  :mod:`heartflow.operators.training`).
* :class:`PythonModel` — any Python object with ``predict``, applied to Arrow
  batches of rows and built once per Python worker.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heartflow.schema import FEATURES, FIXED_RULE_BIAS, FIXED_RULE_WEIGHTS
from heartflow.session import ship_package


class LinearRule:
    """``score = sum(weight * feature) + bias``; predicts 1 when score > 0."""

    def __init__(self, weights: Mapping[str, float] = FIXED_RULE_WEIGHTS, bias: float = FIXED_RULE_BIAS):
        self.weights = dict(weights)
        self.bias = float(bias)

    def score_column(self, features: Mapping[str, Column] | None = None) -> Column:
        expr = None
        for name, w in self.weights.items():
            col = features[name] if features else F.col(name)
            term = F.lit(w) * col.cast("double")
            expr = term if expr is None else expr + term
        return (expr if expr is not None else F.lit(0.0)) + F.lit(self.bias)

    def transform(self, df: DataFrame, features: Mapping[str, Column] | None = None) -> DataFrame:
        s = self.score_column(features)
        return df.withColumn("score", s).withColumn("prediction", (F.col("score") > 0).cast("int"))

    def predict(self, batch: pd.DataFrame) -> np.ndarray:
        """The same rule over a pandas batch of encoded features."""
        s = np.zeros(len(batch), dtype="float64")
        for name, w in self.weights.items():
            s = s + w * batch[name].to_numpy(dtype="float64")
        s = s + self.bias
        return (s > 0).astype("int32")


FIXED_RULE = LinearRule()


_PREDICTORS: dict[str, object] = {}


def _worker_predictor(key: str, make_predictor: Callable[[], object]) -> object:
    """Build the predictor at most once per Python worker process."""
    p = _PREDICTORS.get(key)
    if p is None:
        p = make_predictor()
        _PREDICTORS[key] = p
    return p


class PythonModel:
    """A user's Python object as a model of the detection job.

    ``make_predictor()`` is called on executors, once per Python worker, and
    its ``predict(batch)`` gets Arrow batches of encoded features as a pandas
    frame and returns one 0/1 per row.
    """

    def __init__(self, make_predictor: Callable[[], object], features: Sequence[str] = FEATURES):
        self.make_predictor = make_predictor
        self.features = list(features)
        self.key = uuid.uuid4().hex

    def transform(self, df: DataFrame, inputs: Mapping[str, str] | None = None) -> DataFrame:
        """Add ``prediction`` (int); ``inputs`` maps each feature to the column
        that holds it."""
        ship_package(df.sparkSession)
        inputs = dict(inputs or {f: f for f in self.features})
        key, make_predictor, features = self.key, self.make_predictor, self.features

        def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            predictor = _worker_predictor(key, make_predictor)
            for batch in batches:
                found = predictor.predict(batch[features]) if len(batch) else []
                yield pd.Series(np.asarray(found, dtype="int32"))

        # Spark would otherwise call the model again where a filter follows.
        score = F.pandas_udf(predict, "int", F.PandasUDFType.SCALAR_ITER).asNondeterministic()
        return df.withColumn("prediction", score(F.struct(*[F.col(inputs[f]).alias(f) for f in features])))


def score_external(
    df: DataFrame,
    make_predictor: Callable[[], object],
    features: Sequence[str] = FEATURES,
    keep: Sequence[str] = ("partition", "offset"),
) -> DataFrame:
    """``keep`` and the ``prediction`` of a user's Python object for each row
    of encoded ``features`` (see :class:`PythonModel`)."""
    return PythonModel(make_predictor, features).transform(df).select(*keep, "prediction")

"""Cross-validated penalties against Newton's method in NumPy."""

import numpy as np
import pytest

from conftest import folder
from heartflow.operators.training import LABEL, complete_labelled
from heartflow.plans import training
from heartflow.schema import CATEGORICAL, FEATURES


def newton(x, y, penalty):
    x = np.c_[x, np.ones(len(x))]
    ridge = np.diag([2 * penalty] * (x.shape[1] - 1) + [0.0])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T * (p * (1 - p)) @ x / len(x) + ridge, x.T @ (p - y) / len(x) + ridge @ w)
    return w


def test_losses_equal_exact_minimisers(spark):
    data = folder("odd")
    rows = complete_labelled(training.labeled_readings(spark, data)).collect()
    codes = {(r.field, r.value): r.code for r in training.fit_encoders(spark, data).collect()}
    first = {}
    for r in rows:
        same = tuple(r[c] for c in [*FEATURES, LABEL])
        first[same] = min(first.get(same, r.sample_id), r.sample_id)
    fold = np.array([first[tuple(r[c] for c in [*FEATURES, LABEL])] % 5 for r in rows])

    def number(r, f):
        value = "ST" if f == "RestingECG" and r[f] == "Abnormal" else r[f]
        return codes[f, value] if f in CATEGORICAL else value

    x = np.array([[number(r, f) for f in FEATURES] for r in rows], dtype=float)
    y = np.array([r[LABEL] for r in rows], dtype=float)
    found = {r.penalty: r for r in training.cross_validate_classifier(spark, data).collect()}
    want = {}
    for penalty in (0.0005, 0.005, 0.05, 0.5):
        total = 0.0
        for k in range(5):
            own = x[fold != k]
            deviation = own.std(axis=0)
            scaled = (x - own.mean(axis=0)) / np.where(deviation > 0, deviation, np.inf)
            w = newton(scaled[fold != k], y[fold != k], penalty)
            score = np.c_[scaled, np.ones(len(x))][fold == k] @ w
            total += np.log1p(np.exp((1 - 2 * y[fold == k]) * score)).sum()
        want[penalty] = total / len(rows)
    assert found.keys() == want.keys()
    for penalty, loss in want.items():
        assert found[penalty].rows == len(rows)
        assert found[penalty].log_loss == pytest.approx(loss, rel=1e-5)
        assert found[penalty].chosen == (loss == min(want.values()))

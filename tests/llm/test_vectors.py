"""Near-duplicate vectors against all pairs."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import types as T

from heartflow.llm import vectors

SCHEMA = T.StructType([T.StructField("vec_id", T.LongType()), T.StructField("embedding", T.ArrayType(T.FloatType())), T.StructField("label", T.IntegerType())])


def test_links_and_components(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 20)  # so that groups are split into blocks
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 32))
    near = np.concatenate([base, *(base[:30] + rng.normal(size=(30, 32)) * s for s in (0.02, 0.05, 0.1, 0.25))]).astype(np.float32)
    near = np.concatenate([near, near[:3], near[:1] * 2, base[:1] + rng.normal(size=(80, 32)) * 0.02]).astype(np.float32)
    rows = [(i, v.tolist(), int(i % 40 % 2)) for i, v in enumerate(near)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1], None)]
    got = {r["key"]: (r["links"], r["component"]) for r in vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}

    x = near.astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[: len(x)]])
    linked = (x @ x.T >= 0.98) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    assert all(got[i][0] <= linked[i].sum() for i in range(len(x)))
    assert sum(got[i][0] for i in range(len(x))) >= 0.97 * linked.sum() > 1000
    assert all(got[i] == (0, i) for i in [*range(1000, 1005), 2000, 2001])
    assert vectors.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("size", [8, 16, 64])
@pytest.mark.parametrize("rows", [1000, 1 << 26])
def test_tables_hold_nine_in_ten_pairs_at_the_least_cosine(size, rows):
    rng = np.random.default_rng(size)
    layout = vectors.Layout.of(rows, 0.98)
    x = rng.normal(size=(4000, size))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = rng.normal(size=x.shape)
    aside -= (aside * x).sum(axis=1, keepdims=True) * x
    y = 0.98 * x + (1 - 0.98**2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    turn = layout.rotations(x[:1000])
    assert (layout.pieces(x, turn) == layout.pieces(y, turn)).any(axis=1).mean() >= 0.9


def test_a_crowded_group_takes_little_memory():
    rng = np.random.default_rng(1)
    near = rng.normal(size=64) + rng.normal(size=(4000, 64)) * 0.01
    rows = pd.DataFrame({"group": 1, "nth": 11, "one": 0, "other": 1, "block": np.arange(4000) % 2, "node": np.arange(4000), "copies": 1})
    rows["vector"], rows["code"] = list(near), list(rng.integers(0, 1 << 40, (4000, 12)))
    tracemalloc.start()
    found = pd.concat(vectors.compared(0.98)(iter([rows])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["links"].sum() == 4000 * 2000
    assert peak < 150 << 20

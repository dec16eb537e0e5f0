import math

import numpy as np
import pytest

from heartflow.llm import vector_codes
from heartflow.llm.vector_codes import compressed, grown, owned


def plain_codes(rows, entries, rounds=4, parts=4):
    """The same clustering without trees, by comparing everything."""
    kept = sorted((key, [math.floor(1024 * x) for x in v]) for key, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    codes, errors, books = [], np.zeros(len(kept), dtype=np.int64), []
    for points in np.split(np.array([v for _, v in kept], dtype=np.int64), parts, axis=1):
        book = points[:entries].copy()
        for last in [False] * rounds + [True]:
            away = ((points[:, None] - book[None]) ** 2).sum(axis=2)
            own = away.argmin(axis=1)
            for entry in [] if last else set(own.tolist()):
                book[entry] = points[own == entry].sum(axis=0) // (own == entry).sum()
        codes.append(own)
        errors += away.min(axis=1)
        books.append(book)
    return {key: (c, e) for (key, _), *c, e in zip(kept, *codes, errors, strict=True)}, books


@pytest.mark.parametrize("shape", ["spread", "clustered", "equal"])
def test_trees_find_the_nearest_entry(shape):
    draw = np.random.default_rng(7)
    points = {
        "spread": draw.integers(-500, 500, (3000, 3)),
        "clustered": draw.integers(0, 9, (3000, 1)) * 10_000 + draw.integers(0, 50, (3000, 3)),
        "equal": np.full((3000, 3), 5),
    }[shape].astype(np.int32)
    tree, entries = grown(points), points[:60].astype(np.int64)
    if shape == "clustered":
        entries = np.repeat(np.arange(9)[:, None] * 10_000, 3, axis=1) + 25
    balls, owners, alone, nearest = owned(tree, entries)
    found = np.full(len(points), -1)
    for ball, entry in zip(balls, owners, strict=True):
        found[tree.order[tree.begin[ball] : tree.end[ball]]] = entry
    found[tree.order[alone]] = nearest
    assert (found == ((points[:, None].astype(np.int64) - entries) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert shape == "spread" or len(alone) < len(points) / 10  # balls are owned whole where points lie close


def test_codes_equal_plain_clustering(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "TREE", 150)  # several trees in a task
    draw = np.random.default_rng(11)
    vectors = [[float(x) for x in np.float32(v)] for v in draw.normal(size=(900, 8))]
    odd = [None, [None] * 8, [math.nan] * 8, [math.inf] + [0.0] * 7, [0.0] * 8, vectors[3], vectors[3]]
    rows = list(enumerate(odd + vectors))
    df = spark.createDataFrame([(k, v, "x", 1) for k, v in rows], "vec_id long, embedding array<float>, codes string, error int").repartition(3)
    coded, books = compressed(df, entries=20)
    want, want_books = plain_codes(rows, 20)
    got = {r["row"]["vec_id"]: (r["codes"], r["error"]) for r in coded.collect()}
    assert got == {k: ([int(x) for x in c], int(e)) for k, (c, e) in want.items()}
    assert all((a == b).all() for a, b in zip(books, want_books, strict=True))


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    rows = [(1, [1.0, 2.0, 3.0, 4.0]), (1, [1.0, 2.0, 3.0, 4.0]), (2, [5.0]), (3, [1e300, 0.0, 0.0, 0.0])]
    coded, _ = compressed(spark.createDataFrame(rows, schema))
    assert [(r["row"]["vec_id"], r["error"]) for r in coded.orderBy("row.vec_id").collect()] == [(1, 0), (1, 0), (3, 0)]
    assert compressed(spark.createDataFrame([], schema))[0].collect() == []

"""Compressed vectors: one codebook entry for each part of a vector.

The codebooks come from rounds of exact clustering over metric trees.  Each task
builds its trees once, middle-out: far-apart anchors first share out the points,
then balls around anchors are joined upwards and split downwards the same way.
A ball caches the sum and the count of its points.  In a round it inherits the
entries that may be nearest to one of its points, drops those that another entry
beats everywhere inside it, and, once a single entry is left, adds its cached sum
without looking at its points.

Components become the integers ``floor(1024 * x)``, so that results don't depend
on how rows are spread; those beyond 2**28 count as 2**28.  Vectors that are
null, hold null or non-finite components, or differ in length from the vector of
the smallest id have no code and are left out.  Repeated rows each get theirs.
With fewer vectors than entries, the codebooks are shorter.
"""

from __future__ import annotations

import hashlib
import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heartflow.llm.tables import saved
from heartflow.session import ship_package
from heartflow.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
WIDEST = 2**28
# Vectors under one tree, and points that a ball is not split below.
TREE = 8192
LEAF = 32
# Tasks over which the rows of one label are spread.
SPREAD = 64


def integers(vector: Column) -> Column:
    """The vector's integer components, or null if it can't have a code."""
    good = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    bound = F.lit(float(WIDEST))
    whole = F.transform(vector, lambda x: F.floor(F.greatest(-bound, F.least(bound, x.cast("double") * SCALE))).cast("int"))
    return F.when(good, whole)


@dataclass
class Tree:
    """Balls over points; a ball's points lie between ``begin`` and ``end``, and
    its children, if any, come after it."""

    order: np.ndarray
    points: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    children: np.ndarray
    sums: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


def distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=1))


def anchored(points: np.ndarray) -> list[np.ndarray]:
    """The points shared out between far-apart anchors, each to its nearest."""
    owner, away = np.zeros(len(points), dtype=np.int64), distances(points, points[0])
    anchors = [0]
    while len(anchors) <= math.isqrt(len(points)) and away.max() > 0:
        new = int(away.argmax())
        # Only points farther from their anchor than half way to the new one
        # can be nearer to it.
        between = distances(points[anchors], points[new])
        near = np.flatnonzero(2 * away >= between[owner])
        there = distances(points[near], points[new])
        closer = there < away[near]
        owner[near[closer]], away[near[closer]] = len(anchors), there[closer]
        anchors.append(new)
    order = np.argsort(owner, kind="stable")
    return [g for g in np.split(order, np.searchsorted(owner[order], np.arange(1, len(anchors)))) if len(g)]


def joined(groups: list[np.ndarray], points: np.ndarray) -> object:
    """The groups as a binary tree of pairs: always the two balls that fit into
    the smallest common ball are joined."""
    trees: list[object] = list(groups)
    counts = np.array([len(g) for g in groups], dtype=np.float64)
    centres = np.array([points[g].mean(axis=0) for g in groups])
    radii = np.array([distances(points[g], c).max() for g, c in zip(groups, centres, strict=True)])

    def common(i: int) -> np.ndarray:
        size = np.maximum(np.maximum(radii, radii[i]), (distances(centres, centres[i]) + radii + radii[i]) / 2)
        size[i] = math.inf
        return size

    table = np.array([common(i) for i in range(len(groups))])
    for _ in range(len(groups) - 1):
        i, j = divmod(int(table.argmin()), len(groups))
        size = table[i, j]
        trees[i] = (trees[i], trees[j])
        centres[i] = (counts[i] * centres[i] + counts[j] * centres[j]) / (counts[i] + counts[j])
        counts[i] += counts[j]
        radii[i] = size
        gone = np.isinf(table[i])
        row = common(i)
        row[gone] = math.inf
        table[i], table[:, i] = row, row
        table[j], table[:, j] = math.inf, math.inf
        root = i
    return trees[root] if len(groups) > 1 else trees[0]


def grown(points: np.ndarray) -> Tree:
    real = points.astype(np.float64)
    order, begin, end, children = [], [], [], []
    placed = 0
    todo: list[tuple[object, int, int]] = [(np.arange(len(points)), -1, 0)]
    while todo:
        content, parent, side = todo.pop()
        if parent >= 0:
            children[parent][side] = len(begin)
        if isinstance(content, np.ndarray) and len(content) > LEAF:
            groups = anchored(real[content])
            if len(groups) > 1:
                content = joined([content[g] for g in groups], real)
        children.append([-1, -1])
        begin.append(placed)
        if isinstance(content, tuple):
            todo += [(content[1], len(begin) - 1, 1), (content[0], len(begin) - 1, 0)]
        else:
            order.append(content)
            placed += len(content)
        end.append(placed)
    for i in reversed(range(len(begin))):
        if children[i][0] >= 0:
            end[i] = end[children[i][1]]
    rows = np.concatenate(order)
    a, b = np.array(begin), np.array(end)
    running = np.vstack([np.zeros((1, points.shape[1]), dtype=np.int64), np.cumsum(points[rows], axis=0, dtype=np.int64)])
    sums = running[b] - running[a]
    centres = sums / (b - a)[:, None]
    radii = np.array([distances(real[rows[i:j]], c).max() for i, j, c in zip(begin, end, centres, strict=True)])
    return Tree(rows, points[rows], a, b, np.array(children), sums, centres, radii)


def owned(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The balls that one entry owns whole, and its number; and the points of
    balls at the bottom that several entries share, with theirs."""
    half = (entries.astype(np.float64) ** 2).sum(axis=1) / 2
    apart = np.array([distances(entries.astype(np.float64), e) for e in entries])
    first = np.zeros(len(entries), dtype=bool)
    first[np.unique(entries, axis=0, return_index=True)[1]] = True  # of equal entries the lowest wins
    balls, lists = np.array([0]), first[None]
    whole, owners, points, nearest = [], [], [], []
    while len(balls):
        centres = tree.centres[balls]
        score = np.where(lists, half - centres @ entries.T, np.inf)  # grows with the distance
        best = score.argmin(axis=1)
        farther = score - score.min(axis=1, keepdims=True) - tree.radii[balls, None] * apart[best]
        rounding = 1e-9 * (1 + half.max() + (centres**2).sum(axis=1, keepdims=True))
        lists = lists & (farther <= rounding)
        lists[np.arange(len(balls)), best] = True
        alone = lists.sum(axis=1) == 1
        whole.append(balls[alone])
        owners.append(best[alone])
        balls, lists = balls[~alone], lists[~alone]
        bottom = tree.children[balls, 0] < 0
        for ball, some in zip(balls[bottom].tolist(), lists[bottom], strict=True):
            a, b, listed = tree.begin[ball], tree.end[ball], np.flatnonzero(some)
            ours = entries[listed]
            exact = (ours**2).sum(axis=1) - 2 * (tree.points[a:b].astype(np.int64) @ ours.T)
            points.append(np.arange(a, b))
            nearest.append(listed[exact.argmin(axis=1)])
        balls, lists = tree.children[balls[~bottom]].ravel(), np.repeat(lists[~bottom], 2, axis=0)
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate(whole), np.concatenate(owners), np.concatenate([none, *points]), np.concatenate([none, *nearest])


def planted(parts: int, size: int):
    """One row of trees for every ``TREE`` vectors of a partition, with what the
    vectors carry."""
    cuts = np.linspace(0, size, parts + 1).astype(int)[1:-1]

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            carried = table["row"].chunk(0)
            points = table["whole"].chunk(0).flatten().to_numpy().reshape(len(carried), size)
            trees = [pickle.dumps(grown(part)) for part in np.split(points, cuts, axis=1)]
            every = pa.array([0, len(carried)], pa.int32())
            return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(every, carried), pa.array([trees])], ["rows", "trees"])

        held, count = [], 0
        for batch in batches:
            while len(batch):
                taken = batch.slice(0, TREE - count)
                held.append(taken)
                count, batch = count + len(taken), batch.slice(len(taken))
                if count == TREE:
                    yield row(held)
                    held, count = [], 0
        if held:
            yield row(held)

    return plant


def totals(books: list[np.ndarray]):
    """Sum and count of each entry's points, over all trees of a task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = [np.zeros(book.shape, dtype=np.int64) for book in books], [np.zeros(len(book), dtype=np.int64) for book in books]
        for batch in batches:
            for trees in batch["trees"].to_pylist():
                for part, tree in enumerate(map(pickle.loads, trees)):
                    balls, owners, points, nearest = owned(tree, books[part])
                    entry = np.r_[owners, nearest]
                    np.add.at(sums[part], entry, np.vstack([tree.sums[balls], tree.points[points]]))
                    np.add.at(counts[part], entry, np.r_[(tree.end - tree.begin)[balls], np.ones_like(points)])
        rows = [
            (part, entry, int(counts[part][entry]), sums[part][entry].tolist())
            for part in range(len(books))
            for entry in np.flatnonzero(counts[part]).tolist()
        ]
        names = ["part", "entry", "n", "total"]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    return add


def assigned(books: list[np.ndarray]):
    """Each vector's entries and the squared distance to them."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, trees in enumerate(batch["trees"].to_pylist()):
                rows = batch["rows"][i].values
                codes, error = np.zeros((len(rows), len(books)), dtype=np.int32), np.zeros(len(rows), dtype=np.int64)
                for part, tree in enumerate(map(pickle.loads, trees)):
                    own = np.zeros(len(rows), dtype=np.int32)
                    balls, owners, points, nearest = owned(tree, books[part])
                    for ball, entry in zip(balls.tolist(), owners.tolist(), strict=True):
                        own[tree.begin[ball] : tree.end[ball]] = entry
                    own[points] = nearest
                    codes[tree.order, part] = own
                    error[tree.order] += ((tree.points - books[part][own]) ** 2).sum(axis=1)
                edges = pa.array(np.arange(len(rows) + 1) * len(books), pa.int32())
                yield pa.RecordBatch.from_arrays([rows, pa.ListArray.from_arrays(edges, codes.ravel()), pa.array(error)], ["row", "codes", "error"])

    return assign


def compressed(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, list[np.ndarray]]:
    """Every vector that has a code, as ``row`` (its other columns), ``codes``
    (an entry for each part) and ``error`` (squared distance to them), and the
    codebook of each part.  These, of fixed size, are all that leaves the tasks."""
    ship_package(rows.sparkSession)
    carried = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != vector_col])
    whole = rows.select(carried.alias("row"), F.col(id_col).alias("key"), integers(F.col(vector_col)).alias("whole")).filter("whole is not null")
    least = whole.orderBy("key", "whole").select("whole")
    size = len((least.first() or [[]])[0])
    whole = whole.filter(F.size("whole") == size)
    first = [r[0] for r in least.filter(F.size("whole") == size).limit(entries).collect()]
    seeds = np.array(first, dtype=np.int64).reshape(len(first), size)
    cuts = np.linspace(0, size, parts + 1).astype(int)[1:-1]
    books = [book.copy() for book in np.split(seeds, cuts, axis=1)]
    result = T.StructType([whole.schema["row"], *T._parse_datatype_string("codes array<int>, error long").fields])
    if not first:
        return rows.sparkSession.createDataFrame([], result), books
    layout = T.StructType([T.StructField("rows", T.ArrayType(whole.schema["row"].dataType)), T.StructField("trees", T.ArrayType(T.BinaryType()))])
    trees = saved(whole.select("row", "whole").mapInArrow(planted(parts, size), layout), "vector_trees")
    longest = max(book.shape[1] for book in books)
    for _ in range(rounds):
        found = trees.select("trees").mapInArrow(totals(books), "part int, entry int, n long, total array<long>").groupBy("part", "entry")
        sums = [F.sum(F.get("total", F.lit(i))).alias(f"c{i}") for i in range(longest)]
        for part, entry, n, *total in found.agg(F.sum("n"), *sums).collect():
            books[part][entry] = [t // n for t in total[: books[part].shape[1]]]
    return trees.mapInArrow(assigned(books), result), books


def vector_code_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Code of every embedding, its error, that of all vectors with its label, and
    a digest of the codebooks that they were coded with."""
    coded, books = compressed(read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    coded = saved(coded.select("row.vec_id", "row.label", "codes", "error"), "vector_codes")
    spread = F.sequence(F.lit(0), F.lit(SPREAD - 1))
    sums = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")).select("*", F.explode(spread).alias("slice"))
    ours = F.col("label").eqNullSafe(F.col("same")) & (F.pmod(F.xxhash64("vec_id"), F.lit(SPREAD)) == F.col("slice"))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return coded.join(sums, ours).select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

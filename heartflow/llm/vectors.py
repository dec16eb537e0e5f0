"""Near-duplicate vectors by iterative quantisation and multi-index tables.

Rotations are learned on a bounded sample (``SAMPLE`` vectors) so that the
signs of a rotated vector are a balanced code that keeps angles.  The code is
cut into pieces, and each piece is a table: vectors of one label that agree in
a piece are compared by the cosine of the original vectors.  A pair that meets
in several tables counts in the first.

Only vectors with equal, non-null labels are linked.  Vectors that are null,
all zero, or hold null or non-finite values link with nothing.  Equal vectors
are one node with a weight.  A piece that many vectors share is split into
blocks, and pairs of blocks are compared in separate tasks.

The tables miss a pair if every piece differs.  The longer a piece, the fewer
vectors share it, so pieces grow with the table, and so many are taken that at the
least cosine one pair in a hundred or fewer is missed; closer pairs hardly ever.
Short vectors are rotated more often to give as many pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heartflow.llm.components import components
from heartflow.llm.tables import bounded_sample, group_edges, saved, whole_groups
from heartflow.session import ship_package
from heartflow.sources.tables import read_table

SAMPLE = 10_000
ROUNDS = 30
PIECE = 16  # bits at least
MISSED = 0.006
BLOCK = 2_000
SLICE = 64


def learn_rotation(sample: np.ndarray, seed: int) -> np.ndarray:
    """An orthogonal matrix under which the signs of the vectors are as close as
    they can be to the vectors."""
    size = sample.shape[1]
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    if len(sample) < size:
        return turn
    main = np.linalg.eigh(sample.T @ sample)[1]
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd((sample @ main).T @ np.where(sample @ main @ turn >= 0, 1.0, -1.0))
        turn = left @ right
    return main @ turn


@dataclass(frozen=True)
class Layout:
    """The length of a piece in bits, and the number of pieces."""

    bits: int
    tables: int

    @classmethod
    def of(cls, rows: int, least: float) -> Layout:
        """Pieces that some 16 of ``rows`` evenly spread vectors share.  Two vectors
        at the cosine ``least`` differ in a bit as often as a plane parts them."""
        bits = max(PIECE, ceil(log2(max(rows, 1))) - 4)
        agree = (1 - acos(min(least, 0.9999)) / pi) ** bits
        return cls(bits, ceil(log(MISSED) / log(1 - agree)))

    def rotations(self, vectors: np.ndarray) -> np.ndarray:
        """Several rotations side by side, each learned from another start."""
        count = ceil(self.bits * self.tables / max(1, vectors.shape[1]))
        return np.hstack([learn_rotation(vectors, seed) for seed in range(count)])

    def pieces(self, vectors: np.ndarray, turn: np.ndarray) -> np.ndarray:
        """The code of every vector, one number for each piece."""
        bits = (vectors @ turn[:, : self.bits * self.tables] >= 0).reshape(len(vectors), self.tables, self.bits)
        return bits @ (1 << np.arange(self.bits, dtype=np.int64))


def unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), dtype=np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def usable(label: Column, vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return label.isNotNull() & vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def coded(layout: Layout, turns: dict[int, np.ndarray]):
    """The pieces of each vector's code."""

    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].map(len)):
                if size not in turns:
                    turns[size] = layout.rotations(np.empty((0, size)))
                yield rows.assign(code=list(layout.pieces(unit(rows["vector"]), turns[size])))

    return codes


def compared(least: float):
    """Within each group: ``a`` with itself and ``links``, the weight of its
    partners, and the links ``a``, ``b`` of a spanning forest."""

    def pairs(rows: pd.DataFrame) -> list[tuple]:
        table, same = rows["nth"].iat[0], rows["one"].iat[0] == rows["other"].iat[0]
        x, codes = unit(rows["vector"]), np.array(rows["code"].tolist())[:, :table]
        node, weight, block = rows["node"].to_numpy(), rows["copies"].to_numpy(), rows["block"].to_numpy()
        near = np.zeros((len(x), len(x)), dtype=bool)
        links = np.zeros(len(x))
        for start in range(0, len(x), SLICE):  # pairs i < j, a few rows at a time
            close = np.triu(x[start : start + SLICE] @ x[start:].T >= least, 1)
            i, j = (at + start for at in np.nonzero(close))
            new = ~(codes[i] == codes[j]).any(axis=1)
            if not same:
                new &= block[i] != block[j]
            i, j = i[new], j[new]
            near[i, j] = near[j, i] = True
            links += np.bincount(i, weight[j], len(x)) + np.bincount(j, weight[i], len(x))
        out = [(int(node[k]), int(node[k]), int(links[k])) for k in np.flatnonzero(links)]
        rest = links > 0
        while rest.any():
            ready = [int(rest.argmax())]
            rest[ready] = False
            while ready:
                one = ready.pop()
                found = np.flatnonzero(near[one] & rest)
                rest[found] = False
                ready += found.tolist()
                out += [(int(node[one]), int(node[k]), 0) for k in found]
        return out

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "group"):
            edges, out = group_edges(rows["group"].to_numpy()).tolist(), []
            for a, b in zip(edges, edges[1:], strict=False):
                if b - a > 1:
                    out += pairs(rows.iloc[a:b])
            yield pd.DataFrame(out, columns=["a", "b", "links"], dtype=np.int64)

    return compare


def near_vectors(rows: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``key``, ``links`` (other vectors linked to it) and ``component`` (the
    smallest key reachable over links) of every vector."""
    spark = rows.sparkSession
    ship_package(spark)
    label, vector = F.col(label_col), F.col(vector_col)
    ok = F.coalesce(usable(label, vector), F.lit(False))
    keyed = rows.select(F.col(id_col).alias("key"), F.when(ok, F.xxhash64(label, vector)).alias("node"), label.alias("label"), vector.alias("vector"))
    nodes = keyed.filter("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("key").alias("least")
    )
    sample = bounded_sample(nodes.select("node", "vector"), SAMPLE, "node").toPandas()["vector"]
    layout = Layout.of(nodes.count(), least)
    turns = {n: layout.rotations(unit(same)) for n, same in sample.groupby(sample.map(len))}

    schema = T.StructType([*nodes.drop("least").schema, T.StructField("code", T.ArrayType(T.LongType()))])
    codes = saved(nodes.drop("least").mapInPandas(coded(layout, turns), schema), "vector_codes")
    piece = F.xxhash64("label", F.size("vector"), "nth", "piece")
    entries = codes.select("node", F.posexplode("code").alias("nth", "piece"), "label", "vector").select("node", "nth", piece.alias("entry"))
    sizes = saved(entries.groupBy("entry").agg(F.count("*").alias("n")).filter("n > 1"), "vector_tables")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = (
        entries.join(sizes, "entry")
        .select("node", "nth", "entry", blocks.alias("blocks"), F.pmod("node", blocks).cast("int").alias("block"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
        .select("node", "nth", "block", "entry", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"))
        .join(codes.select("node", "vector", "code", "copies"), "node")
        .withColumn("group", F.xxhash64("entry", "one", "other"))
        .drop("entry")
    )
    found = saved(
        placed.repartition("group").sortWithinPartitions("group").mapInPandas(compared(least), "a long, b long, links long"), "vector_links"
    )
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = components(found.filter("a != b").select("a", "b"))
    of_node = saved(
        nodes.select("node", "copies", "least")
        .join(links, "node", "left")
        .join(groups, "node", "left")
        .select("node", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("root")),
        "vector_nodes",
    )
    roots = saved(of_node.groupBy("root").agg(F.min("least").alias("component")), "vector_roots")
    return keyed.select("key", "node").join(of_node.join(roots, "root").select("node", "links", "component"), "node", "left").select(
        "key", F.coalesce("links", F.lit(0)).cast("long").alias("links"), F.coalesce("component", "key").alias("component")
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding; one of each component is kept."""
    return near_vectors(read_table(spark, folder, "embeddings")).select(
        F.col("key").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"), (F.col("key") == F.col("component")).alias("kept")
    )

"""Near-duplicate documents by SimHash fingerprints and Golay-code hashing.

A fingerprint has 64 bits: each is set if it is set in over half of the hashes
of the text's word shingles.  Two documents are linked if their fingerprints
differ in few bits (4 at most); linked documents form components.

To find close fingerprints without comparing all, each is cut into segments of
23, 23 and 18 bits.  The binary Golay code has a codeword within three bits of
every 23-bit word, and a word's keys are the codewords of the word and of all
its one-bit neighbours (up to six): words that differ in two bits or fewer
share a key.  If four bits differ over three segments, then either

* one segment is equal and another differs in two bits at most: they are joined
  by the equal segment and a key of the other; or
* all three differ, no one in over two bits and at least two in one: they are
  joined by a key of each.  Of words one bit apart, either the smaller or the
  larger codeword is a key of both, so that only triples with at most one
  smaller codeword are needed.

Within a group of fingerprints with the same keys, distances are verified by
breadth-first search, which gives a spanning forest of the group's links, not
all pairs: a group of thousands of near copies gives as many links as it has
members.

Equal fingerprints are one node, however many documents have them.  Text that
is null or has no words has fingerprint zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, permutations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heartflow.llm.components import components
from heartflow.llm.symbols import LOWER, word_bounds
from heartflow.llm.tables import group_edges, row_keys, saved, whole_groups
from heartflow.session import ship_package
from heartflow.sources.tables import read_table

SEGMENTS = ((41, 23), (18, 23), (0, 18))  # first bit and width
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the code
FARTHEST = 4
SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    data = LOWER[np.frombuffer(text, dtype=np.uint8)]
    starts, ends = word_bounds(data)
    if not len(starts):
        return 0
    joined = b" ".join(data.tobytes().split())
    ends = np.cumsum(ends - starts + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = ends[shingle - 1 :] if len(ends) >= shingle else ends[-1:]
    digest, counts, total = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64), len(last)
    for i in range(0, total, 1 << 16):
        pairs = zip(starts[i : i + (1 << 16)].tolist(), last[i : i + (1 << 16)].tolist(), strict=False)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in pairs], dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > total).tobytes())


@cache
def codeword_table() -> tuple[np.ndarray, np.ndarray]:
    """For each remainder of a word by the generator, the error of at most three
    bits that has it; and the generator's remainder of every 23-bit word."""
    remainder = np.arange(1 << 23, dtype=np.uint32)
    for bit in range(22, 10, -1):
        remainder ^= np.where(remainder >> bit & 1, GENERATOR << (bit - 11), 0).astype(np.uint32)
    errors = np.zeros(1 << 11, dtype=np.uint32)
    for n in range(4):
        for bits in combinations(range(23), n):
            error = sum(1 << b for b in bits)
            errors[remainder[error]] = error
    return errors, remainder.astype(np.uint16)


def nearest(words: np.ndarray) -> np.ndarray:
    """The index (first 12 bits) of the codeword within three bits of each word."""
    errors, remainder = codeword_table()
    return (words ^ errors[remainder[words]]) >> 11


def segment_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Six codeword indices per word, the word's own first; which of them are
    not repeated; and which of those are smaller than the word's own."""
    around = nearest(words[:, None] ^ np.r_[0, 1 << np.arange(23)].astype(np.uint32)[None, :])
    own, others = around[:, :1], np.sort(around[:, 1:], axis=1)
    new = np.diff(others, axis=1, prepend=np.uint32(1 << 20)) != 0
    new &= others != own
    # New ones to the front; there are five at most.
    order = np.argsort(~new, axis=1, kind="stable")[:, :5]
    keys = np.hstack([own, np.take_along_axis(others, order, 1)])
    real = np.hstack([np.ones_like(own, dtype=bool), np.take_along_axis(new, order, 1)])
    return keys.astype(np.uint64), real, real & (keys < own)


def fingerprint_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of all fingerprints: (position of the fingerprint, key)."""
    rows, keys = [], []
    words = [((prints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.uint32) for at, width in SEGMENTS]
    near = [segment_keys(w) for w in words]
    for kind, (i, j) in enumerate(permutations(range(3), 2)):  # one segment equal, a key of another
        key = np.uint64(kind + 1) << np.uint64(40) | words[i].astype(np.uint64)[:, None] << np.uint64(12) | near[j][0]
        at, which = np.nonzero(near[j][1])
        rows.append(at)
        keys.append(key[at, which])
    (a, ra, sa), (b, rb, sb), (c, rc, sc) = near
    triple = a[:, :, None, None] << np.uint64(24) | b[:, None, :, None] << np.uint64(12) | c[:, None, None, :]
    smaller = sa[:, :, None, None].astype(np.int8) + sb[:, None, :, None] + sc[:, None, None, :]
    at, x, y, z = np.nonzero(ra[:, :, None, None] & rb[:, None, :, None] & rc[:, None, None, :] & (smaller < 2))
    return np.concatenate([*rows, at]), np.concatenate([*keys, triple[at, x, y, z]])


def forest(prints: np.ndarray, farthest: int) -> list[tuple[int, int]]:
    """Links of a spanning forest among distinct fingerprints."""
    links, rest = [], prints
    while len(rest):
        ready, rest = [rest[0]], rest[1:]
        while ready and len(rest):
            one = ready.pop()
            close = np.bitwise_count(rest ^ one) <= farthest
            if close.any():
                found = rest[close]
                links += [(int(one), int(x)) for x in found]
                ready += list(found)
                rest = rest[~close]
    return links


def linked(farthest: int):
    """Links within each group of equal keys; expects rows sorted by key."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "key"):
            prints, edges = rows["print"].to_numpy(np.int64).view(np.uint64), group_edges(rows["key"].to_numpy())
            starts, sizes = edges[:-1], np.diff(edges)
            pairs = starts[sizes == 2]
            pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= farthest]
            found = list(zip(prints[pairs].tolist(), prints[pairs + 1].tolist(), strict=True))
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
                found += forest(prints[start : start + size], farthest)
            out = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pd.DataFrame({"a": out[:, 0], "b": out[:, 1]}).drop_duplicates()

    return links


def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["print"].to_numpy(np.int64).view(np.uint64)
        for i in range(0, len(prints), 2000):
            rows, keys = fingerprint_keys(prints[i : i + 2000])
            yield pd.DataFrame({"key": keys.view(np.int64), "print": prints[i : i + 2000][rows].view(np.int64)})


def fingerprint_links(prints: DataFrame, farthest: int = FARTHEST) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (column ``print``,
    distinct) at most ``farthest`` (0 to 4) bits apart."""
    if not 0 <= farthest <= FARTHEST:
        raise ValueError(f"these keys find distances up to {FARTHEST} bits")
    groups = prints.mapInPandas(keyed, "key long, print long").repartition("key").sortWithinPartitions("key")
    return groups.mapInPandas(linked(farthest), "a long, b long").distinct()


def classes(docs: DataFrame, shingle: int, farthest: int, id_col: str, text_col: str) -> DataFrame:
    """``key``, ``row_a``, ``row_b`` (see ``row_keys``), ``print`` and ``root`` (a
    fingerprint that stands for the component) of every document."""
    ship_package(docs.sparkSession)

    def printed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch["text"]], dtype=np.uint64)
            yield batch.drop(columns="text").assign(print=prints.view(np.int64))

    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text")
    source = docs.select(F.col(id_col).alias("key"), *row_keys(id_col, text_col), text)
    prints = saved(source.mapInPandas(printed, source.drop("text").schema.add("print", "long")), "fingerprints")
    groups = components(fingerprint_links(prints.select("print").distinct(), farthest)).select(F.col("node").alias("print"), "component")
    return prints.join(groups, "print", "left").select("key", "row_a", "row_b", "print", F.coalesce("component", "print").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 4, farthest: int = FARTHEST, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key``, ``print`` (as a signed number) and ``component`` (the smallest
    key reachable over links, null if all are null) of every document."""
    found = classes(docs, shingle, farthest, id_col, text_col)
    least = saved(found.groupBy("root").agg(F.min("key").alias("component")), "components")
    return found.join(least, "root").select("key", "print", "component")


def one_of_each(docs: DataFrame, shingle: int = 4, farthest: int = FARTHEST, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near copies: of each component, the row with the
    smallest id stays."""
    found = classes(docs, shingle, farthest, id_col, text_col)
    first = found.groupBy("root").agg(F.min(F.struct(F.col("key").isNull(), "key", "row_a", "row_b")).alias("first"))
    kept = saved(first.select("first.row_a", "first.row_b"), "kept_rows")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *row_keys(id_col, text_col))
    return rows.join(kept, ["row_a", "row_b"], "left_semi").dropDuplicates(["row_a", "row_b"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )

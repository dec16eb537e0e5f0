"""Remove long repeated byte strings by a common-prefix interval tree.

The texts around one anchor are sorted like the entries of a suffix array,
with the length of the prefix that neighbours have in common.  A scan with a
stack gives the intervals of this enhanced array: all entries that share a
prefix of some length.  Within an interval the same is done with what stands
before the anchor.  A pair of intervals whose entries go on differently at
both ends is a maximal repeat, with all its occurrences.

Every byte covered by a string of the given length that also starts anywhere
else is removed.  Null text is empty text; strings never cross documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heartflow.llm.repeats import Kind, marked, without_repeats
from heartflow.sources.tables import read_table

SCHEMA = "n_bytes long, n_removed long, n_spans long, kept binary"


def common(a: bytes, b: bytes, width: int) -> int:
    """Symbols that both begin with."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // width
    x, y = np.frombuffer(a, np.uint8, n), np.frombuffer(b, np.uint8, n)
    return int((x != y).argmax()) // width


def intervals(shared: list[int]) -> list[tuple[int, int, int]]:
    """(length, first, last) of every interval of a sorted array, given the
    lengths that each entry and the next have in common."""
    found, stack = [], []
    for i, length in enumerate([*shared, -1]):
        first = i
        while stack and stack[-1][0] > length:
            depth, first = stack.pop()
            found.append((depth, first, i))
        if length >= 0 and (not stack or stack[-1][0] < length):
            stack.append((length, first))
    return found


def maximal_repeats(lefts: list[bytes], rights: list[bytes], width: int, least: int) -> list[tuple[int, int, list[int]]]:
    """Maximal repeats of at least ``least`` symbols around a common anchor."""
    order = sorted(range(len(rights)), key=rights.__getitem__)
    after = [common(rights[a], rights[b], width) for a, b in zip(order, order[1:], strict=False)]
    found = []
    for right, first, last in intervals(after):
        members = sorted(order[first : last + 1], key=lefts.__getitem__)
        before = [common(lefts[a], lefts[b], width) for a, b in zip(members, members[1:], strict=False)]
        for left, i, j in intervals(before):
            if left + right >= least and not all_go_on(same := members[i : j + 1], rights, right * width, width):
                found.append((left, right, same))
    return found


def all_go_on(members: list[int], texts: list[bytes], at: int, width: int) -> bool:
    """Whether all have the same symbol at this place: then the repeat is longer."""
    following = {texts[i][at : at + width] for i in members}
    return len(following) == 1 and following != {b""}


def drop_repeated_bytes(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and the
    ``kept`` bytes of every text."""

    def cleaned(text: bytes, marks: np.ndarray | None) -> tuple:
        gone = marked(len(text), marks)
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        runs = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
        return len(text), len(text) - len(kept), runs, kept

    kind = Kind(words=False, window=length, anchor=length // 4)
    return without_repeats(docs, id_col, text_col, kind, maximal_repeats, cleaned, SCHEMA)


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur
    elsewhere."""
    return drop_repeated_bytes(read_table(spark, folder, "documents")).select(
        F.col("key").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )

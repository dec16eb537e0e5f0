"""Remove long repeated passages of words by prefix-partitioned suffix trees.

Suffixes are split by a prefix of a few words (the anchor), so that each group
fits in memory.  A group's suffixes form a tree; every internal node is a
passage that its leaves share.  Where the passage and what its leaves share
before it are long enough together, it is a maximal repeat.  Passages that are
equal as a whole, and those around an anchor that very many share, are counted
by hash instead (see ``repeats``).

Every word covered by a run of the given number of words that also starts
anywhere else is removed.  Null text has no words.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heartflow.llm.repeats import Kind, marked, without_repeats
from heartflow.sources.tables import read_table

SCHEMA = "n_words long, n_removed long, kept binary"


def internal_nodes(texts: list[bytes], members: list[int], width: int) -> list[tuple[int, list[list[int]]]]:
    """Depth and the leaves below each child of every internal node of the tree
    that holds these texts."""
    nodes, ready = [], [(0, members)]
    while ready:
        depth, members = ready.pop()
        while len(members) > 1:
            children = defaultdict(list)
            for i in members:
                children[texts[i][depth * width : (depth + 1) * width]].append(i)
            ended = children.pop(b"", [])
            below = [*children.values(), *([i] for i in ended)]
            if len(below) > 1:
                nodes.append((depth, below))
                ready += [(depth + 1, c) for c in children.values() if len(c) > 1]
                break
            depth += 1
    return nodes


def shared_passages(lefts: list[bytes], rights: list[bytes], width: int, least: int) -> list[tuple[int, int, list[int]]]:
    """Maximal repeats of at least ``least`` symbols around a common prefix."""
    found = []
    for right, below in internal_nodes(rights, list(range(len(rights))), width):
        child = {i: n for n, leaves in enumerate(below) for i in leaves}
        for left, sides in internal_nodes(lefts, list(child), width):
            members = [i for side in sides for i in side]
            if left + right >= least and len({child[i] for i in members}) > 1:
                found.append((left, right, members))
    return found


def drop_repeated_passages(docs: DataFrame, words: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and the ``kept`` words of every text,
    joined by single spaces, as UTF-8."""

    def cleaned(text: bytes, marks: np.ndarray | None) -> tuple:
        tokens = text.split()
        gone = marked(len(tokens), marks)
        kept = tokens if not gone.any() else [t for t, g in zip(tokens, gone.tolist(), strict=True) if not g]
        return len(tokens), len(tokens) - len(kept), b" ".join(kept)

    kind = Kind(words=True, window=words, anchor=max(1, words // 6))
    return without_repeats(docs, id_col, text_col, kind, shared_passages, cleaned, SCHEMA)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur
    elsewhere."""
    return drop_repeated_passages(read_table(spark, folder, "documents")).select(
        F.col("key").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )

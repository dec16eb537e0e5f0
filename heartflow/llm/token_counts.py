"""Exact token counts of a byte-level BPE tokenizer, by array merging.

Texts are split into pre-tokens.  All pre-tokens of a batch that were not met
before are held as one ragged array of symbols, and every pass merges the
lowest-ranked pair of each pre-token at once.  What remains when no pair has
a rank are the tokens.

Merging all of a pre-token's lowest pairs together is exact, because a merged
symbol only occurs in pairs of higher rank.

The vocabulary file is read where the query is planned and sent to the tasks;
its size is fixed by the tokenizer.  A null text is an empty text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heartflow.session import ship_package
from heartflow.sources.tables import read_table

# The split pattern of byte-level BPE vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Pre-tokens a task remembers, and characters it splits at once.
REMEMBERED = 400_000
STRETCH = 1_000_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable
    Latin-1 characters for themselves, the rest from code point 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass(frozen=True)
class Merges:
    """Merge rules as arrays: pairs sorted by their two symbols, with rank and
    merged symbol; the symbol of each byte; and the special strings."""

    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    of_byte: np.ndarray
    specials: tuple[str, ...]

    @staticmethod
    def read(path: str) -> Merges:
        with open(path, encoding="utf-8") as f:
            data = json.load(f)
        added = data["added_tokens"]
        if data["pre_tokenizer"]["type"] != "ByteLevel" or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{path}: not a plain byte-level vocabulary")
        vocab = data["model"]["vocab"]
        rules = [r.split(" ") if isinstance(r, str) else r for r in data["model"]["merges"]]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in rules], dtype=np.int64)
        merged = np.array([vocab[a + b] for a, b in rules], dtype=np.int64)
        order = np.argsort(pairs)
        of_byte = np.zeros(256, dtype=np.int64)
        for letter, byte in byte_letters().items():
            of_byte[byte] = vocab[letter]
        return Merges(pairs[order], order.astype(np.int64), merged[order], of_byte, tuple(t["content"] for t in added))


def symbols_left(tokens: list[bytes], m: Merges) -> np.ndarray:
    """Number of symbols of each pre-token after all merges."""
    lengths = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
    symbols = m.of_byte[np.frombuffer(b"".join(tokens), dtype=np.uint8)]
    owner = np.repeat(np.arange(len(tokens)), lengths)
    counts = lengths.copy()
    never = len(m.pairs)
    while len(symbols) > 1:
        pairs = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(m.pairs, pairs), never - 1)
        known = (m.pairs[at] == pairs) & (owner[:-1] == owner[1:])
        rank = np.where(known, m.ranks[at], never)
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        lowest = np.minimum.reduceat(np.r_[rank, never], first)
        busy = lowest < never
        if not busy.any():
            break
        # Positions whose pair is the lowest of their pre-token; of pairs that
        # overlap, as in "aaa", every other one from the left.
        sizes = np.diff(np.r_[first, len(symbols)])
        hit = np.flatnonzero(known & (rank == np.repeat(lowest, sizes)[:-1]))
        fresh = np.r_[True, np.diff(hit) > 1]
        hit = hit[(hit - hit[np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0))]) % 2 == 0]
        symbols[hit] = m.merged[at[hit]]
        np.subtract.at(counts, owner[hit], 1)
        keep = np.repeat(busy, sizes)  # finished pre-tokens leave the arrays
        keep[hit + 1] = False
        symbols, owner = symbols[keep], owner[keep]
    return counts


class Counter:
    """Counts the tokens of texts and remembers the pre-tokens it has met."""

    def __init__(self, merges: Merges) -> None:
        self.merges = merges
        self.split = regex.compile(SPLIT)
        names = sorted(merges.specials, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, names))) if names else None
        self.known: dict[str, int] = {}

    def stretches(self, text: str) -> Iterator[list[str]]:
        """The pre-tokens of a text, in lists of bounded length."""
        found: list[str] = []
        if len(text) <= STRETCH:
            yield self.split.findall(text)
            return
        for match in self.split.finditer(text):
            found.append(match[0])
            if len(found) == STRETCH:
                yield found
                found = []
        yield found

    def learn(self, tokens: set[str]) -> None:
        new = [t for t in tokens if t not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(tokens)
        if new:
            self.known.update(zip(new, symbols_left([t.encode() for t in new], self.merges).tolist(), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        totals = [0] * len(texts)
        held: list[tuple[int, list[str]]] = []
        size = 0

        def settle() -> None:
            self.learn(set().union(*[tokens for _, tokens in held]))
            for i, tokens in held:
                totals[i] += sum(map(self.known.__getitem__, tokens))
            held.clear()

        for i, text in enumerate(texts):
            parts = self.special.split(text) if self.special else [text]
            totals[i] += len(parts) - 1
            for part in parts:
                for tokens in self.stretches(part):
                    held.append((i, tokens))
                    size += len(tokens)
                    if size >= STRETCH // 4:
                        settle()
                        size = 0
        settle()
        return totals


def count_tokens(docs: DataFrame, merges: Merges, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` and ``n_tokens`` of every text."""
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(merges)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = Counter(shared.value)
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"], "n_bytes": batch["n_bytes"], "n_tokens": counter.count(batch["text"].tolist())})

    key_type = source.schema["key"].dataType.simpleString()
    return source.withColumn("n_bytes", F.octet_length("text").cast("long")).mapInPandas(
        counted, f"key {key_type}, n_bytes long, n_tokens long"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and whether they exceed a context of 512."""
    merges = Merges.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return count_tokens(read_table(spark, folder, "documents"), merges).select(
        F.col("key").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit")
    )

"""Find benchmark items inside documents by size-partitioned MinHash sketches.

An item and a document are compared by their five-word shingles, without
punctuation and regardless of case in any script (``STRASSE`` is ``straße``).
A document is contaminated if it holds at least 0.8 of an item's shingles,
however long it is.

Similarity of whole sets says little about a short item in a long document, so
the search is for containment.  Items are partitioned by size.  Of each item,
the shingles with the smallest hashes form its sketch; the partition's largest
size decides how many.  They are one more than a document may lack, so that a
document which holds enough of the item holds part of its sketch: the search
misses nothing.  Whatever it finds is verified by comparing the shingles
themselves.

Benchmarks are taken in blocks of about ``BLOCK`` bytes, which are sent to all
tasks; one pass over the documents compares them with every block.  An item
with fewer words than a shingle is one shingle of its own length.  Null or
wordless items and texts match nothing; equal items are each reported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heartflow.llm.symbols import PUNCTUATION, Runs, mixed, word_bounds, word_hashes
from heartflow.session import ship_package
from heartflow.sources.tables import read_table

SHINGLE = 5
LEAST = 0.8
BLOCK = 64 << 20


def normal(text: str | None) -> np.ndarray:
    """The bytes of the case-folded text, with spaces for punctuation."""
    data = np.frombuffer((text or "").casefold().encode(), dtype=np.uint8).copy()
    data[PUNCTUATION[data]] = 32
    return data


def shingles(words: list[bytes], length: int) -> set[tuple[bytes, ...]]:
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


def shingle_hashes(data: np.ndarray, length: int) -> np.ndarray:
    starts, ends = word_bounds(data)
    return Runs(mixed(word_hashes(data, starts, ends))).every(length) if len(starts) >= length else np.empty(0, np.uint64)


@dataclass(frozen=True)
class Item:
    number: int
    length: int  # words in a shingle
    shingles: frozenset


class Block:
    """A block of items and the index of their sketches, by shingle length."""

    def __init__(self, texts: list[str | None], least: float) -> None:
        self.least, self.items = least, {}
        index: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for number, text in enumerate(texts):
            data = normal(text)
            words = data.tobytes().split()
            if not words:
                continue
            length = min(SHINGLE, len(words))
            self.items[number] = item = Item(number, length, frozenset(shingles(words, length)))
            largest = 1 << (len(item.shingles) - 1).bit_length()  # of its partition
            sketch = np.unique(shingle_hashes(data, length))[: largest - ceil(least * largest) + 1]
            for value in sketch.tolist():
                index[length][value].append(number)
        self.index = {length: (np.array(sorted(of), dtype=np.uint64), dict(of)) for length, of in index.items()}

    def matches(self, text: str | None) -> list[tuple[int, float]]:
        """Items that the text contains, with the share of their shingles."""
        data, near = normal(text), set()
        for length, (sketches, items) in self.index.items():
            hashes = shingle_hashes(data, length)
            at = np.minimum(np.searchsorted(sketches, hashes), len(sketches) - 1)
            for value in np.unique(hashes[sketches[at] == hashes]).tolist():
                near.update(items[value])
        if not near:
            return []
        words = data.tobytes().split()
        own = {n: shingles(words, n) for n in {self.items[i].length for i in near}}
        shares = ((i, len(self.items[i].shingles & own[self.items[i].length]) / len(self.items[i].shingles)) for i in sorted(near))
        return [(i, share) for i, share in shares if share >= self.least]


def items_in(text: Column, benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", least: float = LEAST) -> Column:
    """The items that a text contains: array of ``item`` and ``share``."""
    spark = benchmark.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(id_col).alias("item"), F.col(text_col).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text") + 100), F.lit(0))).first()[0]
    blocks = ceil(size / BLOCK)
    result = f"array<struct<item:{items.schema['item'].dataType.simpleString()},share:double>>"

    def finder(block: DataFrame):
        rows = block.toPandas()
        numbers = [None if pd.isna(i) else i for i in rows["item"].tolist()]
        shared = spark.sparkContext.broadcast((numbers, rows["text"].tolist()))

        def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            names, texts = shared.value
            index = Block(texts, least)
            for batch in batches:
                yield pd.Series([[{"item": names[i], "share": s} for i, s in index.matches(t)] for t in batch])

        return F.pandas_udf(found, result, F.PandasUDFType.SCALAR_ITER)

    parts = [finder(items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == n))(text) for n in range(blocks)]
    return F.concat(F.array().cast(result), *parts)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with that item."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", items_in(F.col("text"), read_table(spark, folder, "benchmark")).alias("found"))
    return found.select("doc_id", F.inline("found")).withColumnsRenamed({"item": "item_id", "share": "containment"})

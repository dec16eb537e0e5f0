"""Find every window of N symbols that occurs more than once in a corpus.

Symbols are bytes or words.  Comparing all suffixes would move each text many
times over, so windows are first brought together by *anchors*: of the short
runs of symbols inside a window, the one with the smallest hash.  Equal
windows have equal anchors at equal places.  Neighbouring windows mostly share
their anchor and form one *stretch*.

1. Stretches whose anchor occurs once hold no repeated window.
2. Stretches that are equal as a whole are repeated throughout; one of them
   stands for all from here on.
3. Different stretches with the same anchor are compared in full: their texts
   meet in one task, where a suffix structure (``Finder``) gives the repeats.
4. An anchor with more than ``GROUP`` different stretches, such as a phrase in
   a third of all documents, is not brought together.  Its stretches are split
   into cells of a few windows, for which steps 1 and 2 are done again with what
   a cell's windows have in common as a longer anchor.  The windows of the few
   cells left are counted.

Rows without text, or with fewer symbols than a window, have no window.  Equal
rows are separate occurrences of the same text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heartflow.llm.symbols import BASES, LETTERS, Runs, word_bounds, word_hashes
from heartflow.llm.tables import group_edges, row_keys, saved, whole_groups
from heartflow.session import ship_package

# Different stretches of one anchor that may meet in a task: about 200 KB.
GROUP = 256
# Window starts hashed at a time.
PIECE = 1 << 20
# Bytes of short texts that are scanned together.
TOGETHER = 1 << 17

STRETCH_KEY = ["anchor", "form", "before", "windows"]
# The start and end of each span, one after the other.
SPANS = "array<int>"
CELLS = "array<struct<cell:int,core:long,form:long,first:int,hashes:array<long>>>"
PLACED = "row_a long, row_b int, at int, anchor long, form long, before int, windows int"

#: Gives repeats among texts around one anchor, from what stands before it
#: (reversed) and from it on: (symbols before, symbols after, members).
Finder = Callable[[list[bytes], list[bytes], int, int], list[tuple[int, int, list[int]]]]


@dataclass(frozen=True)
class Kind:
    """What the symbols are, how long a window and an anchor."""

    words: bool
    window: int
    anchor: int

    @property
    def cell(self) -> int:
        """Windows in a cell: about the root of a stretch's largest number."""
        return max(1, round((self.window - self.anchor) ** 0.5))

    @property
    def width(self) -> int:
        """Bytes that stand for a symbol in a task."""
        return 8 if self.words else 1

    def symbols(self, text: bytes) -> np.ndarray:
        data = np.frombuffer(text, dtype=np.uint8)
        return word_hashes(data, *word_bounds(data)) if self.words else data

    def values(self, symbols: np.ndarray) -> np.ndarray:
        return symbols if self.words else LETTERS[symbols]

    def together(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of several texts, and which text each belongs to."""
        sizes = np.array([len(t) for t in texts])
        if not self.words:
            return np.frombuffer(b"".join(texts), dtype=np.uint8), np.repeat(np.arange(len(texts)), sizes)
        data = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
        starts, ends = word_bounds(data)
        return word_hashes(data, starts, ends), np.searchsorted(np.cumsum(sizes + 1), starts, side="right")


def stretches(symbols: np.ndarray, owner: np.ndarray, kind: Kind) -> tuple[np.ndarray, ...]:
    """Start, anchor, form, symbols before the anchor and number of windows of
    each stretch; a window lies within one text."""
    found = []
    for first in range(0, len(symbols) - kind.window + 1, PIECE):
        values = kind.values(symbols[first : first + PIECE + kind.window - 1])
        runs = Runs(values)
        anchors = runs.every(kind.anchor)
        # The smallest hash of each window, the leftmost among equals.
        low = (anchors & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(anchors), dtype=np.uint64)
        inner, step = kind.window - kind.anchor + 1, 1
        while 2 * step <= inner:
            low = np.minimum(low[:-step], low[step:])
            step *= 2
        low = np.minimum(low[: len(low) - (inner - step)], low[inner - step :])
        place = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
        text = owner[first : first + len(place) + kind.window - 1]
        whole = text[: len(place)] == text[kind.window - 1 :]
        edge = np.ones(len(place) + 1, dtype=bool)
        edge[1:-1] = (place[1:] != place[:-1]) | (whole[1:] != whole[:-1])
        edges = np.flatnonzero(edge)
        inside = whole[edges[:-1]]
        start, end = edges[:-1][inside], edges[1:][inside] + kind.window - 1
        form = runs.at(start, end) ^ (Runs(values, BASES[1]).at(start, end) << np.uint64(1))
        found.append((start + first, anchors[place[start]], form, place[start] - start, end - start - kind.window + 1))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def scan(kind: Kind) -> Callable:
    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            rows, parts = [], []
            for a, b in pairwise(group_edges(np.cumsum([len(t) for t in texts]) // TOGETHER).tolist()):
                symbols, owner = kind.together(texts[a:b])
                if len(symbols) >= kind.window:
                    at, *rest = stretches(symbols, owner, kind)
                    row = owner[at]
                    parts.append((at - np.searchsorted(owner, row), *rest))
                    rows.append(row + a)
            if parts:
                at, anchor, form, before, windows = map(np.concatenate, zip(*parts, strict=True))
                row = np.concatenate(rows)
                yield pd.DataFrame({
                    "row_a": batch["row_a"].to_numpy()[row], "row_b": batch["row_b"].to_numpy()[row], "at": at.astype(np.int32),
                    "anchor": anchor.view(np.int64), "form": form.view(np.int64), "before": before.astype(np.int32), "windows": windows.astype(np.int32),
                })

    return scanned


def cells(values: np.ndarray, before: int, windows: int, kind: Kind) -> list[dict]:
    """The cells of a stretch: windows whose distance to the anchor, divided by
    the size of a cell, is the same."""
    runs, found = Runs(values), []
    hashes = runs.every(kind.window).view(np.int64)
    for cell in range((before - windows + 1) // kind.cell, before // kind.cell + 1):
        core = before - cell * kind.cell
        first, last = max(0, core - kind.cell + 1), min(windows - 1, core)
        a, b = runs.at(np.array([core, first]), np.array([core - kind.cell + 1, last]) + kind.window).view(np.int64).tolist()
        found.append({"cell": cell, "core": a, "form": b, "first": first, "hashes": hashes[first : last + 1]})
    return found


def cut(kind: Kind) -> Callable:
    """The symbols of wanted stretches; of those with crowded anchors, the cells."""

    def cuts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for packed, wanted in zip(batch["packed"], batch["wanted"], strict=True):
                symbols = kind.symbols(unpack(packed))
                for w in wanted:
                    part = symbols[w["at"] : w["at"] + w["windows"] + kind.window - 1]
                    crowded = w["forms"] > GROUP
                    split = cells(kind.values(part), w["before"], w["windows"], kind) if crowded else None
                    out.append((w["anchor"], w["form"], w["before"], w["windows"], w["copies"], None if crowded else part.tobytes(), split))
            yield pd.DataFrame(out, columns=[*STRETCH_KEY, "copies", "symbols", "cells"])

    return cuts


def merged(spans: list[tuple[int, int]]) -> list[int]:
    """What the spans cover, as starts and ends."""
    out: list[int] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += start, end
    return out


def compare(kind: Kind, finder: Finder) -> Callable:
    """Repeated spans of the stretches of each anchor; expects them sorted by anchor."""

    def spans_of(group: pd.DataFrame) -> list[list[int]]:
        width, texts = kind.width, group["symbols"].tolist()
        middles = [b * width for b in group["before"]]
        lefts = [np.frombuffer(t[:m], dtype=f"V{width}")[::-1].tobytes() for t, m in zip(texts, middles, strict=True)]
        rights = [t[m:] for t, m in zip(texts, middles, strict=True)]
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        for left, right, members in finder(lefts, rights, width, kind.window):
            for i in members:
                before = middles[i] // width
                spans[i].append((before - left, before + right))
        return [merged(x) for x in spans]

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "anchor"):
            edges, spans = group_edges(rows["anchor"].to_numpy()).tolist(), []
            for a, b in pairwise(edges):
                spans += spans_of(rows.iloc[a:b])
            yield rows[STRETCH_KEY].assign(spans=spans)

    return compared


def repeated_in_cells(crowded: DataFrame, kind: Kind) -> DataFrame:
    """Repeated spans of stretches that are given as cells."""
    core, form = ["anchor", "cell", "core"], ["anchor", "cell", "core", "cell_form", "offset"]
    parts = crowded.select(*STRETCH_KEY, "copies", F.explode("cells").alias("c")).select(
        *STRETCH_KEY, "copies", "c.cell", "c.core", F.col("c.form").alias("cell_form"), "c.first", (F.col("before") - F.col("c.first")).alias("offset"), "c.hashes"
    )
    forms = saved(parts.groupBy(*form).agg(F.sum("copies").alias("copies"), F.min("hashes").alias("hashes")), "cells")
    several = saved(forms.groupBy(*core).agg(F.count("*").alias("n")).filter("n > 1").select(*core), "cell_cores")
    windows = forms.join(several, core, "left_semi").select(*form, "copies", F.posexplode("hashes").alias("nth", "hash"))
    window = ["anchor", "distance", "hash"]
    windows = windows.withColumn("distance", F.col("offset") - F.col("nth"))
    again = saved(windows.groupBy(*window).agg(F.sum("copies").alias("n")).filter("n > 1").select(*window), "cell_windows")
    partly = (
        windows.filter("copies = 1").join(again, window, "left_semi").groupBy(*form).agg(F.collect_list("nth").alias("nths"))
    )
    wholly = forms.filter("copies > 1").select(*form, F.sequence(F.lit(0), F.size("hashes") - 1).alias("nths"))
    return (
        parts.filter("copies = 1")
        .select(*STRETCH_KEY, *form[1:], "first")
        .join(wholly.unionByName(partly), form)
        .groupBy(*STRETCH_KEY)
        .agg(F.flatten(F.collect_list(F.flatten(F.transform("nths", lambda nth: span(F.col("first") + nth, kind))))).alias("spans"))
    )


def span(start: Column, kind: Kind) -> Column:
    return F.array(start.cast("int"), (start + kind.window).cast("int"))


def repeated_spans(docs: DataFrame, text: Column, id_col: str, text_col: str, kind: Kind, finder: Finder) -> DataFrame:
    """``row_a``, ``row_b`` (see ``row_keys``) and ``marks`` of every row with
    repeated windows: starts and ends of its repeated spans, in symbols.

    Totals by anchor are written before they are joined, so that Spark can
    split the rows of a frequent anchor among tasks.
    """
    keys = row_keys(id_col, text_col)
    whole = F.array(F.lit(0), F.col("windows") + kind.window - 1)
    texts = docs.filter(F.col(text_col).isNotNull()).select(*keys, text.alias("text"))
    placed = saved(texts.mapInPandas(scan(kind), PLACED), "stretches")
    met = saved(placed.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor"), "anchors")
    shared = saved(placed.join(met, "anchor", "left_semi"), "shared_anchors")

    forms = shared.groupBy(*STRETCH_KEY).agg(
        F.count("*").alias("copies"), F.min(F.struct("row_a", "row_b", "at")).alias("place")
    )
    # Forms to compare: their anchor has several, and one of them occurs once.
    groups = saved(
        forms.groupBy("anchor").agg(F.count("*").alias("forms"), F.min("copies").alias("least")).filter("forms > 1 and least = 1"), "groups"
    )
    wanted = (
        forms.join(groups, "anchor")
        .groupBy("place.row_a", "place.row_b")
        .agg(F.collect_list(F.struct(F.col("place.at").alias("at"), *STRETCH_KEY, "copies", "forms")).alias("wanted"))
    )
    parts = saved(
        packed_texts(docs, text, id_col, text_col)
        .join(wanted, ["row_a", "row_b"])
        .select("packed", "wanted")
        .mapInPandas(cut(kind), f"anchor long, form long, before int, windows int, copies long, symbols binary, cells {CELLS}"),
        "compared_stretches",
    )
    compared = (
        parts.filter("symbols is not null")
        .select(*STRETCH_KEY, "symbols")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInPandas(compare(kind, finder), f"anchor long, form long, before int, windows int, spans {SPANS}")
        .filter(F.size("spans") > 0)
    )
    counted = repeated_in_cells(parts.filter("cells is not null"), kind)
    wholly = forms.filter("copies > 1").select(*STRETCH_KEY, whole.alias("spans"))
    return (
        shared.join(wholly.unionByName(compared).unionByName(counted), STRETCH_KEY)
        .groupBy("row_a", "row_b")
        .agg(F.flatten(F.collect_set(F.transform("spans", lambda edge: edge + F.col("at")))).alias("marks"))
    )


def packed_texts(docs: DataFrame, text: Column, id_col: str, text_col: str) -> DataFrame:
    """Each row's keys, id and compressed text (null: empty), to be joined."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            yield batch.drop(columns="text").assign(packed=[pack(t) for t in batch["text"]])

    source = docs.select(*row_keys(id_col, text_col), F.col(id_col).alias("key"), F.coalesce(text, F.lit(b"")).alias("text"))
    return source.mapInPandas(packed, source.drop("text").schema.add("packed", "binary"))


def marked(size: int, marks: np.ndarray | None) -> np.ndarray:
    """Which of a text's symbols the marks cover."""
    if marks is None:
        return np.zeros(size, dtype=bool)
    steps = np.bincount(marks[::2], minlength=size + 1) - np.bincount(marks[1::2], minlength=size + 1)
    return np.cumsum(steps[:-1]) > 0


def without_repeats(docs: DataFrame, id_col: str, text_col: str, kind: Kind, finder: Finder, cleaned: Callable, schema: str) -> DataFrame:
    """Applies ``cleaned(text, marks) -> tuple`` to every text; ``schema`` names
    what it returns, after ``key``."""
    ship_package(docs.sparkSession)
    text = F.col(text_col).cast("binary")
    texts = packed_texts(docs, text, id_col, text_col)
    marks = repeated_spans(docs, text, id_col, text_col, kind, finder)
    names = [c.split()[0] for c in schema.split(", ")]

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = [cleaned(unpack(p), m) for p, m in zip(batch["packed"], batch["marks"], strict=True)]
            yield pd.concat([batch[["key"]].reset_index(drop=True), pd.DataFrame(rows, columns=names)], axis=1)

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.join(marks, ["row_a", "row_b"], "left").select("key", "packed", "marks").mapInPandas(clean, f"key {key_type}, {schema}")

"""Mix overlapping sources to target weights by min-cost flow.

A document may belong to several sources.  Documents are grouped by the set
of sources they belong to, and only these totals (one row per occurring set)
reach the driver.  There a flow network sends words from each set, through
one edge per repetition with rising cost, to the quotas of its sources:
fresh text is used up before anything is repeated.

The flow gives each set a list of lots: which stretch of its words, in a
seeded order of its documents, goes to which source in which repetition.  A
document belongs to the lots that its middle word falls into, so each source
misses its flow by at most one document per lot.

Documents without words take part with size 0 and are never taken.  A null
source is a source of its own; equal rows are separate documents.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heartflow.llm.tables import word_count
from heartflow.sources.tables import read_table

BUCKETS = 1024
LOT = "array<struct<source:string,copy:int,start:long,end:long>>"


def capped_targets(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Shares of ``total`` by weight, none above ``most`` times its source's
    size; what a source can't take is shared among the others by weight."""
    targets, open_sources, left = {}, set(sizes), total
    while open_sources:
        weight = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / weight > most * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / weight for s in open_sources}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def min_cost_flow(edges: list[tuple], start, end) -> list[int]:
    """Flow on each edge (from, to, capacity, cost) of the cheapest largest
    flow, by shortest augmenting paths with potentials."""
    flow = [0] * len(edges)
    out = defaultdict(list)
    for i, (a, b, _, _) in enumerate(edges):
        out[a].append((i, b, 1))
        out[b].append((i, a, -1))
    height = defaultdict(int)
    while True:
        best, via, queue, tick = {start: 0}, {}, [(0, 0, start)], 0
        while queue:
            d, _, a = heapq.heappop(queue)
            if d > best[a]:
                continue
            for i, b, way in out[a]:
                room = edges[i][2] - flow[i] if way > 0 else flow[i]
                step = d + way * edges[i][3] + height[a] - height[b]
                if room > 0 and step < best.get(b, float("inf")):
                    best[b], via[b], tick = step, (i, a, way, room), tick + 1
                    heapq.heappush(queue, (step, tick, b))
        if end not in best:
            return flow
        far = max(best.values())
        for node in {n for e in edges for n in e[:2]}:
            height[node] += best.get(node, far)
        path, node = [], end
        while node != start:
            path.append(via[node])
            node = via[node][1]
        amount = min(room for *_, room in path)
        for i, _, way, _ in path:
            flow[i] += way * amount


def lots(sizes: dict[str, int], quotas: dict, copies: int) -> dict[str, list[tuple]]:
    """For each set of sources (a JSON array), the stretches of its words that
    go to a source: (source, copy, start, end)."""
    edges = []
    for group, size in sizes.items():
        for copy in range(copies):
            edges.append(("start", (group, copy), size, copy * copy))
            edges += [((group, copy), ("source", s), size, 0) for s in json.loads(group)]
    edges += [(("source", s), "end", int(q), 0) for s, q in quotas.items()]
    out: dict[str, list[tuple]] = {group: [] for group in sizes}
    at = defaultdict(int)
    for (a, b, _, _), amount in zip(edges, min_cost_flow(edges, "start", "end"), strict=True):
        if amount and b != "end" and a != "start":
            out[a[0]].append((b[1], a[1], at[a], at[a] + amount))
            at[a] += amount
    return out


@dataclass(frozen=True)
class Mixture:
    """What each source holds and should give, and the lots of each set of sources."""

    sizes: dict
    targets: dict
    lots: dict[str, list[tuple]]


def sized_documents(docs: DataFrame, size: Column, sources: Column, seed: int = 0) -> DataFrame:
    """The documents as ``doc``, with ``size``, the JSON array of their
    ``sources`` and their seeded place in it (``bucket`` and ``draw``)."""
    draw = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns])
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        size.alias("size"),
        F.to_json(F.array_sort(F.array_distinct(sources))).alias("sources"),
        draw.alias("draw"),
        F.pmod(draw, F.lit(BUCKETS)).cast("int").alias("bucket"),
    )


def bucket_sizes(sized: DataFrame) -> DataFrame:
    return sized.groupBy("sources", "bucket").agg(F.sum("size").alias("words"))


def plan_mixture(sized: DataFrame, targets_of: Callable[[dict], dict], copies: int = 2) -> Mixture:
    """``targets_of`` maps {source: words held} to {source: words wanted}.  One
    row for each occurring set of sources comes to Spark's driver."""
    rows = sized.groupBy("sources").agg(F.sum("size").alias("words")).collect()
    totals = {r["sources"]: r["words"] for r in rows}
    sizes: dict = defaultdict(int)
    for group, words in totals.items():
        for source in json.loads(group):
            sizes[source] += words
    targets = targets_of(dict(sizes))
    return Mixture(dict(sizes), targets, lots(totals, targets, copies))


def draw_documents(sized: DataFrame, mixture: Mixture) -> DataFrame:
    """Every document (``doc``, ``size``) with the ``lots`` it is drawn for: it
    is taken once for each."""
    plan = sized.sparkSession.createDataFrame(list(mixture.lots.items()), f"sources string, lots {LOT}")
    earlier = Window.partitionBy("sources").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = bucket_sizes(sized).select("sources", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    before = Window.partitionBy("sources", "bucket").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("start") + F.col("before") + F.col("size") / 2
    return (
        sized.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .join(starts.join(plan, "sources"), ["sources", "bucket"])
        .withColumn("middle", middle)
        .select(
            "doc",
            "size",
            F.filter("lots", lambda x: (F.col("size") > 0) & (F.col("middle") >= x["start"]) & (F.col("middle") < x["end"])).alias("lots"),
        )
    )


def standard_targets(sizes: dict) -> dict:
    """Sources by code point, null last, weigh 5, 2 and 1 in turn and share one
    and a half times all words; none takes over twice its own."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    return capped_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often the standard mixture takes each document, against the target
    of its source."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = sized_documents(docs, F.col("size"), F.array("source"))
    mixture = plan_mixture(sized, standard_targets)
    facts = spark.createDataFrame(
        [(s, int(n), float(mixture.targets[s])) for s, n in mixture.sizes.items()], "name string, source_size long, target double"
    )
    return draw_documents(sized, mixture).join(facts, F.col("doc.source").eqNullSafe(F.col("name")), "left").select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.size("lots")).alias("taken")
    )

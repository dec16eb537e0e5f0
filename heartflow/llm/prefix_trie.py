"""The prefix trie of conversations: which of them start alike, and how much
text a shared prefix saves.

Conversations are sorted by their turns and cut into shards at sampled splitters.
A node of the trie (one sequence of first turns) whose conversations all lie
between two splitters is finished by its shard alone.  The others are prefixes of
a splitter: they form a small skeleton, which every shard knows, and each shard
adds its part to them.  Copies of one conversation are sorted by id, so that a
crowd of them is cut like any other range.

Turns are in ascending order, null first; of turns with equal numbers, and of
repeated rows, the order is fixed but arbitrary.  A null role or text is empty.
Turns without a conversation are left out.  The turns of one conversation are held
together as hashes, 40 bytes each; texts stay where they are.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heartflow.llm.tables import saved, word_count
from heartflow.session import ship_package

# Hexadecimal digits that stand for one turn in a path.
TURN = 32
# Conversations in a shard, where the session's shuffle partitions are too few.
SHARD = 1_000_000
# Sampled conversations for each splitter.
SAMPLED = 20
ROWS = 20_000


@dataclass(frozen=True)
class Trie:
    """``nodes``: ``key`` (smallest member), ``depth``, ``parent_key`` and counts;
    with the keys of the conversations that end there in ``ends``, but for nodes
    of the skeleton, which have a ``node`` name instead.  ``ends`` has theirs, in
    ``part``s: all of a part are smaller than those of the next."""

    nodes: DataFrame
    ends: DataFrame


@dataclass
class Node:
    """What a shard has seen of a node, and its children that wait for its key."""

    words: int
    least: int | None = None
    n: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    deeper: bool = False
    ends: list = field(default_factory=list)
    waiting: list = field(default_factory=list)

    def add(self, least: int, n: int) -> None:
        self.least = least if self.least is None else min(self.least, least)
        self.n += n


def common(path: str, other: str | None) -> int:
    """Number of first turns that two paths share; -1 without another path."""
    if other is None:
        return -1
    low, high = 0, min(len(path), len(other)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        if path[low * TURN : middle * TURN] == other[low * TURN : middle * TURN]:
            low = middle
        else:
            high = middle - 1
    return low


def names(path: str | None) -> list[str]:
    """A name for each prefix of a path, from the empty one on."""
    state, found = hashlib.sha256(), []
    for depth in range(len(path or "") // TURN + 1):
        state.update((path or "")[(depth - 1) * TURN : depth * TURN].encode() if depth else b"")
        found.append(state.hexdigest()[:TURN])
    return found


class Shard:
    """Walks a shard's conversations in order and gives out its nodes.

    ``around`` are the paths of the splitter before the shard's lower one, of
    that, and of its upper one.  A node that is a prefix of the last two may have
    members elsewhere.  What counts once for such a node counts in the shard that
    starts at its first splitter, and whether it is a leaf shows in the shard that
    starts at its last, which holds its last member.
    """

    def __init__(self, part: int, splitters: list[str]) -> None:
        around = [None, None, *splitters, None]
        self.part = part
        self.around = around[part : part + 3]
        self.names = [names(s) for s in self.around[1:]]
        self.path, self.open = "", [Node(0)]
        self.shared = [common(self.path, s) for s in self.around]
        self.rows: list[tuple] = []

    def name(self, depth: int) -> str | None:
        """The name of the open node of that depth, if it is in the skeleton."""
        for shared, own in zip(self.shared[1:], self.names, strict=True):
            if depth <= shared:
                return own[depth]
        return None

    def close(self) -> None:
        """Finishes the deepest open node."""
        node, depth = self.open.pop(), len(self.open)
        starts_before, starts_low, starts_high = (depth <= shared for shared in self.shared)
        once = not starts_before if starts_low else not starts_high
        node.saved += node.n * node.words - (node.words if once else 0)
        node.leaves += not node.deeper and not starts_high
        parent = self.name(depth - 1) if depth else None
        row = (self.name(depth), parent, self.part, node.least, depth, node.n, node.children, node.leaves, node.saved, node.ends)
        if depth:
            up = self.open[-1]
            up.add(node.least, node.n)
            up.children += once
            up.leaves += node.leaves
            up.saved += node.saved
            up.deeper = True
        if depth and parent is None:
            self.open[-1].waiting.append(row)
        else:
            self.rows.append((*row, None))
        self.rows += [(*waiting, node.least) for waiting in node.waiting]

    def add(self, key: int, path: str, words: list[int]) -> None:
        shared = common(self.path, path)
        while len(self.open) > shared + 1:
            self.close()
        self.path = path
        self.shared = [common(path, s) for s in self.around]
        self.open += [Node(w) for w in words[shared:]]
        self.open[-1].add(key, 1)
        self.open[-1].ends.append(key)

    def finish(self) -> None:
        while self.open:
            self.close()


NODE = "node string, parent string, part int, key {key}, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends array<{key}>, parent_key {key}"


def walked(splitters: list[str], columns: list[str]):
    """The nodes of each shard, from its conversations in order."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, types = None, None

        def given() -> pa.RecordBatch:
            values = list(zip(*shard.rows, strict=True)) or [[]] * len(types)
            shard.rows = []
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)], columns)

        for batch in batches:
            key = batch["key"].type
            types = [pa.string(), pa.string(), pa.int32(), key, *[pa.int64()] * 5, pa.list_(key), key]
            for part, *row in zip(*(batch[c].to_pylist() for c in ("shard", "key", "path", "words")), strict=True):
                if shard is None or shard.part != part:
                    if shard:
                        shard.finish()
                        yield given()
                    shard = Shard(part, splitters)
                shard.add(*row)
                if len(shard.rows) >= ROWS:
                    yield given()
        if shard:
            shard.finish()
            yield given()

    return walk


def paths(turns: DataFrame, conversations: DataFrame | None, id_col: str, order_col: str, role_col: str, text_col: str) -> DataFrame:
    """Each conversation with its turns as one string of hashes, and their words."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    mark = F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), 1, TURN)
    turn = F.struct(F.col(order_col).alias("at"), mark.alias("mark"), word_count(text).alias("words"))
    rows = turns.select(F.col(id_col).alias("key"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_col).alias("key")), allowMissingColumns=True)
    gathered = rows.filter("key is not null").groupBy("key").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return gathered.select("key", F.array_join("turns.mark", "").alias("path"), F.col("turns.words").alias("words"))


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> Trie:
    """The trie of all conversations in ``turns``.  ``conversations`` may name
    more, which have no turns and end at the root."""
    spark = turns.sparkSession
    ship_package(spark)
    rows = saved(paths(turns, conversations, id_col, order_col, role_col, text_col), "conversation_paths")
    count = rows.count()
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), count // SHARD + 1)
    draw = F.pmod(F.xxhash64("key"), F.lit(max(1, count // (SAMPLED * shards)))) == 0
    sample = sorted((r["path"], r["key"]) for r in rows.filter(draw).select("path", "key").collect())
    cuts = [sample[i * len(sample) // shards] for i in range(1, shards)] if len(sample) >= shards else sample[1:]

    @F.arrow_udf(T.IntegerType())
    def shard_of(path: pa.Array, key: pa.Array) -> pa.Array:
        return pa.array([bisect_right(cuts, row) for row in zip(path.to_pylist(), key.to_pylist(), strict=True)], pa.int32())

    dealt = rows.withColumn("shard", shard_of("path", "key")).repartitionById(shards, "shard").sortWithinPartitions("shard", "path", "key")
    layout = T._parse_datatype_string(NODE.format(key=rows.schema["key"].dataType.simpleString()))
    found = saved(dealt.mapInArrow(walked([path for path, _ in cuts], layout.names), layout), "conversation_nodes")

    skeleton = found.filter("node is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    skeleton_nodes = saved(skeleton.groupBy("node", "parent", "depth").agg(F.min("key").alias("key"), *sums), "conversation_skeleton")
    # Its size is that of the splitters, not of the table.
    parents = F.broadcast(skeleton_nodes.select(F.col("node").alias("parent"), F.col("key").alias("joined")))
    every = found.filter("node is null").drop("part").unionByName(skeleton_nodes, allowMissingColumns=True)
    nodes = every.join(parents, "parent", "left").withColumn("parent_key", F.coalesce("parent_key", "joined")).drop("parent", "joined")
    return Trie(nodes, skeleton.select("node", "part", "ends"))


def digests(trie: Trie) -> DataFrame:
    """The nodes with ``ends_sha256``, the SHA-256 of the keys that end there,
    ascending and joined by commas.  Keys of the skeleton's nodes pass through
    one at a time, in order."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = ((node, ids) for batch in batches for node, ids in zip(batch["node"], batch["ends"], strict=True))
        for node, own in groupby(parts, key=lambda part: part[0]):
            state, comma = hashlib.sha256(), ""
            for _, ids in own:
                if len(ids):
                    state.update((comma + ",".join(map(str, ids))).encode())
                    comma = ","
            yield pd.DataFrame({"node": [node], "digest": [state.hexdigest()]})

    ordered = trie.ends.repartition("node").sortWithinPartitions("node", "part")
    shared = F.broadcast(saved(ordered.mapInPandas(digest, "node string, digest string"), "conversation_ends"))
    own = F.sha2(F.array_join(F.col("ends").cast("array<string>"), ","), 256)
    return trie.nodes.join(shared, "node", "left").withColumn("ends_sha256", F.coalesce("digest", own)).drop("digest", "node", "ends")

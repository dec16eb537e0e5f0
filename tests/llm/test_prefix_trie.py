import hashlib
import random
from collections import defaultdict

import pytest

from heartflow.llm.prefix_trie import conversation_trie, digests


def plain_trie(conversations):
    """Every node with its counts, from a table of all prefixes."""
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(key)
            if depth:
                below[turns[: depth - 1]].add(turns[:depth])
        ends[turns].append(key)
    leaves, saved, out = defaultdict(int), defaultdict(int), set()
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1].split()) if path else 0
        parent = min(members[path[:-1]]) if path else None
        if path:
            leaves[path[:-1]] += leaves[path] + (not below[path])
            saved[path[:-1]] += saved[path] + own
        digest = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
        counts = len(members[path]), len(below[path]), leaves[path] + (not below[path]), saved[path] + own
        out.add((min(members[path]), len(path), parent, *counts, digest))
    return out


@pytest.mark.parametrize("shards", ["1", "3", "40"])
def test_trie_equals_a_table_of_all_prefixes(spark, shards):
    # Made up for the test: few different turns, so that many conversations
    # start alike, a third of them copies of one, and some without turns.
    draw = random.Random(4)
    turn = [("user", "a b"), ("user", "c"), ("assistant", "a b"), ("", ""), ("u", "ser: a")]
    conversations = {key: tuple(draw.choices(turn, k=draw.randrange(5))) for key in range(0, 600, 2)}
    conversations |= {key: (turn[0], turn[2], turn[1]) for key in range(1, 400, 2)}
    conversations[999] = tuple(draw.choices(turn, k=700))
    rows = [(key, n or None, role or None, text or None, "x") for key, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "a", "x")], "conv_id long, turn long, role string, text string, path string")
    every = spark.createDataFrame([(key,) for key in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        found = digests(conversation_trie(turns.repartition(5), every)).select(
            "key", "depth", "parent_key", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
        )
        rows = [tuple(r) for r in found.collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(rows) == len(set(rows))
    assert set(rows) == plain_trie(conversations)


def test_repeated_turns_and_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string"
    nodes = digests(conversation_trie(spark.createDataFrame([(1, 1, "user", "a")] * 2, schema))).collect()
    assert sorted((n["depth"], n["n_convs"]) for n in nodes) == [(0, 1), (1, 1), (2, 1)]
    assert digests(conversation_trie(spark.createDataFrame([], schema))).collect() == []

import hashlib
import random
from collections import defaultdict

import numpy as np

from cardsleuth.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(conversations: dict[int, tuple]) -> set[tuple]:
    """Every node by listing all prefixes of all conversations."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += children[node] == 0
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    rows = set()
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if conversations[c] == node)
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(ids), len(node), parent, len(ids), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def random_conversations(seed: int, n: int, words: str) -> dict[int, tuple]:
    rng = random.Random(seed)
    return {c: tuple((rng.choice(["user", ""]), rng.choice(words)) for _ in range(rng.choice([0, 1, 2, 3, 6]))) for c in range(-3, n)}


def as_rows(conversations):
    return [(c, i, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def test_nodes_equal_those_of_all_prefixes(spark):
    conversations = random_conversations(1, 400, ["a", "é", "", "long text"])
    copied = [("user", "x"), ("assistant", "y" * 5000)]
    conversations |= {c: tuple(copied) for c in range(5000, 14_000, 3)}  # copies that span several blocks of ids
    conversations[-50] = tuple(("user", str(i)) for i in range(300))
    turns = spark.createDataFrame(as_rows(conversations), SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several shards
    try:
        rows = [tuple(r) for r in trie.conversation_trie(turns, ids).collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(rows) == len(set(rows)) and set(rows) == expected(conversations)


def test_runs_of_any_size_give_the_same_nodes():
    conversations = random_conversations(2, 200, ["a", "b", "c"])
    by_path = defaultdict(list)
    for c, turns in conversations.items():
        by_path[b"".join(hashlib.md5(repr(t).encode()).digest() for t in turns)].append(c)
    for size in (1, 7, 1000):
        paths = [
            trie.Path(p, np.array([len(t[1].encode()) for t in conversations[ids[0]]], np.int64), len(ids), min(ids), hashlib.sha256())
            for p, ids in sorted(by_path.items())
        ]
        edge, closed, counted = {}, [], []
        for start in range(0, len(paths), size):
            batch, nodes = trie.count_nodes(paths[start : start + size])
            counted += batch.to_pylist()
            edge = trie.join_neighbours(edge, nodes, closed)
        closed += trie.close_nodes(edge)
        names = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"]
        assert {tuple(r[k] for k in names) for r in counted + closed} == {(r[0], r[1], *r[3:7]) for r in expected(conversations)}


def test_null_keys_repeats_and_other_columns(spark):
    rows = [(1, None, "user", "b", 1), (1, None, "user", "b", 2), (1, 0, None, None, 3), (None, 0, "user", "lost", 4)]
    turns = spark.createDataFrame(rows, SCHEMA + ", path long").selectExpr("*", "1 as ids")
    found = {r.depth: r for r in trie.conversation_trie(turns).collect()}
    assert sorted(found) == [0, 1, 2, 3] and found[3].n_leaves == 1 and found[3].conv_id == 1
    assert found[0].parent_conv_id is None and found[0].n_convs == 1
    assert trie.conversation_trie(turns.limit(0)).count() == 0

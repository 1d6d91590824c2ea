"""Prefix trie of conversations: which openings are shared, by how many, and what sharing them saves.

1. Each turn becomes a 16-byte digest of its role and text, each conversation the string of its
   digests. Equal conversations are gathered in blocks of ids, so that thousands of copies are few rows.
2. The strings are dealt to prefix shards by range. A shard packs its conversations into a double array
   (BASE and CHECK over dense turn ids) and walks them through it, which counts every node.
3. Only prefixes of a shard's first and last string can go on in a neighbouring shard. These edge nodes
   are merged over all shards, in runs of neighbours, and closed once both neighbours are known.

A shard is worked off in runs of bounded size, so memory does not follow the size of a partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsleuth.session import stored_table

DIGEST = 16  # bytes of a turn's digest
ID_BLOCK = 4096  # ids of equal conversations that travel as one row
RUN_TURNS = 1_000_000  # turns packed into one double array
NEIGHBOURS = 1024  # shards whose edge nodes are merged in one task
TRIES = 16  # free slots tried before a node's children go to the end of the array
FREE, ROOT = -1, -2

# A node that is not closed yet carries its shard, its key and whether it lies on the shard's first or
# last string. A closed node under such a parent names the parent's key instead of its conversation.
NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, n_bytes long, key binary, parent binary, shard long, on_first boolean, on_last boolean"
)
FIELDS = [f.split()[0] for f in NODE.split(", ")]
NODE_TYPES = pa.schema([
    (name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}[kind])
    for name, kind in (f.split() for f in NODE.split(", "))
])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(path, block, ids, sizes): turn digests, a block of the ids that share them, bytes of each text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    whole = rows.filter("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list("t")).alias("t"))
    paths = whole.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.size").alias("sizes"))
    return paths.groupBy("path", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list("conv_id")).alias("ids"), F.any_value("sizes").alias("sizes")
    )


@dataclass
class Path:
    """One distinct conversation: digests, bytes of each text, number of members, the smallest, their hash."""

    digests: bytes
    sizes: np.ndarray
    n: int
    first: int
    ends: object


def runs_of_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[list[Path]]:
    """Sorted rows as runs of distinct conversations with about ``RUN_TURNS`` turns."""
    run, turns = [], 0
    for batch in batches:
        for digests, ids, sizes in zip(batch["path"].to_pylist(), batch["ids"], batch["sizes"]):
            ids = ids.values.to_numpy()
            listed = ",".join(map(str, ids.tolist())).encode()
            if run and run[-1].digests == digests:
                run[-1].n += len(ids)
                run[-1].ends.update(b"," + listed)
                continue
            if turns >= RUN_TURNS:
                yield run
                run, turns = [], 0
            run.append(Path(digests, sizes.values.to_numpy(), len(ids), int(ids[0]), hashlib.sha256(listed)))
            turns += len(digests) // DIGEST + 1
    if run:
        yield run


class DoubleArray:
    """A trie in two arrays: the child of slot ``s`` by turn ``t`` is ``base[s] + t``, if its check is ``s``."""

    def __init__(self):
        self.base, self.check, self.free = [0], [ROOT], 1

    def next_free(self, slot: int) -> int:
        while slot < len(self.check) and self.check[slot] != FREE:
            slot += 1
        return slot

    def add_children(self, parent: int, turns: list[int]) -> None:
        """Place all children of one slot (``turns`` ascending) where every one finds its slot free."""
        check, size = self.check, len(self.check)
        slot = self.free = self.next_free(self.free)
        for _ in range(TRIES):
            base = slot - turns[0]
            if all(base + t >= size or check[base + t] == FREE for t in turns[1:]):
                break
            slot = self.next_free(slot + 1)
        else:
            base = size - turns[0]
        grow = base + turns[-1] + 1 - size
        if grow > 0:
            check.extend([FREE] * grow)
            self.base.extend([0] * grow)
        self.base[parent] = base
        for t in turns:
            check[base + t] = parent


def dense_turns(run: list[Path]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(turn ids, start of each path, turns of each path); ids count up by depth, so siblings lie close."""
    lengths = np.array([len(p.digests) // DIGEST for p in run])
    starts = np.cumsum(lengths) - lengths
    depth = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    digests = pa.FixedSizeBinaryArray.from_buffers(pa.binary(DIGEST), len(depth), [None, pa.py_buffer(b"".join(p.digests for p in run))])
    by_depth = np.argsort(depth, kind="stable")
    ids = np.empty(len(depth), np.int64)
    ids[by_depth] = digests.take(pa.array(by_depth)).dictionary_encode().indices.to_numpy()
    return ids, starts, lengths


def pack(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """BASE and CHECK of sorted paths, one depth after the other."""
    trie, at = DoubleArray(), np.zeros(len(starts), np.int64)
    for depth in range(lengths.max(initial=0)):
        on = np.flatnonzero(lengths > depth)
        parents, nexts = at[on], turns[starts[on] + depth]
        new = np.flatnonzero(np.concatenate([[True], (parents[1:] != parents[:-1]) | (nexts[1:] != nexts[:-1])]))
        owners, children = parents[new], nexts[new]
        cuts = np.flatnonzero(np.concatenate([[True], owners[1:] != owners[:-1], [True]]))
        for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            trie.add_children(int(owners[low]), sorted(children[low:high].tolist()))
        at[on] = np.array([trie.base[p] for p in parents.tolist()]) + nexts
    return np.array(trie.base), np.array(trie.check)


@dataclass
class EdgeNode:
    """A node that a neighbouring shard may share; its sums hold closed children only."""

    parent: bytes | None
    depth: int
    n_bytes: int
    n: int
    first: int
    children: int
    leaves: int
    saved: int
    ends: str | None
    on_first: bool
    on_last: bool


def count_nodes(run: list[Path]) -> tuple[pa.RecordBatch, dict[bytes, EdgeNode]]:
    """Closed nodes of one double array, and the nodes on its first and last path by prefix digest."""
    turns, starts, lengths = dense_turns(run)
    base, check = pack(turns, starts, lengths)
    n, children, leaves, saved, n_bytes, depth = np.zeros((6, len(check)), np.int64)
    first = np.full(len(check), np.iinfo(np.int64).max)
    weight, smallest = np.array([p.n for p in run]), np.array([p.first for p in run])
    sizes = np.concatenate([p.sizes for p in run]) if len(turns) else turns
    at = np.zeros(len(run), np.int64)
    n[0], first[0] = weight.sum(), smallest.min()
    edges: dict[int, bytes] = {0: hashlib.md5(b"").digest()}
    first_edge, last_edge = {0}, {0}
    prefixes = [(0, first_edge, hashlib.md5()), (len(run) - 1, last_edge, hashlib.md5())]
    levels = [np.array([0])]
    for d in range(lengths.max(initial=0)):
        on = np.flatnonzero(lengths > d)
        at[on] = slots = base[at[on]] + turns[starts[on] + d]
        np.add.at(n, slots, weight[on])
        np.minimum.at(first, slots, smallest[on])
        n_bytes[slots], depth[slots] = sizes[starts[on] + d], d + 1
        levels.append(np.unique(slots))
        for i, edge, prefix in prefixes:
            if lengths[i] > d:
                prefix.update(run[i].digests[d * DIGEST : (d + 1) * DIGEST])
                edge.add(int(at[i]))
                edges[int(at[i])] = prefix.digest()
    end = np.full(len(check), -1)
    end[at] = np.arange(len(run))

    is_edge = np.zeros(len(check), bool)
    is_edge[list(edges)] = True
    for slots in reversed(levels[1:]):
        slots = slots[~is_edge[slots]]
        leaves[slots] += children[slots] == 0
        saved[slots] += (n[slots] - 1) * n_bytes[slots]
        np.add.at(children, check[slots], 1)
        np.add.at(leaves, check[slots], leaves[slots])
        np.add.at(saved, check[slots], saved[slots])

    ends = pa.array([p.ends.hexdigest() for p in run], pa.string())
    closed = np.flatnonzero((check >= 0) & ~is_edge)
    above = check[closed]
    place = np.zeros(len(check), np.int64)
    place[list(edges)] = np.arange(len(edges))
    parents = pa.array(list(edges.values()), pa.binary()).take(pa.array(place[above], mask=~is_edge[above]))
    columns = {
        "conv_id": first[closed], "depth": depth[closed], "parent_conv_id": pa.array(first[above], mask=is_edge[above]),
        "n_convs": n[closed], "n_children": children[closed], "n_leaves": leaves[closed], "saved_tokens": saved[closed],
        "ends_sha256": ends.take(pa.array(end[closed], mask=end[closed] < 0)), "n_bytes": n_bytes[closed], "parent": parents,
    }
    nodes = {
        key: EdgeNode(
            edges.get(int(check[s])), int(depth[s]), int(n_bytes[s]), int(n[s]), int(first[s]), int(children[s]), int(leaves[s]),
            int(saved[s]), run[end[s]].ends.hexdigest() if end[s] >= 0 else None, s in first_edge, s in last_edge,
        )
        for s, key in edges.items()
    }
    return node_batch(columns, len(closed)), nodes


def node_batch(columns: dict, rows: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in NODE_TYPES], schema=NODE_TYPES
    )


def close_nodes(nodes: dict[bytes, EdgeNode], keep=lambda node: False) -> list[dict]:
    """Take finished nodes out of ``nodes``, deepest first, and add their sums to their parents."""
    rows = []
    for key in sorted((k for k, node in nodes.items() if not keep(node)), key=lambda k: -nodes[k].depth):
        node = nodes.pop(key)
        leaves, saved = node.leaves + (node.children == 0), node.saved + (node.n - 1) * node.n_bytes
        if node.parent is not None:
            parent = nodes[node.parent]
            parent.children, parent.leaves, parent.saved = parent.children + 1, parent.leaves + leaves, parent.saved + saved
        rows.append({
            "conv_id": node.first, "depth": node.depth, "n_convs": node.n, "n_children": node.children, "n_leaves": leaves,
            "saved_tokens": saved, "ends_sha256": node.ends, "n_bytes": node.n_bytes, "key": key, "parent": node.parent,
        })
    return rows


def join_neighbours(left: dict[bytes, EdgeNode], right: dict[bytes, EdgeNode], closed: list[dict]) -> dict[bytes, EdgeNode]:
    """Edge nodes of two neighbouring shards as those of one; what lies inside goes to ``closed``."""
    if not left:
        return right
    for node in left.values():
        node.on_last = False
    for key, node in right.items():
        node.on_first = False
        own = left.setdefault(key, node)
        if own is not node:
            own.n, own.first, own.on_last = own.n + node.n, min(own.first, node.first), node.on_last
            own.children, own.leaves, own.saved = own.children + node.children, own.leaves + node.leaves, own.saved + node.saved
            own.ends = own.ends or node.ends
    closed += close_nodes(left, keep=lambda node: node.on_first or node.on_last)
    return left


def edge_rows(nodes: dict[bytes, EdgeNode], shard: int) -> list[dict]:
    return [
        {
            "conv_id": e.first, "depth": e.depth, "n_convs": e.n, "n_children": e.children, "n_leaves": e.leaves, "saved_tokens": e.saved,
            "ends_sha256": e.ends, "n_bytes": e.n_bytes, "key": key, "parent": e.parent, "shard": shard, "on_first": e.on_first, "on_last": e.on_last,
        }
        for key, e in nodes.items()
    ]


def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one range of sorted paths; the shard's number follows the order of the ranges."""
    edge: dict[bytes, EdgeNode] = {}
    for run in runs_of_paths(batches):
        batch, nodes = count_nodes(run)
        yield batch
        closed: list[dict] = []
        edge = join_neighbours(edge, nodes, closed)
        yield pa.RecordBatch.from_pylist(closed, NODE_TYPES)
    yield pa.RecordBatch.from_pylist(edge_rows(edge, TaskContext.get().partitionId()), NODE_TYPES)


def merge_edges(nodes: DataFrame) -> list[DataFrame]:
    """Closed nodes from the edges of all shards: runs of neighbours first, until one run is left."""
    closed, edges = [], nodes.filter("shard is not null")
    while (last := edges.agg(F.max("shard")).first()[0]) is not None:
        finish = last < NEIGHBOURS

        def merge(table: pa.Table) -> pa.Table:
            shards: dict[int, dict[bytes, EdgeNode]] = {}
            for r in table.to_pylist():
                shards.setdefault(r["shard"], {})[r["key"]] = EdgeNode(
                    r["parent"], r["depth"], r["n_bytes"], r["n_convs"], r["conv_id"], r["n_children"], r["n_leaves"], r["saved_tokens"],
                    r["ends_sha256"], r["on_first"], r["on_last"],
                )
            rows: list[dict] = []
            left = reduce(lambda a, b: join_neighbours(a, b, rows), (shards[s] for s in sorted(shards)))
            rows += close_nodes(left) if finish else edge_rows(left, min(shards) // NEIGHBOURS)
            return pa.Table.from_pylist(rows, NODE_TYPES)

        merged = stored_table(edges.groupBy(F.floor(F.col("shard") / NEIGHBOURS)).applyInArrow(merge, NODE))
        closed.append(merged.filter("shard is null"))
        edges = merged.filter("shard is not null")
    return closed


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of conversations, from the empty one (depth 0) to whole conversations.

    ``turns`` has conv_id, turn, role and text; turns are ordered by ``turn`` (null first, ties by the
    digest of role and text), and null roles and texts count as empty. ``conversations`` (conv_id) may add
    conversations without turns; listing others again changes nothing. Rows without a conv_id belong to no
    conversation and are left out. Without conversations there are no nodes. Other columns are ignored.

    ``conv_id`` is the smallest member, ``parent_conv_id`` that of the parent node. ``saved_tokens`` is what
    a cache of shared openings saves in the subtree, in bytes of text: each node's text counts once for every
    member but the first. ``ends_sha256`` hashes the ids of the conversations that end at the node.
    """
    ranges = conversation_paths(turns, conversations).repartitionByRange("path").sortWithinPartitions("path", "block")
    nodes = stored_table(ranges.mapInArrow(build_shard, NODE))
    late = merge_edges(nodes)
    closed = reduce(DataFrame.unionByName, late, nodes.filter("shard is null"))
    parents = reduce(DataFrame.unionByName, late, nodes.filter("shard is null and key is not null")).select(
        F.col("key").alias("parent"), F.col("conv_id").alias("found")
    )
    below_edge = closed.filter("parent is not null").join(parents, "parent", "left").withColumn("parent_conv_id", F.col("found"))
    nothing = hashlib.sha256(b"").hexdigest()
    result = [*FIELDS[:7], F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")]
    return closed.filter("parent is null").select(*result).unionByName(below_edge.select(*result))

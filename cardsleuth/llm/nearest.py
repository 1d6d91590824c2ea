"""Approximate largest inner products by collision counting.

Every vector is projected on single random directions, and each direction keeps its projections as a
sorted array. A query opens a window around its own projection in every array and counts, for each
vector, the windows that hold it. The windows widen by fixed steps (virtual rehashing: no hash table
is built anew) until enough vectors lie in most of them, and only those are compared exactly.

Inner products turn into distances by one more coordinate, which fills every vector of a block up to
the block's largest norm. Vectors and queries are cut into blocks of bounded size; each pair of blocks
is one task, and a query's best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsleuth.llm.common import table

NEIGHBOURS = 20
DIRECTIONS = 128
COLLISIONS = 100  # windows that must hold a vector before it is compared
CHECKED_SHARE = 0.12  # share of a block that is compared at least
WIDEN = 1.1
BLOCK, QUERY_BLOCK, QUERIES_AT_ONCE = 4096, 4096, 64
SEED = 5


def directions(size: int, count: int = DIRECTIONS) -> np.ndarray:
    """Random directions, orthogonal in groups, so that together they lose little of a distance."""
    rng = np.random.default_rng(SEED)
    groups = [np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(-(-count // size))]
    return np.concatenate(groups, axis=1)[:, :count] * size**0.5


class CollisionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        squares = (vectors * vectors).sum(axis=1)
        self.norm = float(squares.max()) ** 0.5
        filled = np.column_stack([vectors, np.sqrt(np.maximum(self.norm**2 - squares, 0))])
        self.axes = directions(filled.shape[1])
        self.projected = filled @ self.axes
        order = self.projected.argsort(axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.projected, order, axis=0)
        self.places = np.empty((DIRECTIONS, len(ids)), np.uint16)
        for j in range(DIRECTIONS):
            self.places[j, order[:, j]] = np.arange(len(ids))
        self.sample = self.projected[np.random.default_rng(SEED).permutation(len(ids))[:128]]

    def counts(self, queries: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """For each query and vector, the windows of half-width ``reach`` that hold the vector."""
        found = np.zeros((len(queries), len(self.ids)), np.uint8)
        for j in range(DIRECTIONS):
            low = np.searchsorted(self.sorted[:, j], queries[:, j] - reach, "left")
            high = np.searchsorted(self.sorted[:, j], queries[:, j] + reach, "right")
            place = self.places[j][None, :] - low.astype(np.uint16)[:, None]  # below the window wraps around
            found += place < (high - low).astype(np.uint16)[:, None]
        return found

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query_id, vec_id, score) of up to ``k`` vectors per query with the largest scores found."""
        norms = np.sqrt((queries * queries).sum(axis=1))
        # A query's length does not change the order of its products: all get the block's own norm.
        at = np.column_stack([queries / norms[:, None] * self.norm, np.zeros(len(queries))]) @ self.axes
        wanted = min(len(self.ids), int(CHECKED_SHARE * len(self.ids)) + k + 1)
        # The sample tells at which step of the ladder of widths a query should start.
        near = np.sort(np.partition(np.abs(at[:, None] - self.sample[None]), COLLISIONS - 1, axis=2)[:, :, COLLISIONS - 1], axis=1)
        start = near[:, min(near.shape[1] - 1, int(CHECKED_SHARE * near.shape[1]))]
        reach = WIDEN ** np.ceil(np.log(np.maximum(start, 1e-12)) / np.log(WIDEN))
        out, left = [], np.arange(len(queries))
        while len(left):
            passed = self.counts(at[left], reach[left]) >= COLLISIONS
            enough = passed.sum(axis=1) >= wanted
            for i, rows in zip(left[enough], passed[enough]):
                rows = np.flatnonzero(rows)
                rows = rows[self.ids[rows] != query_ids[i]]
                scores = (self.vectors[rows] * queries[i]).sum(axis=1)
                best = np.lexsort((self.ids[rows], -scores))[:k]
                out.append((np.full(len(best), query_ids[i]), self.ids[rows[best]], scores[best]))
            left = left[~enough]
            reach[left] *= WIDEN
        return tuple(np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector) in double precision, without null, zero or non-finite vectors."""
    named = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return named.filter(finite & F.exists("vector", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: str, k: int = NEIGHBOURS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product found for every query vector.

    ``queries`` is an SQL condition on ``vec_id``. A query never finds itself; ties go to the smaller
    id. Vectors that are null, zero or not finite take no part, and only vectors of one length are
    compared. Returns query_id, rank (from 1), vec_id and score.
    """
    rows = usable(vectors, id_col, vector_col).withColumn("size", F.size("vector"))
    total, asked = rows.agg(F.count("*"), F.count_if(F.expr(queries))).first()
    blocks, query_blocks = -(-total // BLOCK) or 1, -(-asked // QUERY_BLOCK) or 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    query_block = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("query_block")
    each = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    base = rows.select("*", block, each(query_blocks, "query_block"))
    wanted = rows.filter(queries).select("*", query_block, each(blocks, "block"))

    def matrix(part: pa.Table) -> np.ndarray:
        return part["vector"].combine_chunks().flatten().to_numpy().reshape(len(part), -1)

    def search(asked: pa.Table, own: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(asked) and len(own):
            index = CollisionIndex(own["vec_id"].to_numpy(), matrix(own))
            ids, vectors = asked["vec_id"].to_numpy(), matrix(asked)
            found += [index.search(ids[i : i + QUERIES_AT_ONCE], vectors[i : i + QUERIES_AT_ONCE], k) for i in range(0, len(ids), QUERIES_AT_ONCE)]
        return pa.table([np.concatenate(c) for c in zip(*found)], ["query_id", "vec_id", "score"])

    cell = ["size", "query_block", "block"]
    found = wanted.groupBy(*cell).cogroup(base.groupBy(*cell)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")

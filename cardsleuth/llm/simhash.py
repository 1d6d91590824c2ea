"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

A fingerprint has a bit set if over half of a text's shingle hashes have it. Documents are linked if
their fingerprints differ in few bits. To find every such pair without comparing all with all:

1. equal fingerprints are reduced to one row, whatever the size of the group;
2. a fingerprint is cut into one field more than bits may differ, so two linked ones agree in a field at
   least. Every fingerprint is dealt once for each field, to the shard of the field's leading bits;
3. a shard that is still too large is split by a vantage-point tree: inside a ball around a pivot, or
   outside. By the triangle inequality only fingerprints near the ball's surface can have a partner on
   the other side, so these go to both sides;
4. each shard is searched by a tree of its own, down to small sets that are compared directly. It
   returns every found group as links to one member, never as all pairs;
5. connected components join the groups of all shards.

Trees alone would copy a third of random fingerprints to both sides at every level, more with every
doubling of the input; with fields, the copies stay the same. A bounded sample decides only how even the
shards are, never which pairs are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsleuth.llm.common import slices, table
from cardsleuth.llm.components import connected_components
from cardsleuth.session import stored_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SAMPLE = 65_536  # fingerprints on which the tree over the shards is fitted
SHARD = 16_384  # fingerprints that a shard should hold
LEAF = 512  # fingerprints that are compared directly

LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits that over half of the XXH64 hashes of the text's word shingles have; no words give zero."""
    words = text.encode().lower().split()  # on bytes: A-Z alone, and ASCII white space
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    runs = zip(*(words[i:] for i in range(shingle_words)))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, runs)], np.uint64)
    # Eight bits at a time, one in each byte; 255 of them are summed before a byte could overflow.
    blocks = np.zeros((-(-len(hashes) // 255), 255), np.uint64)
    blocks.ravel()[: len(hashes)] = hashes
    out = 0
    for shift in range(8):
        sums = ((blocks >> np.uint64(shift)) & LANES).sum(axis=1).astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        out |= sum(1 << (8 * byte + shift) for byte in np.flatnonzero(2 * sums > len(hashes)).tolist())
    return out


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) of every whole text; the 64 bits are held in a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = np.array([fingerprint(t or "", shingle_words) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, bits long")


def distances(prints: np.ndarray, pivot: np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ pivot)


def split_radius(dist: np.ndarray, max_bits: int) -> tuple[int, int]:
    """The ball radius that leaves the larger side smallest, and the size of that side."""
    upto = np.cumsum(np.bincount(dist, minlength=65))
    outside = len(dist) - np.concatenate([np.zeros(max_bits, np.int64), upto])[:65]
    larger = np.maximum(upto, outside)
    radius = int(np.argmin(larger))
    return radius, int(larger[radius])


def sides(dist: np.ndarray, radius: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Members inside the ball, and those outside or near enough to have a partner there."""
    return np.flatnonzero(dist <= radius), np.flatnonzero(dist.astype(int) > radius - max_bits)


def grow_tree(sample: np.ndarray, weight: float, shard: int, max_bits: int):
    """Nested (pivot, radius, inside, outside); a leaf is None. ``weight``: rows per sampled row."""
    if len(sample) * weight <= shard or len(sample) < 16:
        return None
    pivot = sample[len(sample) // 2]
    dist = distances(sample, pivot)
    radius, larger = split_radius(dist, max_bits)
    if larger > 0.9 * len(sample):
        return None
    inside, outside = sides(dist, radius, max_bits)
    return (pivot, radius, grow_tree(sample[inside], weight, shard, max_bits), grow_tree(sample[outside], weight, shard, max_bits))


def deal(tree, prints: np.ndarray, max_bits: int, rows: np.ndarray | None = None, shard: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, rows) of every shard that rows of ``prints`` belong to."""
    rows = np.arange(len(prints)) if rows is None else rows
    if tree is None:
        yield shard, rows
    elif len(rows):
        pivot, radius, *below = tree
        for side, branch, own in zip((0, 1), below, sides(distances(prints[rows], pivot), radius, max_bits)):
            yield from deal(branch, prints, max_bits, rows[own], 2 * shard + side)


def link_directly(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (members, others) that join every group of near fingerprints, comparing all."""
    left = np.arange(len(prints))
    while len(left) > 1:
        front, left = left[:1], left[1:]
        while len(front) and len(left):  # what is found leaves the search, so dense groups end soon
            near = np.full(len(left), -1)
            for part in np.array_split(front, -(-len(front) // 64)):
                hit = np.bitwise_count(prints[part, None] ^ prints[None, left]) <= max_bits
                near = np.where(hit.any(axis=0), part[hit.argmax(axis=0)], near)
            found = near >= 0
            if found.any():
                yield left[found], near[found]
            front, left = left[found], left[~found]


def link_leaf(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= max_bits
    partners = np.flatnonzero(close.sum(axis=1) > 1)
    for members, others in link_directly(prints[partners], max_bits):
        yield partners[members], partners[others]


def link_shard(prints: np.ndarray, max_bits: int = MAX_BITS, rows: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join every group of near fingerprints, found with a vantage-point tree."""
    rows = np.arange(len(prints)) if rows is None else rows
    own = prints[rows]
    if len(rows) <= LEAF:
        for members, others in link_leaf(own, max_bits):
            yield rows[members], rows[others]
        return
    dist = distances(own, own[len(own) // 2])
    radius, larger = split_radius(dist, max_bits)
    if larger > 0.9 * len(rows):  # nearly all lie together: no ball parts them
        for members, others in link_directly(own, max_bits):
            yield rows[members], rows[others]
        return
    for side in sides(dist, radius, max_bits):
        yield from link_shard(prints, max_bits, rows[side])


def fields(prints: np.ndarray, max_bits: int, leading: int) -> Iterator[np.ndarray]:
    """The leading bits of each of ``max_bits`` + 1 fields that a fingerprint is cut into."""
    width = 64 // (max_bits + 1)
    for i in range(max_bits + 1):
        yield (prints << np.uint64(i * width)) >> np.uint64(64 - min(leading, width))


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) links between the ``doc_id`` of distinct ``bits`` that join all groups of near ones."""
    total = distinct.count()
    share = min(1.0, 1.2 * SAMPLE / max(1, total))
    picked = distinct.select("bits").sample(share, seed=SEED).limit(SAMPLE).toPandas()["bits"]
    sample = np.random.default_rng(SEED).permutation(np.sort(picked.to_numpy(np.int64))).view(np.uint64)
    weight = total / max(1, len(sample))
    leading = max(1, (total // SHARD).bit_length())
    trees = {}
    for i, values in enumerate(fields(sample, max_bits, leading)):
        for value in np.flatnonzero(np.bincount(values.astype(np.int64)) * weight > 2 * SHARD).tolist():
            if tree := grow_tree(sample[values == value], weight, SHARD, max_bits):
                trees[i, value] = tree

    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch["bits"].to_numpy().view(np.uint64)
            for i, values in enumerate(fields(prints, max_bits, leading)):
                values = values.astype(np.int64)
                large = [v for field, v in trees if field == i]
                dealt = [(1, np.flatnonzero(~np.isin(values, large)))]
                for v in large:
                    dealt += deal(trees[i, v], prints, max_bits, np.flatnonzero(values == v))
                for shard, rows in dealt:
                    own = batch.take(pa.array(rows))
                    columns = [pa.array(np.full(len(rows), i)), pa.array(values[rows]), pa.array(np.full(len(rows), shard)), own["doc_id"], own["bits"]]
                    yield pa.RecordBatch.from_arrays(columns, ["field", "value", "shard", "doc_id", "bits"])

    def search(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        found = list(link_shard(group["bits"].to_numpy().view(np.uint64), max_bits))
        a, b = (np.concatenate([x[i] for x in found]) if found else np.zeros(0, np.int64) for i in (0, 1))
        return pa.table({"a": pa.array(ids[a], pa.int64()), "b": pa.array(ids[b], pa.int64())})

    shards = distinct.select("doc_id", "bits").mapInArrow(to_shards, "field long, value long, shard long, doc_id long, bits long")
    return shards.groupBy("field", "value", "shard").applyInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and component of every document.

    ``component_id`` is the smallest doc_id that can be reached over links of at most ``max_bits``
    differing bits. Texts without words (null, empty) have fingerprint zero and link like any other.
    Rows repeated with the same id are returned as often as they occur; ids must not be null.
    """
    prints = stored_table(fingerprints(docs, shingle_words))
    distinct = stored_table(prints.groupBy("bits").agg(F.min("doc_id").alias("doc_id")))
    roots = connected_components(near_links(distinct, max_bits))
    groups = distinct.join(roots, distinct["doc_id"] == roots["node"], "left").select(
        "bits", F.coalesce("root", "doc_id").alias("component_id")
    )
    return prints.join(groups, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: three-word shingles, at most three bits apart."""
    return near_duplicates(table(spark, data_dir, "documents"))

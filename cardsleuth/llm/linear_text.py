"""Sparse hashed features of whole texts, and a bounded training sample for linear models on them."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsleuth.llm.common import BoundedCache, slices

BITS = 18
SIZE = 1 << BITS
PREFIX = 5
# Labelled documents that a model is fitted on, at most; chosen by the hash of their id.
TRAINING_ROWS = 10_000
# A feature seen in fewer training documents, or within so many standard errors, keeps weight zero.
MIN_DOCS, MIN_ERRORS = 3, 3.5
EPOCHS, RATE, DECAY = 25, 0.3, 1e-5

LETTERS = re.compile(r"[^\W\d_]+|\d+")


def _bucket(kind: int, value: str) -> int:
    return zlib.crc32(value.encode(), kind) & (SIZE - 1)


def _word_buckets(word: str) -> int:
    """Buckets of the word, its beginning and its shape (letters and digits folded), in one integer."""
    core = word.strip(".,;:!?\"'()").lower()
    case = "A" if word.isupper() else "a"
    shape = case if word.isalpha() else case + LETTERS.sub("x", word)[:8]
    return _bucket(1, core) | _bucket(2, core[:PREFIX]) << BITS | _bucket(3, shape) << 2 * BITS


class TextFeatures:
    """The distinct feature buckets of a text: what occurs, and how varied and long the text is."""

    def __init__(self):
        self.words = BoundedCache(_word_buckets)

    def __call__(self, text: str) -> np.ndarray:
        words = text.split()
        distinct = set(words)
        packed = np.fromiter(map(self.words.__getitem__, distinct), np.int64, len(distinct))
        variety = 10 * len(distinct) // max(1, len(words))
        whole = [_bucket(4, f"{variety} {min(len(words), 2000).bit_length()}"), _bucket(5, "")]
        return np.unique(np.concatenate([packed & (SIZE - 1), packed >> BITS & (SIZE - 1), packed >> 2 * BITS, whole]))


def training_sample(docs: DataFrame, labels: DataFrame, columns: list[str], rows: int = TRAINING_ROWS):
    """(feature rows, label matrix) of at most ``rows`` labelled documents, in a fixed order."""
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), *(F.col(c).cast("double").alias(f"label_{i}") for i, c in enumerate(columns)))
    known = known.dropna().dropDuplicates(["doc_id"])
    picked = known.join(docs.select(F.col("doc_id").cast("long").alias("doc_id")), "doc_id", "left_semi")
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    names = [f"label_{i}" for i in range(len(columns))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = TextFeatures()
        for batch in slices(batches):
            found = pa.array([features(t or "").astype(np.int32) for t in batch["text"].to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found, *(batch[n] for n in names)], ["doc_id", "features", *names])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(picked), "doc_id")
    found = texts.mapInArrow(run, "doc_id long, features array<int>, " + ", ".join(f"{n} double" for n in names))
    sample = found.toPandas().sort_values("doc_id").drop_duplicates("doc_id")
    return sample["features"].tolist(), sample[names].to_numpy(float)


class Rows:
    """Training rows as one array of buckets, numbered anew.

    Only buckets that say something of the target stay: seen in enough rows, whose mean target lies
    several standard errors from that of all. The rest would only let a model learn its rows by heart.
    """

    def __init__(self, features: list[np.ndarray], target: np.ndarray):
        seen, off = np.zeros(SIZE, np.int32), np.zeros(SIZE)
        mean, spread = (target.mean(), target.std()) if len(target) else (0.0, 1.0)
        for own, value in zip(features, target):  # a row's buckets are distinct
            seen[own] += 1
            off[own] += value - mean
        errors = np.abs(off) / np.sqrt(np.maximum(seen, 1)) / max(1e-9, spread)
        self.buckets = np.flatnonzero((seen >= MIN_DOCS) & ((errors >= MIN_ERRORS) | (seen == len(features))))
        number = np.full(SIZE, -1, np.int32)
        number[self.buckets] = np.arange(len(self.buckets))
        rows = [own[own >= 0] for own in (number[f] for f in features)]
        self.flat = np.concatenate([np.zeros(0, np.int32), *rows])
        self.sizes = np.array([len(r) for r in rows], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])

    def batches(self, members: np.ndarray, size: int = 128) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(members, buckets, position of each bucket's row) of mini-batches."""
        for rows in (members[i : i + size] for i in range(0, len(members), size)):
            buckets = np.concatenate([self.flat[self.starts[r] : self.starts[r + 1]] for r in rows])
            yield rows, buckets, np.repeat(np.arange(len(rows)), self.sizes[rows])


def fit_weights(data: Rows, members: np.ndarray, slope: Callable, extra: np.ndarray | None = None):
    """Weights of all buckets (and of dense ``extra`` columns) by mini-batch AdaGrad.

    ``slope(rows, scores)`` gives the derivative of the log-likelihood by each row's score.
    """
    extra = np.zeros((len(data.sizes), 0)) if extra is None else extra
    known = len(data.buckets)
    weights, grown = np.zeros(known + extra.shape[1]), np.full(known + extra.shape[1], 1e-6)
    rng = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for rows, buckets, at in data.batches(rng.permutation(members)):
            scores = np.bincount(at, weights[buckets], len(rows)) + extra[rows] @ weights[known:]
            up = slope(rows, scores)
            step = np.concatenate([np.bincount(buckets, up[at], known), up @ extra[rows]]) / len(rows) - DECAY * weights
            grown += step * step
            weights += RATE * step / np.sqrt(grown)
    out = np.zeros(SIZE)
    out[data.buckets] = weights[:known]
    return out, weights[known:]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))

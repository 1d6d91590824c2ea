"""Pack documents into training sequences of a fixed length, wasting as little as possible.

Every document becomes token ids plus one end id; only documents longer than a sequence are cut.
How pieces are combined depends on nothing but the histogram of their lengths, which has at most
one bin per length however large the corpus is. So the plan is made where the job starts and the
pieces stay distributed:

1. patterns of up to three lengths that the histogram holds and that fill a sequence exactly are
   enumerated, and non-negative least squares fits how often each is repeated to reproduce the histogram;
2. the repeats are rounded, the most repeated patterns first and each as far as pieces are left. What
   remains of the histogram is packed by best fit, longest first, again with counts instead of pieces;
3. every piece finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardsleuth.llm.common import BoundedCache, slices, table, tokenizer_file
from cardsleuth.session import stored_table

MAX_TOKENS = 2048
END_ID = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
# A run of pieces of one length: ranks from first_rank on fill `repeats` sequences with `each` pieces.
RUNS = ["length", "first_rank", "pieces", "each", "sequence_id", "offset"]


# Byte-level vocabularies write visible Latin-1 characters as they are, the other bytes as characters from 256 on.
HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(HIDDEN)}


class WordTokens:
    """Token ids of whole texts as little-endian bytes, kept by word.

    The tokenizer drops white space and never joins characters across it, so a text's ids are those
    of its words one after the other.
    """

    def __init__(self, tokenizer_json: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.words = BoundedCache(self.encode_word, limit=1_000_000)

    def encode_word(self, word: str) -> bytes:
        stem = word.rstrip(punctuation)
        if len(stem) < len(word) and stem[-1:].lower().isalpha():
            return self.words[stem] + self.words[word[len(stem) :]]  # a letter never joins the marks after it
        if word.isascii() and word != word.lower():
            return self.words[word.lower()]  # the tokenizer lower-cases too
        if word.isalpha() and word == word.lower() and is_normalized("NFC", word):
            # Letters alone stay one piece, so the merges can be applied to their bytes at once.
            found = [t.id for t in self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(BYTE_LETTERS))]
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(found, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_tokens(tokenizer_json: bytes) -> WordTokens:
    return WordTokens(tokenizer_json)


def cut_pieces(docs: DataFrame, tokenizer_json: bytes, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """One row per piece, with its rank (``nth``) among the pieces of its length in its task (``part``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokens(tokenizer_json).encode
        part = TaskContext.get().partitionId()
        seen = np.zeros(max_tokens + 1, np.int64)
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encode(text or "") + END_ID.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    own = ids[at : at + 4 * max_tokens]
                    length = len(own) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(own), part, seen[length]))
                    seen[length] += 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, PIECES)


def length_patterns(counts: np.ndarray, frequent: int = 64) -> np.ndarray:
    """Up to three lengths (zero: none) with pieces that fill a sequence: all pairs, and triples with a frequent length."""
    full = len(counts) - 1
    held = np.flatnonzero(counts)
    often = held[np.argsort(-counts[held], kind="stable")][:frequent]
    a, b = (x.ravel() for x in np.meshgrid(held, often))
    triples = np.stack([a, b, full - a - b], axis=1)
    pairs = np.stack([held, full - held, np.zeros_like(held)], axis=1)
    found = np.concatenate([pairs, triples[triples[:, 2] > 0]])
    return np.unique(np.sort(found[((found == 0) | (counts[found] > 0)).all(axis=1)], axis=1), axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, sweeps: int = 300) -> np.ndarray:
    """Non-negative repeats whose lengths come closest to the histogram, by projected gradients."""
    used = patterns > 0
    at = np.zeros(len(patterns))
    look, speed, step = at, 1.0, 1.0 / max(1, np.bincount(patterns[used]).max() * 3)
    for _ in range(sweeps):
        made = np.bincount(patterns.ravel(), np.repeat(look, 3), len(histogram))
        miss = np.where(np.arange(len(histogram)) > 0, histogram - made, 0)
        new = np.maximum(0, look + step * miss[patterns].sum(axis=1))
        faster = (1 + (1 + 4 * speed * speed) ** 0.5) / 2
        look, at, speed = new + (speed - 1) / faster * (new - at), new, faster
    return at


def best_fit(left: dict[int, int], max_tokens: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Pack counted lengths, longest first, each into the open sequences with the least room for it.

    Returns (contents, repeats): the contents as runs of (length, pieces).
    """
    open_by_room: dict[int, list[tuple[list[tuple[int, int]], int]]] = {}
    rooms: list[int] = []
    done = []

    def put(contents, repeats, room):
        if room == 0:
            done.append((contents, repeats))
        elif repeats:
            if room not in open_by_room:
                insort(rooms, room)
            open_by_room.setdefault(room, []).append((contents, repeats))

    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            i = bisect_left(rooms, length)
            if i == len(rooms):
                contents, repeats, room = [], count // min(max_tokens // length, count), max_tokens
            else:
                room = rooms[i]
                contents, repeats = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room], rooms[i]
            each = min(room // length, count)  # a sequence just added to has the least room again
            full = min(repeats, count // each)
            put(contents, repeats - full, room)
            put([*contents, (length, each)], full, room - each * length)
            count -= full * each
    return done + [group for groups in open_by_room.values() for group in groups]


def plan_runs(histogram: dict[int, int], max_tokens: int = MAX_TOKENS) -> tuple[pd.DataFrame, int]:
    """Where the pieces of each length go, as runs of ranks, and the number of sequences."""
    counts = np.zeros(max_tokens + 1)
    for length, n in histogram.items():
        counts[length] = n
    patterns = length_patterns(counts)
    left = {length: int(n) for length, n in histogram.items()}
    groups = []
    if len(patterns):
        fitted = fit_repeats(patterns, counts)
        whole = np.floor(fitted).astype(int)
        # Rounded down first, then up as far as pieces are left, where that leaves no long piece without a
        # partner: pairs before triples, the longest pieces first.
        pair, longest = patterns[:, 0] == 0, patterns.max(axis=1)
        up = [i for i in np.lexsort((-fitted, -longest, ~pair)) if pair[i] or (fitted[i] > whole[i] and 2 * longest[i] > max_tokens)]
        for i, repeats in [*((i, whole[i]) for i in np.flatnonzero(whole)), *((i, max(left.values()) if pair[i] else 1) for i in up)]:
            lengths = [int(x) for x in patterns[i] if x]
            n = min([int(repeats), *(left[x] // lengths.count(x) for x in lengths)])
            if n > 0:
                groups.append(([(x, 1) for x in lengths], n))
                for x in lengths:
                    left[x] -= n
    groups += best_fit({length: n for length, n in left.items() if n}, max_tokens)
    ranks, runs, sequence = dict.fromkeys(histogram, 0), [], 0
    for contents, n in groups:
        offset = 0
        for length, each in contents:
            runs.append((length, ranks[length], n * each, each, sequence, offset))
            ranks[length] += n * each
            offset += length * each
        sequence += n
    return pd.DataFrame(runs, columns=RUNS).sort_values(["length", "first_rank"], ignore_index=True), sequence


def place(ranked: DataFrame, runs: pd.DataFrame) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``rank`` among those of their length."""
    length, first, _, each, sequence, offset = (runs[c].to_numpy(np.int64) for c in RUNS)
    spans = {int(x): (int(np.searchsorted(length, x)), int(np.searchsorted(length, x, "right"))) for x in np.unique(length)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pieces in batches:
            own, rank = pieces["length"].to_numpy(), pieces.pop("rank").to_numpy()
            at = np.zeros(len(own), np.int64)
            for x in np.unique(own):
                lo, hi = spans[int(x)]
                same = own == x
                at[same] = lo + np.searchsorted(first[lo:hi], rank[same], "right") - 1
            row = rank - first[at]
            yield pieces.assign(sequence_id=sequence[at] + row // each[at], offset=offset[at] + row % each[at] * own)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInPandas(run, schema)


def pack(docs: DataFrame, tokenizer_json: bytes, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Place every piece of every document in a sequence; a null text has the end id alone.

    Repeated rows are packed as often as they occur. An empty table gives an empty result.
    """
    pieces = stored_table(cut_pieces(docs, tokenizer_json, max_tokens))
    per_task = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_task.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs, _ = plan_runs(histogram, max_tokens)
    ranked = pieces.join(bases, ["length", "part"]).withColumn("rank", F.col("base") + F.col("nth"))
    return place(ranked, runs)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their place in sequences of 2,048 tokens."""
    return pack(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))

"""Score texts with a class-based n-gram language model (Brown et al.) learned from the corpus.

Every word belongs to a class. A word's probability is that of its class after the class of the word
before it, times that of the word within its class. The number of classes grows with the corpus.

1. Texts are read once and cut into parts of bounded size. A part numbers its words, and its texts become
   arrays of these numbers. The words are dealt to buckets, which count each word over all parts.
2. Exchange clustering of the most frequent words, on the table of their pairs, gives the first classes.
3. In each sweep over all texts, parts count the classes beside every word, and buckets move every word of
   the vocabulary to the class under which its neighbours are most likely.
4. Class transitions are counted, and every text is scored.

Parts and buckets exchange one row for all words that they share, so no vocabulary is held in one place.
Unseen words get the probability that each class reserves for them, by absolute discounting.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsleuth.llm.common import parts_for, slices, table
from cardsleuth.session import stored_table

DISCOUNT = 0.5  # taken from every word's count in favour of unseen words
PART_BYTES = 16 << 20  # text numbered together, and text whose words share a bucket
SWEEPS = 2  # exchanges of the whole vocabulary
FIRST_WORDS = 16  # words a class that are clustered before the others
TOTALS = -1  # part of the rows that describe a whole bucket, and bucket of those that describe a whole part

# Rows that parts and buckets pass to each other: packed integers, in the order of the part's words.
SHARED = "part long, bucket int, ids binary, n binary"


def tokens_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, then the end, an empty word."""
    return [*(text or "").encode().lower().split(), b""]


class Numbering(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def pack(numbers: np.ndarray) -> bytes:
    """Integers as compressed bytes, those of equal weight side by side."""
    return zstandard.compress(np.ascontiguousarray(numbers, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def unpacked(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The integers of all rows, one row after the other."""
    return np.concatenate([np.zeros(0, np.int64), *map(unpack, column.to_pylist())])


def shared(rows: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.Table:
    part, bucket, ids, n = list(zip(*rows)) or [[]] * 4
    columns = [pa.array(part, pa.int64()), pa.array(bucket, pa.int32()), pa.array(map(pack, ids), pa.binary()), pa.array(map(pack, n), pa.binary())]
    return pa.table(columns, ["part", "bucket", "ids", "n"])


def counts_in(rows: DataFrame) -> DataFrame:
    """(bucket, id, n): one row for each integer that the rows hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, ids, n in zip(*(batch[c].to_pylist() for c in ("bucket", "ids", "n"))):
                ids = unpack(ids)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), bucket, np.int32)), pa.array(ids), pa.array(unpack(n))], ["bucket", "id", "n"])

    return rows.select("bucket", "ids", "n").mapInArrow(run, "bucket int, id long, n long")


def summed(rows: DataFrame, size: int) -> np.ndarray:
    """Sum of the counts of each id below ``size``."""
    sums = np.zeros(size)
    for r in counts_in(rows).groupBy("id").agg(F.sum("n").alias("n")).collect():
        sums[r["id"]] = r["n"]
    return sums


def class_count(text_bytes: int) -> int:
    """Classes for a corpus of this size: 10 for a megabyte, 31 for a gigabyte, 100 for a terabyte."""
    return max(4, round(text_bytes ** (1 / 6)))


def number_texts(texts: DataFrame, buckets: int) -> DataFrame:
    """Texts as numbers of their part's words, and per part and bucket the words with their counts.

    A part has one row of texts to learn from and one of others. Number 0 is the end of a text; the other
    words of a part are numbered bucket by bucket.
    """
    schema = "part long, held_out boolean, doc_ids array<long>, codes binary, bucket int, words binary, n binary"
    kinds = [pa.int64(), pa.bool_(), pa.list_(pa.int64()), pa.binary(), pa.int32(), pa.binary(), pa.binary()]

    def numbered(part: int, texts: dict[bool, list[tuple]], numbers: Numbering) -> Iterator[pa.RecordBatch]:
        words = list(numbers)
        bucket = np.fromiter((zlib.crc32(w) % buckets for w in words), np.int32, len(words))
        bucket[0] = -1
        order = np.argsort(bucket, kind="stable")
        rank = np.empty(len(words), np.int64)
        rank[order] = np.arange(len(words))
        n, rows = np.zeros(len(words), np.int64), []
        for held_out, own in texts.items():
            if own:
                codes = rank[np.concatenate([c for _, c in own])]
                rows.append((part, held_out, [i for i, _ in own], pack(codes), None, None, None))
                if not held_out:
                    n = np.bincount(codes, minlength=len(words))
        own, starts = np.unique(bucket[order][1:], return_index=True)
        for b, at in zip(own.tolist(), np.split(np.arange(1, len(words)), starts[1:])):
            found = zstandard.compress(b" ".join([words[i] for i in order[at].tolist()]))
            if len(at):
                rows.append((part, None, None, None, b, found, pack(n[at])))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [c.split()[0] for c in schema.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        own, numbers, size = {False: [], True: []}, Numbering({b"": 0}), 0
        for batch in slices(batches):
            if size and size + batch["text"].nbytes > PART_BYTES:
                yield from numbered(part, own, numbers)
                part, own, numbers, size = part + 1, {False: [], True: []}, Numbering({b"": 0}), 0
            size += batch["text"].nbytes
            for doc_id, text, held_out in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "held_out"))):
                own[held_out].append((doc_id, numbers.of(tokens_of(text))))
        if own[False] or own[True]:
            yield from numbered(part, own, numbers)

    return texts.mapInArrow(run, schema)


def count_words(blocks: DataFrame, first: int) -> DataFrame:
    """Number each bucket's words over all parts, with their counts.

    A row for the whole bucket has its tokens (id -2), its different words (-1), and its ``first`` most
    frequent words.
    """

    def count(own: pa.Table) -> pa.Table:
        numbers, bucket = Numbering(), own["bucket"][0].as_py()
        ids = [numbers.of(zstandard.decompress(w).split(b" ")) for w in own["words"].to_pylist()]
        n = np.zeros(len(numbers), np.int64)
        for at, counts in zip(ids, own["n"].to_pylist()):
            n[at] += unpack(counts)
        top = np.argsort(-n, kind="stable")[:first]
        rows = [(p, bucket, at, n[at]) for p, at in zip(own["part"].to_pylist(), ids)]
        return shared([*rows, (TOTALS, bucket, np.append([-2, -1], top), np.append([n.sum(), (n > 0).sum()], n[top]))])

    return blocks.groupBy("bucket").applyInArrow(count, SHARED)


def marked(words: DataFrame, marks: dict[tuple[int, int], int], other: int) -> DataFrame:
    """The words' rows with a mark in place of each id: that of ``marks`` by bucket and id, or ``other``."""
    by_bucket: dict[int, list[tuple[int, int]]] = {}
    for (bucket, i), mark in marks.items():
        by_bucket.setdefault(bucket, []).append((i, mark))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part, bucket, ids in zip(*(batch[c].to_pylist() for c in ("part", "bucket", "ids"))):
                ids = unpack(ids)
                own = np.full(max(int(ids.max()), *(i for i, _ in by_bucket.get(bucket, [(0, 0)]))) + 1, other)
                for i, mark in by_bucket.get(bucket, []):
                    own[i] = mark
                rows.append((part, bucket, own[ids], ids[:0]))
            yield from shared(rows).to_batches()

    return words.select("part", "bucket", "ids").mapInArrow(run, SHARED)


def with_words(texts: DataFrame, words: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``work`` on the texts of each part and what is known of its words, in the order of their numbers."""
    run = lambda own, known: work(own, known.sort_by("bucket"))
    return texts.groupBy("part").cogroup(words.groupBy("part")).applyInArrow(run, schema)


def steps_of(states: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each of ``size`` states follows each other one. The last text's end precedes the first text."""
    steps = np.bincount(np.roll(states, 1) * size + states, minlength=1)
    found = np.flatnonzero(steps)
    return found, steps[found]


def pair_counts(learned: DataFrame, marks: DataFrame, size: int) -> np.ndarray:
    """How often each marked word follows each other one; the end has the last mark but one."""

    def count(own: pa.Table, known: pa.Table) -> pa.Table:
        states = np.append(size - 2, unpacked(known["ids"]))[unpacked(own["codes"])]
        return shared([(TOTALS, TOTALS, *steps_of(states, size))] if len(own) else [])

    return summed(with_words(learned, marks, count, SHARED), size * size).reshape(size, size)


def exchange_classes(pairs: np.ndarray, classes: int, sweeps: int = 10) -> np.ndarray:
    """A class for each word, moved one at a time to where the pairs of classes say most of each other."""
    words = len(pairs)
    own = np.arange(words) % classes
    part = lambda x: x * np.log(np.maximum(x, 1e-12))
    member = np.eye(classes)
    joint = member[own].T @ pairs @ member[own]
    diagonal = np.arange(classes)
    for _ in range(sweeps):
        moved = False
        for w in range(words):
            old, same = own[w], pairs[w, w]
            after = np.bincount(own, pairs[w], classes)
            before = np.bincount(own, pairs[:, w], classes)
            after[old] -= same
            before[old] -= same
            joint[old] -= after
            joint[:, old] -= before
            joint[old, old] -= same
            joint = np.maximum(joint, 0)
            # What each class' row, column and totals gain by the word.
            rows, columns = part(joint + after) - part(joint), part(joint.T + before) - part(joint.T)
            both = part(joint[diagonal, diagonal] + after + before + same) - part(joint[diagonal, diagonal])
            gains = rows.sum(axis=1) - rows[diagonal, diagonal] + columns.sum(axis=1) - columns[diagonal, diagonal] + both
            left, right = joint.sum(axis=1), joint.sum(axis=0)
            gains -= part(left + after.sum() + same) - part(left) + part(right + before.sum() + same) - part(right)
            best = int(np.argmax(gains))
            if gains[best] > gains[old] + 1e-9:
                own[w], moved = best, True
            new = own[w]
            joint[new] += after
            joint[:, new] += before
            joint[new, new] += same
        if not moved:
            break
    return own


def count_neighbours(learned: DataFrame, words: DataFrame, classes: int) -> DataFrame:
    """Per part and bucket, the states before and after each word; per part, those of all words together.

    States are the classes, the end of a text, and words without a class. A word's key is its place among
    the words shared with the bucket, times twice the number of states; the states after it come first.
    Each key is given as its distance from the one before it.
    """
    states = classes + 2

    def count(own: pa.Table, known: pa.Table) -> pa.Table:
        if not len(own):
            return shared([])
        part, codes = own["part"][0].as_py(), unpacked(own["codes"])
        state = np.append(classes, unpacked(known["ids"]))[codes]
        keys = np.concatenate([codes * 2 * states + np.roll(state, -1), codes * 2 * states + states + np.roll(state, 1)])
        keys, n = np.unique(keys, return_counts=True)
        starts = np.cumsum([1, *(len(unpack(x)) for x in known["ids"].to_pylist())])
        cuts = np.searchsorted(keys, starts * 2 * states)
        rows = [(part, TOTALS, *steps_of(state, states))]
        for bucket, start, a, b in zip(known["bucket"].to_pylist(), starts.tolist(), cuts, cuts[1:]):
            rows.append((part, bucket, np.diff(keys[a:b], prepend=start * 2 * states), n[a:b]))
        return shared(rows)

    return with_words(learned, words, count, SHARED)


def move_words(words: DataFrame, beside: DataFrame, joint: np.ndarray, classes: int) -> DataFrame:
    """Move every word to the class under which its neighbours are most likely; the words' rows with classes.

    A word that no text to learn from has gets the state of words without a class. Each bucket adds a row
    with the number of its words in each class.
    """
    states = classes + 2

    def likely(counts: np.ndarray) -> np.ndarray:
        share = (counts.sum(axis=0) + 0.5) / (counts.sum(axis=0) + 0.5).sum()
        return np.log((counts[:classes] + share) / (counts[:classes].sum(axis=1, keepdims=True) + 1))

    fit = np.hstack([likely(joint), likely(joint.T)]).T

    def move(own: pa.Table, near: pa.Table) -> pa.Table:
        bucket, ids = own["bucket"][0].as_py(), dict(zip(own["part"].to_pylist(), map(unpack, own["ids"].to_pylist())))
        seen = np.zeros(1 + max(int(i.max()) for i in ids.values()), bool)
        for part, n in zip(own["part"].to_pylist(), own["n"].to_pylist()):
            seen[ids[part]] = unpack(n) > 0
        keys = [np.zeros(0, np.int64)]
        for part, steps in zip(near["part"].to_pylist(), near["ids"].to_pylist()):
            place, state = np.divmod(np.cumsum(unpack(steps)), 2 * states)
            keys.append(ids[part][place] * 2 * states + state)
        keys, counts = np.concatenate(keys), unpacked(near["n"])
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        found = np.full(len(seen), classes + 1)
        for low in range(0, len(seen), 1 << 15):
            high = min(low + (1 << 15), len(seen))
            a, b = np.searchsorted(keys, [low * 2 * states, high * 2 * states])
            beside_each = np.bincount(keys[a:b] - low * 2 * states, counts[a:b], (high - low) * 2 * states)
            found[low:high] = (beside_each.reshape(high - low, -1) @ fit).argmax(axis=1)
        found[~seen] = classes + 1
        rows = [(p, bucket, found[i], unpack(n)) for (p, i), n in zip(ids.items(), own["n"].to_pylist())]
        return shared([*rows, (TOTALS, bucket, np.arange(states), np.bincount(found, minlength=states))])

    return words.groupBy("bucket").cogroup(beside.groupBy("bucket")).applyInArrow(move, SHARED)


def text_classes(texts: DataFrame, words: DataFrame, classes: int, ends: int, base: float) -> DataFrame:
    """Per text: token counts, plain unigram score, score of the words' own counts, and classes.

    ``ends``: texts learned from; ``base``: log10 of 1 over the smoothed number of tokens.
    """
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, words_score double, classes binary"

    def score(own: pa.Table, known: pa.Table) -> pa.Table:
        codes = unpacked(own["codes"])
        n = np.append(ends, unpacked(known["n"]))[codes]
        state = np.append(classes, unpacked(known["ids"]))[codes].astype(np.uint16)
        stops = np.flatnonzero(codes == 0) + 1
        starts = np.append(0, stops[:-1])
        words_only = np.where((n > 0) & (codes > 0), np.log10(np.maximum(n - DISCOUNT, DISCOUNT)), 0.0)
        total = lambda x: pa.array(np.add.reduceat(x, starts))
        columns = [
            pa.array([i for ids in own["doc_ids"].to_pylist() for i in ids], pa.int64()),
            pa.array([h for h, ids in zip(own["held_out"].to_pylist(), own["doc_ids"].to_pylist()) for _ in ids], pa.bool_()), pa.array(stops - starts), total((n > 0).astype(np.int64)), total(np.log10(n + 1.0) + base), total(words_only),
            pa.array([state[a:b].tobytes() for a, b in zip(starts.tolist(), stops.tolist())], pa.binary()),
        ]
        return pa.table(columns, [c.split()[0] for c in schema.split(", ")])

    return with_words(texts, words, score, schema)


def transition_scores(scored: DataFrame, classes: int, kinds: np.ndarray) -> np.ndarray:
    """log10 probability of each class after each other one and, but for the count, of a word in it."""
    states = classes + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                own = np.frombuffer(b"".join(batch["classes"].to_pylist()), np.uint16).astype(np.int64)
                yield from shared([(TOTALS, TOTALS, *steps_of(own, states))]).to_batches()

    learned = scored.filter("not held_out").select("classes").mapInArrow(run, SHARED)
    counts = summed(learned, states * states).reshape(states, states)[:, : classes + 1]
    sizes = counts.sum(axis=0)
    share = (sizes + 1) / (sizes + 1).sum()
    likely = (counts + share) / (counts.sum(axis=1, keepdims=True) + 1)  # without counts: the overall share
    within = np.append(np.maximum(sizes[:classes], 1), 1.0)
    reserved = np.append(DISCOUNT * kinds[:classes], 0.0) / within
    return np.log10(np.column_stack([likely / within, np.maximum(likely @ reserved, 1e-12)]))


def score_texts(docs: DataFrame, held_out: str) -> DataFrame:
    """Score every whole text, learning from those for which ``held_out`` (SQL) is not true.

    A null text counts as empty: its only token is the end. Repeated rows are learned from and scored
    as often as they occur.
    """
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "text", f"coalesce({held_out}, false) held_out")
    classes = class_count(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    first = FIRST_WORDS * classes
    numbered = stored_table(number_texts(texts, parts_for(texts, "text", PART_BYTES)))
    coded = numbered.filter("codes is not null").select("part", "held_out", "doc_ids", "codes")
    learned = coded.filter("not held_out").select("part", "codes")
    ends = coded.filter("not held_out").agg(F.sum(F.size("doc_ids"))).first()[0] or 0

    counted = stored_table(count_words(numbered.filter("words is not null").select("part", "bucket", "words", "n"), first))
    words, totals = counted.filter(f"part != {TOTALS}"), counts_in(counted.filter(f"part = {TOTALS}"))
    sums = {r["id"]: r["n"] for r in totals.filter("id < 0").groupBy("id").agg(F.sum("n").alias("n")).collect()}
    tokens, distinct = sums.get(-2, 0), sums.get(-1, 0)
    top = totals.filter("id >= 0 and n > 0").orderBy(F.desc("n"), "bucket", "id").limit(first)
    frequent = [(r["bucket"], r["id"]) for r in top.collect()]

    pairs = pair_counts(learned, marked(words, {w: i for i, w in enumerate(frequent)}, len(frequent) + 1), len(frequent) + 2)
    own = exchange_classes(pairs[:-2, :-2], classes)
    known = marked(words, dict(zip(frequent, own.tolist())), classes + 1)
    for _ in range(SWEEPS):
        beside = stored_table(count_neighbours(learned, known, classes))
        joint = summed(beside.filter(f"bucket = {TOTALS}"), (classes + 2) ** 2).reshape(classes + 2, -1)
        moved = stored_table(move_words(words, beside.filter(f"bucket != {TOTALS}"), joint, classes))
        known = moved.filter(f"part != {TOTALS}")

    total = tokens + ends
    base = -np.log10(total + distinct + (ends > 0) + 1)
    scored = stored_table(text_classes(coded, known, classes, ends, base))
    kinds = summed(moved.filter(f"part = {TOTALS}"), classes + 2)
    steps = transition_scores(scored, classes, kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = []
            for own, n in zip(batch["classes"].to_pylist(), batch["words_score"].to_pylist()):
                own = np.frombuffer(own, np.uint16)
                score.append(n + float(steps[np.roll(own, 1), own].sum()))
            columns = [batch[c] for c in ("doc_id", "held_out", "n_tokens", "n_known")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([total] * len(score), pa.int64()), batch["base_score"], pa.array(score, pa.float64())],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return scored.mapInArrow(run, schema)


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; one in seven, by the hash of the id, is held out of the learning."""
    return score_texts(table(spark, data_dir, "documents"), "crc32(cast(doc_id as string)) % 7 = 2")

"""Byte-level BPE encoding and decoding with a public rank file.

A rank file lists every token's bytes (base64) with its rank, and texts are first cut by a split
pattern. Each piece is then encoded in linear time: a pyahocorasick automaton over the vocabulary
(bytes mapped to Latin-1 characters) gives the longest token at a byte, and a backtracking pass
takes the longest token that is compatible with the one before it. Two tokens are compatible if
merging their joined bytes by rank gives back exactly these two; a sequence whose neighbours are
all compatible is the very sequence that rank merging produces. The answers are memoised.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from cardsleuth.llm.common import BoundedCache, slices, table, tokenizer_file

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Coarser pieces that the split pattern never crosses: a run without white space, with the one space
# before it, or white space. Words repeat, so their ids are kept by this piece.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
MEMO_PAIRS = 1_000_000
NEVER = float("inf")


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.find = regex.compile(SPLIT_PATTERN).findall
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.longest_token = max(map(len, self.ranks))
        self.compatible: dict[tuple[int, int], bool] = {}
        self.chunks = BoundedCache(self.encode_chunk, limit=500_000)

    @lru_cache(maxsize=100_000)
    def edges(self, token: int) -> tuple[list[tuple[bytes, float]], list[tuple[bytes, float]]]:
        """How the first and the last part of a token grow while its bytes are merged by rank.

        Each list holds the parts that stood at that edge, in order, each with the rank of the merge
        that took it up; the whole token comes last and is never taken up.
        """
        data = self.tokens[token]
        parts = [data[i : i + 1] for i in range(len(data))]
        first, last = [], []
        while len(parts) > 1:
            joint = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            rank = min(joint)
            i = joint.index(rank)
            if i == 0:
                first.append((parts[0], rank))
            if i == len(parts) - 2:
                last.append((parts[-1], rank))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [*first, (data, NEVER)], [*last, (data, NEVER)]

    def fits(self, left: int, right: int) -> bool:
        """Whether merging never joins a part of ``left`` with a part of ``right``."""
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) >= MEMO_PAIRS:
                self.compatible.clear()
            known = self.compatible[left, right] = self.stay_apart(self.edges(left)[1], self.edges(right)[0])
        return known

    def stay_apart(self, ends: list[tuple[bytes, float]], starts: list[tuple[bytes, float]]) -> bool:
        i = j = 0
        while True:
            (end, end_rank), (start, start_rank) = ends[i], starts[j]
            joint = self.ranks.get(end + start, NEVER)
            if joint < end_rank and joint <= start_rank and joint < NEVER:  # of equal ranks, the leftmost merges first
                return False
            if end_rank == start_rank == NEVER:
                return True
            if end_rank <= start_rank:
                i += 1
            else:
                j += 1

    @lru_cache(maxsize=100_000)
    def shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token``."""
        data = self.tokens[token]
        return next((self.ranks[data[:n]] for n in range(len(data) - 1, 0, -1) if data[:n] in self.ranks), None)

    def longest(self, data: bytes, text: str, at: int) -> int:
        """The longest token that starts at ``at``; ``text`` is ``data`` as Latin-1 characters."""
        n = self.automaton.longest_prefix(text[at : at + self.longest_token])
        while (token := self.ranks.get(data[at : at + n])) is None:
            n -= 1
        return token

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        tokens, compatible, text, size = self.tokens, self.compatible, piece.decode("latin-1"), len(piece)
        closed = set()  # places from which no valid sequence continues
        out: list[int] = []
        at, token = 0, self.longest(piece, text, 0) if piece else None
        while at < size:
            end = at + len(tokens[token])
            if end not in closed and (not out or (compatible.get((out[-1], token)) or self.fits(out[-1], token))):
                out.append(token)
                at = end
                if end < size:
                    token = self.longest(piece, text, end)
            elif (prefix := self.shorter(token)) is not None:
                token = prefix
            else:
                closed.add(at)
                token = out.pop()
                at -= len(tokens[token])
        return out

    def encode_chunk(self, chunk: str) -> tuple[int, ...]:
        if chunk.isascii() and chunk[1:].isalpha() and (chunk[0] == " " or chunk[0].isalpha()):
            return tuple(self.encode_piece(chunk.encode()))
        return tuple(chain.from_iterable(self.encode_piece(piece.encode()) for piece in self.find(chunk)))

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.chunks.__getitem__, CHUNKS.findall(text))))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def encoder(rank_file: bytes) -> ByteBpe:
    """One encoder per worker process and rank file."""
    return ByteBpe(rank_file)


def encode_texts(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the token ids (``ids``) of every whole text; a null text has no tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(rank_file)
        for batch in slices(batches):
            ids = [bpe.encode(t) if t else [] for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(ids, pa.list_(pa.int32()))], ["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return texts.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, rank_file: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id_col`` and the decoded bytes (``data``) of every list of token ids; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(rank_file)
        for batch in batches:
            data = [bpe.decode(ids or []) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(data, pa.binary())], ["id", "data"])

    kind = encoded.schema[id_col].dataType.simpleString()
    ids = encoded.select(encoded[id_col].alias("id"), encoded[ids_col].alias("ids"))
    return ids.mapInArrow(run, f"id {kind}, data binary").withColumnRenamed("id", id_col)


def encoding_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Encode every whole text, decode the ids again, and return digests of both per document.

    A null or empty text has no tokens and decodes to nothing. Repeated rows give repeated results.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(rank_file)
        written = {rank: str(rank) for rank in bpe.tokens}.__getitem__
        for batch in slices(batches):
            rows = []
            for text in batch["text"].to_pylist():
                ids = bpe.encode(text or "")
                rows.append((
                    len(ids),
                    hashlib.sha256(" ".join(map(written, ids)).encode()).hexdigest(),
                    hashlib.sha256(bpe.decode(ids)).hexdigest(),
                ))
            n, ids_sha, data_sha = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(ids_sha), pa.array(data_sha)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, schema)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the encoded and decoded form of every document."""
    return encoding_digests(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))

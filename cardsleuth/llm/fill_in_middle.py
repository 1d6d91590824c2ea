"""Fill-in-the-middle training texts: a text is cut at two line ends and its middle is moved to the end.

A cut is given as a number of lines. A Fenwick tree over blocks of the text's UTF-8 bytes holds the
line ends and code points of each block. One descent finds the block of a cut and all that lies before
it; the line end itself is then looked up in that block alone. Every document is cut by draws from a
hash of its id, so a rerun or a lost task gives the same texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsleuth.llm.common import slices, table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = tuple(m.encode() for m in (PREFIX, SUFFIX, MIDDLE))
SEED = 7
BLOCK = 4096  # bytes of text behind one leaf of the tree

RESULT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class LineIndex:
    """Fenwick tree of the lines and code points in each block of a UTF-8 text."""

    def __init__(self, text: bytes, block: int = BLOCK):
        self.text, self.block = text, block
        codes = np.frombuffer(text, np.uint8)
        starts = np.arange(0, len(text), block)
        counts = np.stack([np.add.reduceat(x, starts, dtype=np.int64) for x in (codes == 10, (codes & 0xC0) != 0x80)]) if text else np.zeros((2, 0), int)
        self.n_lines = int(counts[0].sum()) + (bool(text) and text[-1] != 10)  # the last line may lack its end
        self.n_chars = int(counts[1].sum())
        # A node of a Fenwick tree holds the sum of the lowbit(i) blocks up to i.
        ends = np.arange(1, len(starts) + 1)
        sums = np.pad(np.cumsum(counts, axis=1), ((0, 0), (1, 0)))
        self.lines, self.chars = np.pad(sums[:, ends] - sums[:, ends - (ends & -ends)], ((0, 0), (1, 0))).tolist()

    def cut(self, lines: int) -> tuple[int, int]:
        """Bytes and code points of the first ``lines`` lines."""
        if lines <= 0:
            return 0, 0
        if lines >= self.n_lines:
            return len(self.text), self.n_chars
        blocks = chars = 0
        step = 1 << (len(self.lines) - 1).bit_length()
        while step:
            to = blocks + step
            if to < len(self.lines) and self.lines[to] < lines:
                blocks, lines, chars = to, lines - self.lines[to], chars + self.chars[to]
            step >>= 1
        start = end = blocks * self.block
        for _ in range(lines):
            end = self.text.index(b"\n", end) + 1
        inside = np.frombuffer(self.text, np.uint8, end - start, start)
        return end, chars + int(np.count_nonzero((inside & 0xC0) != 0x80))


def draws(doc_id: int, seed: int = SEED) -> tuple[int, ...]:
    """Four even 32-bit numbers that depend on the seed and the document alone."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4))


def transform(text: bytes, doc_id: int | None, fim_percent: int = 100, spm_percent: int = 50, seed: int = SEED) -> tuple:
    """(lines, form, code points of prefix and middle, output) of one text; see ``fill_in_middle``."""
    index = LineIndex(text)
    if not text or doc_id is None or any(m in text for m in MARKS):
        return index.n_lines, "plain", None, None, text
    one, two, share, order = draws(doc_id, seed)
    if share % 100 >= fim_percent:
        return index.n_lines, "plain", None, None, text
    (a, a_chars), (b, b_chars) = (index.cut(k) for k in sorted(x % (index.n_lines + 1) for x in (one, two)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    p, s, m = MARKS
    if order % 100 < spm_percent:
        form, parts = "spm", (s, suffix, p, prefix, m, middle)
    else:
        form, parts = "psm", (p, prefix, s, suffix, m, middle)
    return index.n_lines, form, a_chars, b_chars - a_chars, b"".join(parts)


def fill_in_middle(docs: DataFrame, fim_percent: int = 100, spm_percent: int = 50, seed: int = SEED) -> DataFrame:
    """Training text of every document: ``output``, its ``form`` and how it was cut.

    Of all texts, ``fim_percent`` are cut, and of these ``spm_percent`` have their suffix first (spm) and
    the others their prefix (psm). The rest stay as they are (plain), as do empty and null texts, texts
    that contain one of the marks, and rows without an id. Repeated rows give repeated results. ``n`` counts
    lines; ``prefix_chars`` and ``middle_chars`` are code points, null for plain texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            made = [transform(t or b"", i, fim_percent, spm_percent, seed) for i, t in zip(batch["doc_id"].to_pylist(), texts)]
            n, form, prefix, middle, output = zip(*made)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                 pa.array(output, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, RESULT)


def restored(output: Column, form: Column) -> Column:
    """The original text of an output. Each mark occurs once, as marks cannot overlap themselves."""
    before_middle, middle = (F.split_part(output, F.lit(MIDDLE), F.lit(i)) for i in (1, 2))

    def between(mark: str, end: str) -> Column:
        return F.split_part(F.split_part(before_middle, F.lit(mark), F.lit(2)), F.lit(end), F.lit(1))

    return F.when(form == "plain", output).otherwise(F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, PREFIX)))


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuts of every document, with hashes of the training text and of the text rebuilt from it."""
    made = fill_in_middle(table(spark, data_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )

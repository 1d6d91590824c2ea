"""Helpers shared by the text operators: Arrow batches of whole texts, bounded caches, sizes."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Texts are handled in slices of about this many bytes, so memory follows the slice and not the
# Arrow batch; a longer text forms a slice of its own.
SLICE_BYTES = 8 << 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a tokenizer file, read once where the job starts and shipped with its tasks.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose texts total about ``limit`` bytes."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch[column]).fill_null(0).to_pylist()
        start = total = 0
        for i, n in enumerate(sizes):
            if total and total + n > limit:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += n
        if start < len(sizes):
            yield batch.slice(start)


class BoundedCache(dict):
    """``cache[key]`` computes and keeps ``compute(key)``; emptied when it holds ``limit`` keys.

    Keys longer than ``longest`` are computed each time, so one odd text cannot fill the memory.
    """

    def __init__(self, compute: Callable, limit: int = 300_000, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


def parts_for(df: DataFrame, column: str, part_bytes: int) -> int:
    """Number of parts that hold about ``part_bytes`` of text each.

    Small tables are cut into smaller parts, down to a megabyte, while that keeps more tasks busy.
    """
    total = df.agg(F.sum(F.octet_length(column))).first()[0] or 0
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, -(-total // part_bytes), min(tasks, total >> 20))

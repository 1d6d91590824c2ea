"""Token totals by source, language and tokenizer version, kept current from batches of changes.

A batch lists inserted, deleted and recounted documents. Only its signed sums per group are stored, so
totals are a sum over small tables and no document is counted again. A batch counts once however
often it is sent: its sums are written aside first, and one rename, which fails if the name is taken,
then commits them under the batch's name. A job that dies in between leaves nothing that a reader
sees, and the next attempt starts afresh.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsleuth.llm.byte_bpe import SPLIT_PATTERN
from cardsleuth.llm.common import slices, table, tokenizer_file
from cardsleuth.session import work_dir

GROUP = ["source", "language", "tokenizer_version"]
SCHEMA = "source string, language string, tokenizer_version string, documents long, tokens long"


@lru_cache(maxsize=2)
def rank_encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def count_tokens(docs: DataFrame, rank_file: bytes, version: str) -> DataFrame:
    """Changes that insert every document with its token count; a null text has no tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = rank_encoding(rank_file).encode_ordinary
        for batch in slices(batches):
            counts = pa.array([len(encode(t)) if t else 0 for t in batch["text"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["source"], batch["language"], counts], ["source", "language", "new_tokens"])

    texts = docs.select("source", docs["lang"].alias("language"), "text")
    counted = texts.mapInArrow(run, "source string, language string, new_tokens long")
    return counted.withColumns({"tokenizer_version": F.lit(version), "old_tokens": F.lit(None).cast("long")})


class TokenTotals:
    """Totals stored under ``folder``, which all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.hadoop = spark, folder.rstrip("/"), spark.sparkContext._jvm.org.apache.hadoop.fs
        self.settings = spark.sparkContext._jsc.hadoopConfiguration()

    def committed(self) -> list[str]:
        """Names of the committed batches."""
        top = self.hadoop.Path(f"{self.folder}/batches")
        files = top.getFileSystem(self.settings)
        return [f.getPath().getName() for f in files.listStatus(top)] if files.exists(top) else []

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes; False if a batch of that name was committed before.

        ``changes`` has the group columns, ``old_tokens`` (null: the document is new) and
        ``new_tokens`` (null: it is deleted). Null sources or languages form groups of their own.
        """
        if batch in self.committed():
            return False
        had, has = F.col("old_tokens").isNotNull().cast("long"), F.col("new_tokens").isNotNull().cast("long")
        more = F.coalesce("new_tokens", F.lit(0)) - F.coalesce("old_tokens", F.lit(0))
        sums = changes.groupBy(*GROUP).agg(F.sum(has - had).alias("documents"), F.sum(more).alias("tokens"))
        attempt = f"{self.folder}/attempts/{uuid.uuid4().hex}"
        sums.write.parquet(attempt)
        return self._publish(attempt, batch)

    def _publish(self, attempt: str, batch: str) -> bool:
        """Give the written sums the batch's name, in one step that fails if the name is taken."""
        source, target = self.hadoop.Path(attempt), self.hadoop.Path(f"{self.folder}/batches/{batch}")
        target.getFileSystem(self.settings).mkdirs(target.getParent())
        no_overwrite = self.spark.sparkContext._gateway.new_array(self.hadoop.Options.Rename, 0)
        try:
            self.hadoop.FileContext.getFileContext(target.toUri(), self.settings).rename(source, target, no_overwrite)
        except Py4JJavaError:
            if batch in self.committed():
                return False
            raise
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens of every group that has any."""
        stored = [f"{self.folder}/batches/{batch}" for batch in self.committed()]
        sums = self.spark.read.schema(SCHEMA).parquet(*stored) if stored else self.spark.createDataFrame([], SCHEMA)
        total = sums.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return total.filter("documents <> 0 or tokens <> 0")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents as one batch into new totals and return them."""
    totals = TokenTotals(spark, work_dir(spark, f"token-totals-{uuid.uuid4().hex}"))
    name = "byte_bpe_50k"
    totals.commit("load", count_tokens(table(spark, data_dir, "documents"), tokenizer_file(f"{name}.tiktoken"), name))
    return totals.totals()

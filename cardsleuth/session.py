"""Spark session settings and the shared folder that jobs write to."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time, adaptive execution with skew handling.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (latest version per transaction ID) lives off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "cardsleuth", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings (plus any overrides)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this must be configured; in local mode an unset value is replaced by a fresh
    folder of this process, so that tests and single-machine runs work without setup.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="cardsleuth-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint root for outputs of the named job and input."""
    safe = [hashlib.sha1(p.encode()).hexdigest()[:12] if "/" in p else p for p in parts]
    return "/".join([checkpoint_root(spark), "cardsleuth", *safe])


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and its Path object."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run alone under the shared checkpoint root, deleted when the application ends."""
    path = f"{checkpoint_root(spark)}/cardsleuth/{name}-{uuid.uuid4().hex}"
    files, folder = file_system(spark, path)
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path


def stored_table(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared checkpoint root and read it back.

    Cuts the lineage before a job that scans its input several times, so the upstream plan runs
    once, later scans read only the columns they need, and a lost executor re-reads stored files.
    The folder is deleted when the application ends.
    """
    spark = df.sparkSession
    path = new_folder(spark, "table")
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A ``stored_table`` whose tables are deleted when the block ends, for jobs that never end."""
    root = new_folder(spark, "passing")

    def keep(df: DataFrame) -> DataFrame:
        path = f"{root}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        files, folder = file_system(spark, root)
        files.delete(folder, True)

"""Landed transaction tables, stored as Parquet with every field as raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsleuth.functions.text import with_missing_as_null


def table_path(data_dir: str, name: str) -> str:
    """Location of one named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_version(spark: SparkSession, path: str) -> str:
    """Size and modification time of a stored table, which name what was derived from it."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return f"{files.getContentSummary(location).getLength()}-{files.getFileStatus(location).getModificationTime()}"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer input splits than the cluster has cores.

    A large landed table arrives as many files and row groups, so its scan is already parallel
    and this returns it unchanged. A small table stored as one row group is read by one task;
    the per-row parsing that follows (regular expressions on every text column) would then use
    one core, so such input is redistributed round-robin once.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_landed(spark: SparkSession, path: str, tokens_as_null: bool = True) -> DataFrame:
    """Read landed records; by default missing-value tokens in text columns become null."""
    df = spread(spark.read.parquet(path))
    return with_missing_as_null(df) if tokens_as_null else df

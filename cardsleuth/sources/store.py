"""Stored stage outputs: replace-on-write tables and the reload of the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsleuth.functions.text import null_if_missing, string_columns

# CSV writing that keeps text exactly: no trimming, quotes doubled, an empty string written as ""
# (Spark's default) so that it stays apart from a missing value, which is written as nothing.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "multiLine": "true",  # a quoted value may hold line breaks
}


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a table, replacing what was at ``path``.

    Spark commits the job as a whole and marks it with ``_SUCCESS``; a rerun after a stop
    part-way overwrites the partial folder, so reruns leave exactly one complete copy.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS)
    writer.save(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder of part files, not a single file."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(files.getFileStatus(location).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    return _fs_exists(spark, path)


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read a stored table; CSV is read with the writing options and, if given, a schema."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_WRITE_OPTIONS)
    if schema is not None and fmt != "parquet":
        reader = reader.schema(schema)
    return reader.load(path)


def read_clean_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Reload a stored clean table for the later stages (blank text becomes missing)."""
    return reload_clean(read_table(spark, path, fmt, schema))


def reload_clean(clean: DataFrame) -> DataFrame:
    """The clean table as later stages see it: empty or token text becomes null.

    A blank location normalised to '' therefore is a value for the per-user table but missing
    for exploration, the graph and the model.
    """
    cols = string_columns(clean)
    return clean.withColumns({c: null_if_missing(F.col(c)) for c in cols}) if cols else clean

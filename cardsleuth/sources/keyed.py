"""Tables stored in buckets of a key: joins and aggregations on that key need no shuffle.

Spark knows the buckets of catalog tables only, and its catalog may end with the application. So the files
are registered again by every application that reads them, under a name that follows from their folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BUCKET_ROWS = 250_000  # a task may hold several records made from each row, such as the edges of a transaction


def bucket_count(spark: SparkSession, rows: int) -> int:
    """Buckets for a key with about one row each: one task joins one bucket, and every core gets some."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // BUCKET_ROWS))


def registered(spark: SparkSession, path: str, schema: StructType, key: str, buckets: int) -> str:
    """Name of the catalog table whose files lie at ``path``."""
    name = f"keyed_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'")
    return name


def read_keyed(spark: SparkSession, path: str, schema: StructType, key: str, buckets: int) -> DataFrame:
    return spark.table(registered(spark, path, schema, key, buckets))


def write_keyed(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` at the new folder ``path`` and read it back.

    Rows that already lie in as many partitions of ``key`` are written as they are, one file for each bucket.
    """
    name = registered(df.sparkSession, path, df.schema, key, buckets)
    df.write.insertInto(name)
    return df.sparkSession.table(name)

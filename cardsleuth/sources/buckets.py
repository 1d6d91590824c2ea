"""Tables in hash buckets, of which an update rewrites only the buckets that it touches.

Each update writes its buckets to a new folder and publishes a version that names the folder of every
bucket. A repeated update with the same number is left out, so every update counts once.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsleuth.sources import versions

BUCKET = "bucket"


class BucketedTables:
    """The current version of the tables at ``location``; ``buckets`` is fixed by the first update."""

    def __init__(self, spark: SparkSession, location: str, buckets: int = 64):
        self.spark, self.location = spark, location
        self.number, content = versions.current(spark, location) or (-1, {"buckets": buckets, "tables": {}, "schemas": {}})
        self.buckets, self.tables, self.schemas = content["buckets"], content["tables"], content["schemas"]

    def bucket_of(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def touched(self, df: DataFrame) -> list[int]:
        """The buckets that occur in ``df``, at most as many as there are."""
        return [r[0] for r in df.select(BUCKET).distinct().collect()]

    def read(self, table: str, schema: StructType | None = None, only: list[int] | None = None) -> DataFrame:
        """The table's rows, or those in the buckets ``only``; ``schema`` serves before the first update."""
        schema = StructType.fromJson(json.loads(self.schemas[table])) if table in self.schemas else schema
        folders = self.tables.get(table, {})
        paths = [path for bucket, path in folders.items() if only is None or int(bucket) in only]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def update(self, number: int, tables: dict[str, tuple[DataFrame, list[int]]]) -> tuple[set[str], set[str]]:
        """Replace the given buckets of each table by the rows of a DataFrame with the column ``bucket``.

        A task writes one file for each bucket that it has rows of, so those of a bucket should lie together.
        Returns the folders that this made, and those of which no table needs the files any more.
        """
        folder = versions.new_run(self.location)
        made, replaced = set(), set()
        for name, (df, touched) in tables.items():
            df.write.partitionBy(BUCKET).parquet(f"{folder}/{name}")
            written = {n.split("=")[1]: f"{folder}/{name}/{n}" for n in versions.names_in(self.spark, f"{folder}/{name}") if n.startswith(f"{BUCKET}=")}
            kept = {b: path for b, path in self.tables.get(name, {}).items() if int(b) not in touched}
            made |= set(written.values())
            replaced |= set(self.tables.get(name, {}).values()) - set(kept.values())
            self.tables[name] = kept | written
            self.schemas[name] = df.drop(BUCKET).schema.json()
        versions.publish(self.spark, self.location, number, {"buckets": self.buckets, "tables": self.tables, "schemas": self.schemas})
        self.number = number
        return made, replaced

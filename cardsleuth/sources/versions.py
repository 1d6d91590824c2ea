"""Published versions of stored results.

A job writes its files to new folders first. Then one small file that lists them makes them current, in
one step: a reader sees the tables of one version, never a mixture, and a job that stops part-way changes
nothing for anybody. Files of earlier versions stay until their owner deletes them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from cardsleuth.session import file_system
from cardsleuth.sources import store


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders at ``path``; none if it does not exist."""
    files, folder = file_system(spark, path)
    return sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []


def current(spark: SparkSession, location: str) -> tuple[int, dict] | None:
    """Number and content of the latest version published at ``location``."""
    numbers = [int(n.removesuffix(".json")) for n in names_in(spark, f"{location}/versions") if n.endswith(".json") and n[0].isdigit()]
    if not numbers:
        return None
    text = spark.read.text(f"{location}/versions/{max(numbers):012d}.json", wholetext=True).first()[0]
    return max(numbers), json.loads(text)


def publish(spark: SparkSession, location: str, number: int, content: dict) -> None:
    """Make ``content`` the version ``number`` of ``location``."""
    files, draft = file_system(spark, f"{location}/versions/_{uuid.uuid4().hex}")
    out = files.create(draft)
    out.write(bytearray(json.dumps(content).encode()))
    out.close()
    _, final = file_system(spark, f"{location}/versions/{number:012d}.json")
    if files.exists(final) or not files.rename(draft, final):
        raise RuntimeError(f"version {number} of {location} was published by another job")


def new_run(location: str) -> str:
    """A new folder for the tables of one run."""
    return f"{location.rstrip('/')}/run-{uuid.uuid4().hex}"


def publish_tables(spark: SparkSession, location: str, tables: dict[str, str], fmt: str = "parquet") -> None:
    """Make the tables at the given paths the current ones of ``location``, all at once."""
    last = current(spark, location)
    publish(spark, location, last[0] + 1 if last else 0, {"format": fmt, "tables": tables})


def read_current(spark: SparkSession, location: str, table: str, schema=None) -> DataFrame:
    """One table of the last run published at ``location``."""
    last = current(spark, location)
    if last is None:
        raise FileNotFoundError(f"nothing was published at {location}")
    return store.read_table(spark, last[1]["tables"][table], last[1]["format"], schema)

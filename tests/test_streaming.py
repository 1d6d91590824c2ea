import datetime as dt
import os
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from cardsleuth.operators import aggregates
from cardsleuth.session import stored_table
from cardsleuth.sources import keyed
from cardsleuth.streaming import hourly


def _land(table: pa.Table, folder: str, parts: int, interleave: bool = False) -> list[str]:
    """Split a landed table into ``parts`` files, oldest first.

    Contiguous arrival-time chunks by default; ``interleave`` deals rows round-robin instead, so
    every file spans the whole period (arrival order is then not kept across files).
    """
    df = table.to_pandas().sort_values("received_at", kind="stable").reset_index(drop=True)
    os.makedirs(folder, exist_ok=True)
    names = []
    size = -(-len(df) // parts)
    chunks = [df.iloc[j::parts] for j in range(parts)] if interleave else [df.iloc[j * size:(j + 1) * size] for j in range(parts)]
    for i, chunk in enumerate(chunks):
        name = f"{folder}/drop-{i:03d}.parquet"
        pq.write_table(pa.Table.from_pandas(chunk.reset_index(drop=True), schema=table.schema, preserve_index=False), name)
        os.utime(name, (time.time() + i, time.time() + i))
        names.append(name)
    return names


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_hourly_lines_are_compared_in_small_parts(spark, monkeypatch, capsys):
    monkeypatch.setattr(keyed, "BUCKET_ROWS", 2)
    hour = dt.datetime(2024, 1, 1, 10)
    lines = [("a.csv", i % 100, hour, True, i % 2 == 0) for i in range(200)]
    counts = hourly.count_files(spark.createDataFrame(lines, "source_file string, source_line long, window_start timestamp, on_time boolean, fraud boolean"))
    assert [tuple(r)[2:] for r in counts.collect()] == [(100, 0, 50)]
    counts.explain()
    dealt = [line for line in capsys.readouterr().out.splitlines() if "source_line" in line and "hashpartitioning" in line]
    assert dealt and all(", 100)" in line for line in dealt)

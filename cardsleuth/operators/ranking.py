"""Exact rank selection without sorting a whole group on one task.

Quantiles, the stratified split and the exact ROC area all need positions in a sorted order
within very large groups (there are only two fraud classes). A window partitioned by class would
run on two tasks. Instead values are first reduced to distinct (group, value, count) rows, cut
into value-ordered buckets whose bounds come from ``percentile_approx`` over the distinct values,
and ranked inside the few buckets that hold the wanted positions. Only bucket totals (groups x
buckets rows) and the selected values reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsleuth.session import stored_table

# Target number of distinct values per bucket; a bucket is ranked by one task.
ROWS_PER_BUCKET = 2_000_000


def distinct_counts(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """(g, v, c): count of each distinct non-null value per group (map-side combined)."""
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(F.col(group_col).alias("g"), F.col(value_col).cast("double").alias("v"))
        .agg(F.count(F.lit(1)).alias("c"))
    )


def with_buckets(counts: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``b``, a bucket number increasing with ``v`` within each group ``g``."""
    sizes = {r["g"]: r["d"] for r in counts.groupBy("g").agg(F.count(F.lit(1)).alias("d")).collect()}
    n_buckets = max([math.ceil(d / rows_per_bucket) for d in sizes.values()] + [1])
    if n_buckets == 1:
        return counts.withColumn("b", F.lit(0.0))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    accuracy = max(10_000, 20 * n_buckets)
    bounds = {
        r["g"]: r["q"]
        for r in counts.groupBy("g").agg(F.percentile_approx("v", probs, accuracy).alias("q")).collect()
    }
    parts = []
    for g, qs in bounds.items():
        splits = [-math.inf] + sorted(set(x for x in qs if x is not None and math.isfinite(x))) + [math.inf]
        part = counts.where(F.col("g").eqNullSafe(F.lit(g)))
        if len(splits) == 2:
            parts.append(part.withColumn("b", F.lit(0.0)))
        else:
            parts.append(Bucketizer(splits=splits, inputCol="v", outputCol="b", handleInvalid="keep").transform(part))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bucket_offsets(bucketed: DataFrame) -> dict:
    """{(g, b): (rows before the bucket in its group, rows in the bucket)} from bucket totals."""
    totals = bucketed.groupBy("g", "b").agg(F.sum("c").alias("t")).collect()
    out: dict = {}
    for g in {r["g"] for r in totals}:
        running = 0
        for r in sorted((r for r in totals if r["g"] == g), key=lambda r: r["b"]):
            out[(g, r["b"])] = (running, r["t"])
            running += r["t"]
    return out


def values_at_ranks(counts: DataFrame, ranks: Mapping[object, Sequence[int]]) -> dict:
    """{group: {rank: value}}: values at zero-based ranks of each group's ascending order.

    ``counts`` is a (g, v, c) table from ``distinct_counts``.
    """
    bucketed = with_buckets(counts)
    offsets = bucket_offsets(bucketed)
    wanted = {}
    for (g, b), (start, size) in offsets.items():
        hits = [r for r in ranks.get(g, []) if start <= r < start + size]
        if hits:
            wanted[(g, b)] = (start, hits)
    result: dict = {g: {} for g in ranks}
    if not wanted:
        return result
    cond = None
    for g, b in wanted:
        c = F.col("g").eqNullSafe(F.lit(g)) & (F.col("b") == b)
        cond = c if cond is None else cond | c
    w = Window.partitionBy("g", "b").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = bucketed.where(cond).withColumn("cum", F.sum("c").over(w))
    # Keep only rows whose run [cum - c, cum) of positions contains a wanted rank.
    keep = None
    for (g, b), (start, hits) in wanted.items():
        for r in hits:
            local = r - start
            c = (
                F.col("g").eqNullSafe(F.lit(g))
                & (F.col("b") == b)
                & (F.col("cum") - F.col("c") <= local)
                & (F.col("cum") > local)
            )
            keep = c if keep is None else keep | c
    for row in ranked.where(keep).select("g", "b", "v", "c", "cum").collect():
        start, hits = wanted[(row["g"], row["b"])]
        for r in hits:
            if row["cum"] - row["c"] <= r - start < row["cum"]:
                result[row["g"]][r] = row["v"]
    return result


def with_places(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` plus each row's place in the given order, from 0, without bringing the rows together.

    Rows are dealt to ranges and sorted there; only the size of each range is collected.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = stored_table(ranged.withColumn("_at", F.monotonically_increasing_id()))
    part, at = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    sizes = stored.groupBy(part.alias("part")).count().orderBy("part").collect()
    starts, total = {}, 0
    for r in sizes:
        starts[r["part"]], total = total, total + r["count"]
    start = F.create_map(*(F.lit(x) for pair in starts.items() for x in pair))[part] if starts else F.lit(0)
    return stored.withColumn(name, (start + at).cast("long")).drop("_at")

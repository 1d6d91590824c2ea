"""Data-quality profiles returned as long tables (column_name, n).

Each profile is one pass with one aggregate per column (a single-row partial aggregation per
task), then a reshape of that one row; nothing grows with the data except the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from cardsleuth.functions.text import is_blank, is_missing, string_columns
from cardsleuth.functions.timestamps import parse_iso_utc
from cardsleuth.operators import cleaning
from cardsleuth.schema import LANDING_ORDER, PROFILED_FLAGS


def _counts_long(df: DataFrame, counts: dict[str, F.Column], keep_zero: bool = True) -> DataFrame:
    names = list(counts)
    wide = df.agg(*[F.count_if(cond).cast("long").alias(f"_{i}") for i, cond in enumerate(counts.values())])
    long = wide.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"_{i}").alias("n")) for i, n in enumerate(names)])).alias("s")
    ).select("s.column_name", "s.n")
    return long if keep_zero else long.where(F.col("n") > 0)


def missing_counts(raw: DataFrame) -> DataFrame:
    """Missing values per raw column (null or a missing token in text), zero counts included."""
    counts = {}
    for f in raw.schema.fields:
        c = F.col(f.name)
        counts[f.name] = is_missing(c) if isinstance(f.dataType, StringType) else c.isNull()
    return _counts_long(raw, counts)


def flag_value_counts(raw: DataFrame, columns: Sequence[str] = PROFILED_FLAGS) -> DataFrame:
    """Frequency of each value (null included) in the raw 0/1 columns; values kept as written."""
    pairs = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("s")
    ).select("s.column_name", "s.value")
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def numeric_null_counts(typed: DataFrame) -> DataFrame:
    """Nulls per numeric column after coercion; only columns that have some."""
    counts = {f.name: F.col(f.name).isNull() for f in typed.schema.fields if isinstance(f.dataType, NumericType)}
    return _counts_long(typed, counts, keep_zero=False)


def blank_string_counts(accepted: DataFrame) -> DataFrame:
    """Non-null blank strings (empty or only white space) per text column; only counts > 0."""
    return _counts_long(accepted, {c: is_blank(F.col(c)) for c in string_columns(accepted)}, keep_zero=False)


def stage_row_counts(raw: DataFrame, order_cols: Sequence[str] = LANDING_ORDER) -> DataFrame:
    """Rows at each cleaning stage: raw, bad_timestamp, after_dedup, rejects, clean."""
    parsed_ts = parse_iso_utc(F.col("Timestamp"))
    first = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(parsed_ts.isNull()).alias("bad_timestamp"),
    )
    typed = cleaning.prepare(raw, order_cols)
    second = typed.agg(
        F.count(F.lit(1)).alias("after_dedup"),
        F.count_if(cleaning.reject_condition(typed)).alias("rejects"),
        F.count_if(~cleaning.reject_condition(typed)).alias("clean"),
    )
    stages = ["raw", "bad_timestamp", "after_dedup", "rejects", "clean"]
    both = first.unionByName(second, allowMissingColumns=True)
    summed = both.agg(*[F.sum(s).cast("long").alias(s) for s in stages])
    return summed.select(
        F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("n")) for s in stages])).alias("s")
    ).select("s.stage", "s.n")

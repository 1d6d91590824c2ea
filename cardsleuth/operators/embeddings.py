"""Standardised feature embeddings of clean transactions.

The mean and population deviation of each embedding input are one aggregate over all rows
(16 numbers); they are applied as literals, so scoring stays a narrow projection with no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsleuth.schema import EMBEDDING_FEATURES


def feature_stats(clean: DataFrame, features: Sequence[str] = EMBEDDING_FEATURES) -> list[tuple]:
    """[(mean, population sd)] per feature over its non-null values (null when none)."""
    aggs = []
    for i, f in enumerate(features):
        col = F.col(f).cast("double") if f in clean.columns else F.lit(None).cast("double")
        aggs += [F.avg(col).alias(f"m{i}"), F.stddev_pop(col).alias(f"s{i}")]
    row = clean.agg(*aggs).first()
    return [(row[f"m{i}"], row[f"s{i}"]) for i in range(len(features))]


def z_columns(clean: DataFrame, stats: list[tuple], features: Sequence[str] = EMBEDDING_FEATURES, prefix: str = "z_"):
    """Z-score columns: (v - mean) / sd, 0 when sd is 0, null for a null value."""
    cols = []
    for i, (f, (mean, sd)) in enumerate(zip(features, stats)):
        v = F.col(f).cast("double") if f in clean.columns else F.lit(None).cast("double")
        if mean is None or sd is None:
            z = F.lit(None).cast("double")
        elif sd == 0:
            z = F.when(v.isNotNull(), F.lit(0.0))
        else:
            z = (v - F.lit(mean)) / F.lit(sd)
        cols.append(z.alias(f"{prefix}{i}"))
    return cols


def standardize_features(clean: DataFrame, keep: Sequence[str] = ("Transaction_ID", "User_ID")) -> DataFrame:
    """One row per clean row: ``keep`` columns and z_0 .. z_7 in slot order."""
    stats = feature_stats(clean)
    return clean.select(*keep, *z_columns(clean, stats))


def transaction_embeddings(clean: DataFrame) -> DataFrame:
    """One row per clean row: Transaction_ID and the 8-element embedding array."""
    z = standardize_features(clean, keep=("Transaction_ID",))
    return z.select("Transaction_ID", F.array(*[F.col(f"z_{i}") for i in range(len(EMBEDDING_FEATURES))]).alias("embedding"))


def with_embedding_columns(clean: DataFrame) -> DataFrame:
    """The clean table plus emb_0 .. emb_7, as the graph load reads it."""
    stats = feature_stats(clean)
    return clean.select("*", *z_columns(clean, stats, prefix="emb_"))

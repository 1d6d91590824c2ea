"""The fraud model: features, one-hot encoding, class-weighted random forest, importances.

Encoding is learned from training rows only: per categorical feature the sorted distinct values
(null is a category, sorted last), and per numeric feature the exact training median used to
fill nulls. The values are numbered in Spark and stay a table. Rows are encoded as sparse vectors with
Spark ML's encoder and assembler, so a feature with very many values costs a row no more than one with
few. Spark grows the trees of the forest side by side (``trees``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsleuth.operators.forest import Forest, score
from cardsleuth.operators.ranking import distinct_counts, values_at_ranks, with_places
from cardsleuth.operators.trees import TrainingRows, grow_tree
from cardsleuth.schema import LABEL_COLUMN, MODEL_CATEGORICAL, MODEL_NUMERIC
from cardsleuth.session import stored_table

NULL_NAME = "nan"


@dataclass
class ForestParams:
    """Forest settings: 500 unpruned trees (Spark's maximum depth), 5 rows per leaf, sqrt features, Gini."""

    num_trees: int = 500
    max_depth: int = 30
    min_instances_per_node: int = 5
    max_bins: int = 32
    seed: int = 42
    # Labelled rows that the trees are grown on, at most (about), drawn alike from each class. Trees
    # grow with their rows, and the driver and every executor hold them while scoring.
    max_training_rows: int = 200_000
    trees_per_fit: int = 10  # by one task


def feature_columns(clean: DataFrame) -> list[Column]:
    """The 5 categorical (string) and 9 numeric (double) features; absent numbers are null."""
    return [
        *[F.col(c).cast("string").alias(c) for c in MODEL_CATEGORICAL],
        *[(F.col(c) if c in clean.columns else F.lit(None)).cast("double").alias(c) for c in MODEL_NUMERIC],
    ]


def model_features(clean: DataFrame, *more: str) -> DataFrame:
    """Rows with label 0 or 1: ID, features, integer label, and the columns named in ``more``."""
    labelled = clean.where(F.col(LABEL_COLUMN).isin(0, 1))
    return labelled.select("Transaction_ID", *feature_columns(clean), F.col(LABEL_COLUMN).cast("int").alias(LABEL_COLUMN), *more)


@dataclass
class FeatureEncoder:
    """One indicator slot per value of the text columns, then the numeric features with nulls filled.

    ``slots`` (source_column, value, slot) numbers the values of each column in order, null last. It is a stored
    table that rows are joined with, so a column may have any number of values; Spark broadcasts it while it
    is small. ``sizes`` counts the values of each column.
    """

    slots: DataFrame
    sizes: dict[str, int]
    medians: dict[str, float | None]

    @classmethod
    def fit(cls, train: DataFrame) -> "FeatureEncoder":
        values = train.select(
            F.explode(F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).alias("value")) for i, c in enumerate(MODEL_CATEGORICAL)])).alias("p")
        ).select("p.*").distinct()
        placed = with_places(values, [F.asc("column"), F.asc_nulls_last("value")], "slot")
        names = F.array(*(F.lit(c) for c in MODEL_CATEGORICAL))
        slots = placed.select(F.get(names, F.col("column")).alias("source_column"), "value", "slot")
        found = {r["source_column"]: r["count"] for r in slots.groupBy("source_column").count().collect()}
        return cls(slots, {c: found.get(c, 0) for c in MODEL_CATEGORICAL}, training_medians(train))

    def starts(self) -> dict[str, int]:
        """The first slot of every feature column."""
        widths = [*self.sizes.values(), *[1] * len(MODEL_NUMERIC)]
        return dict(zip([*self.sizes, *MODEL_NUMERIC], [0, *np.cumsum(widths).tolist()]))

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` plus the sparse vector ``features``.

        A value unseen in training has no indicator. A null number without a training median is 0.
        """
        known, starts = [c for c in MODEL_CATEGORICAL if self.sizes[c]], self.starts()
        index, slots = [f"_index_{c}" for c in known], [f"_slots_{c}" for c in known]
        # A mark before each value keeps it apart from the word that stands for null.
        marked = lambda value: F.coalesce(F.concat(F.lit("="), value), F.lit("null"))
        numbers = {f"_number_{c}": F.coalesce(F.col(c), F.lit(self.medians[c]), F.lit(0.0)) for c in MODEL_NUMERIC}
        out = rows.withColumns({f"_value_{c}": marked(F.col(c)) for c in known} | numbers)
        for c, i in zip(known, index):
            own = self.slots.where(F.col("source_column") == c).select(marked(F.col("value")).alias(f"_value_{c}"), (F.col("slot") - starts[c]).alias("_at"))
            # Unseen values share one more index, the last, which the encoder drops.
            size = {"ml_attr": {"type": "nominal", "num_vals": self.sizes[c] + 1}}
            place = F.coalesce("_at", F.lit(self.sizes[c])).cast("double")
            out = out.join(own, f"_value_{c}", "left").withColumn(i, place.alias(i, metadata=size)).drop("_at")
        if known:
            out = OneHotEncoder(inputCols=index, outputCols=slots, dropLast=True).fit(out).transform(out)
        out = VectorAssembler(inputCols=[*slots, *numbers], outputCol="_features").transform(out)
        # Without the slots' attributes, which would be repeated in every stored file.
        return out.select(*rows.columns, F.col("_features").alias("features", metadata={}))


def training_medians(train: DataFrame) -> dict[str, float | None]:
    """Exact median of each numeric feature over its non-null training values."""
    long = train.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).alias("v")) for c in MODEL_NUMERIC])).alias("p")
    ).select("p.k", "p.v")
    counts = distinct_counts(long, "k", "v").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = {r["g"]: r["n"] for r in counts.groupBy("g").agg(F.sum("c").alias("n")).collect()}
        ranks = {g: sorted({(n - 1) // 2, n // 2}) for g, n in sizes.items()}
        at = values_at_ranks(counts, ranks)
    finally:
        counts.unpersist()
    return {
        c: (at[c][(sizes[c] - 1) // 2] + at[c][sizes[c] // 2]) / 2 if sizes.get(c) else None for c in MODEL_NUMERIC
    }


def one_hot_features(rows: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    """(Transaction_ID, is_test, features vector, label) for model rows with an ``is_test`` column."""
    return encoder.transform(rows).select("Transaction_ID", "is_test", "features", LABEL_COLUMN)


def training_draw(train: DataFrame, weights: dict[int, float], params: ForestParams) -> DataFrame:
    """The rows that trees are grown on: all, or about ``params.max_training_rows`` drawn alike from each class."""
    share = params.max_training_rows / max(1, train.count())
    return train.sampleBy(LABEL_COLUMN, dict.fromkeys(weights, share), params.seed) if share < 1 else train


def train_forest(encoded_train: DataFrame, weights: dict[int, float], params: ForestParams) -> Forest:
    """Fit the class-weighted forest on encoded training rows.

    Each tree draws its own rows and needs no other tree, so every task grows ``params.trees_per_fit`` of them on
    the bounded training draw, which Spark sends to each executor once. Tree ``i`` is seeded with ``seed + i``.
    """
    if params.num_trees % params.trees_per_fit:
        raise ValueError("num_trees must be a multiple of trees_per_fit")
    spark = encoded_train.sparkSession
    encoded = stored_table(encoded_train.select("features", LABEL_COLUMN))
    parts = params.num_trees // params.trees_per_fit
    class_weights = np.array([weights.get(c, 1.0) for c in (0, 1)])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = pa.Table.from_batches(batches)
        vectors = drawn["features"].combine_chunks()
        vectors = vectors.storage if isinstance(vectors, pa.ExtensionArray) else vectors
        rows = TrainingRows.read(vectors, drawn[LABEL_COLUMN].to_numpy(), len(MODEL_NUMERIC), params.max_bins)
        first = drawn["part"][0].as_py() * params.trees_per_fit
        for tree in range(first, first + params.trees_per_fit):
            nodes = grow_tree(rows, class_weights, params.max_depth, params.min_instances_per_node, params.seed + tree)
            ids = np.arange(len(nodes["slot"]))
            yield pa.RecordBatch.from_pydict({"tree": np.full(len(ids), tree), "id": ids, **nodes})

    every_part = spark.range(0, parts, 1, parts).withColumnRenamed("id", "part")
    sent = every_part.crossJoin(F.broadcast(training_draw(encoded, weights, params)))
    schema = "tree long, id long, slot long, threshold double, right_child long, share double, gain double"
    nodes = stored_table(sent.mapInArrow(grow, schema))
    # Every tree weighs the same, whatever its gains add up to.
    gains = nodes.where("slot >= 0").groupBy("tree", "slot").agg(F.sum("gain").alias("gain"))
    shares = gains.withColumn("share", F.col("gain") / F.sum("gain").over(Window.partitionBy("tree")))
    importances = np.zeros(encoded.first()["features"].size)
    for r in shares.groupBy("slot").agg(F.sum("share").alias("share")).collect():
        importances[r["slot"]] = r["share"]
    return Forest(nodes.drop("gain"), importances / (importances.sum() or 1))


def predict(forest: Forest, encoder: FeatureEncoder, rows: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns plus P(fraud) and the prediction (1 when P > 0.5)."""
    return score(forest, encoder, rows, keep).withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def slot_importances(forest: Forest, encoder: FeatureEncoder) -> DataFrame:
    """(feature, source_column, importance) for every encoded slot."""
    spark = encoder.slots.sparkSession
    starts = encoder.starts()
    numbers = spark.createDataFrame([(c, starts[c]) for c in MODEL_NUMERIC], "feature string, slot long")
    named = encoder.slots.select(F.concat_ws("_", "source_column", F.coalesce("value", F.lit(NULL_NAME))).alias("feature"), "source_column", "slot")
    named = named.unionByName(numbers.withColumn("source_column", F.col("feature")))
    used = np.flatnonzero(forest.importances)
    known = spark.createDataFrame([(int(i), float(forest.importances[i])) for i in used], "slot long, importance double")
    return named.join(known, "slot", "left").select("feature", "source_column", F.coalesce("importance", F.lit(0.0)).alias("importance"))

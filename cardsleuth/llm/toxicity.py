"""Toxicity categories predicted by a chain of linear classifiers.

Categories are predicted one after the other. Each model reads the hashed text features and the
log-odds of the categories before it, so that one kind of harm informs the next. While training,
those log-odds come from models that did not see the row (out-of-fold predictions): they are then as
uncertain as they will be on new texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsleuth.llm.common import slices, table
from cardsleuth.llm.linear_text import TRAINING_ROWS, Rows, TextFeatures, fit_weights, sigmoid, training_sample

FOLDS = 3
MAX_PROBABILITY = 0.5
MAX_ODDS = 8.0  # log-odds that one category can pass on to the next, at most


@dataclass
class Chain:
    categories: list[str]
    links: list[tuple[np.ndarray, np.ndarray]]  # of each category: feature weights, weights of the earlier ones

    def probabilities(self, features: list[np.ndarray]) -> np.ndarray:
        odds = np.zeros((len(features), len(self.links)))
        for j, (weights, earlier) in enumerate(self.links):
            own = np.array([weights[f].sum() for f in features])
            odds[:, j] = np.clip(own + odds[:, :j] @ earlier, -MAX_ODDS, MAX_ODDS)
        return sigmoid(odds)


def fit_chain(features: list[np.ndarray], labels: np.ndarray, categories: list[str]) -> Chain:
    """Fit one model per column of 0/1 ``labels``, in their order."""
    fold = np.random.default_rng(11).permutation(len(features)) % FOLDS
    unseen = np.zeros(labels.shape)
    links = []
    for j in range(len(categories)):
        target, earlier = labels[:, j], unseen[:, :j]
        slope = lambda rows, scores, y=target: y[rows] - sigmoid(scores)
        for k in range(FOLDS) if j + 1 < len(categories) else ():
            seen, held = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            own = Rows([features[i] for i in seen], target[seen])
            weights, dense = fit_weights(own, np.arange(len(seen)), lambda rows, scores, y=target[seen]: y[rows] - sigmoid(scores), earlier[seen])
            scores = np.array([weights[features[i]].sum() for i in held])
            unseen[held, j] = np.clip(scores + earlier[held] @ dense, -MAX_ODDS, MAX_ODDS)
        links.append(fit_weights(Rows(features, target), np.arange(len(features)), slope, earlier))
    return Chain(categories, links)


def train(docs: DataFrame, labels: DataFrame, categories: list[str], rows: int = TRAINING_ROWS) -> Chain:
    """Fit on at most ``rows`` labelled documents. Without any, every probability is one half."""
    return fit_chain(*training_sample(docs, labels, categories, rows), categories)


def score_categories(docs: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id`` and the probability of each category (``p_<category>``) for every document.

    Null and empty texts are scored by the features of an empty text; repeated rows alike.
    """
    names = [f"p_{c}" for c in chain.categories]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = TextFeatures()
        for batch in slices(batches):
            found = chain.probabilities([features(t or "") for t in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, found.T)], ["doc_id", *names])

    schema = "doc_id long, " + ", ".join(f"`{n}` double" for n in names)
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, schema)


def drop_category(docs: DataFrame, chain: Chain, category: str, max_probability: float = MAX_PROBABILITY) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that are not likely to be of ``category``."""
    at = chain.categories.index(category)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = TextFeatures()
        for batch in slices(batches):
            found = chain.probabilities([features(t or "") for t in batch["text"].to_pylist()])
            yield batch.filter(pa.array(found[:, at] <= max_probability))

    return docs.mapInArrow(run, docs.schema)


def categories_from(labels: DataFrame) -> DataFrame:
    """The labelled categories in the order of the chain: poor writing first, then toxicity."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category probabilities of every document, and whether it counts as toxic."""
    docs = table(spark, data_dir, "documents")
    chain = train(docs, categories_from(table(spark, data_dir, "labels")), ["poor", "toxic"])
    return score_categories(docs, chain).withColumn("flagged", F.col("p_toxic") > MAX_PROBABILITY)

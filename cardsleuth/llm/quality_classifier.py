"""Quality classifier: ordinal regression on graded ratings.

Ratings are ordered grades 0, 1, ... . All grades share one weight per hashed text feature; a text's
score is compared with ordered thresholds, one between each two grades (cumulative logit link). The
model gives the expected grade and the probability that a text reaches a wanted grade.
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

MIN_GRADE = 1
MIN_PROBABILITY = 0.5


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray  # ascending

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Probability of reaching grade 1, 2, ... for each score."""
        return sigmoid(scores[:, None] - self.thresholds[None, :])


def fit_grades(features: list[np.ndarray], grades: np.ndarray) -> GradeModel:
    """Fit shared weights and ordered thresholds to integer grades from 0."""
    grades = grades.astype(int)
    top = max(1, int(grades.max(initial=1)))
    share = np.array([(grades >= k).mean() if len(grades) else 0.5 for k in range(1, top + 1)]).clip(1e-3, 1 - 1e-3)
    thresholds = np.log(1 / share - 1)
    grown = np.full(top, 1e-2)

    def slope(rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        # P(grade) = below(grade + 1) - below(grade), with below(k) = P(a lower grade than k).
        below = np.column_stack([np.zeros(len(rows)), sigmoid(thresholds[None, :] - scores[:, None]), np.ones(len(rows))])
        own, at = grades[rows], np.arange(len(rows))
        low, high = below[at, own], below[at, own + 1]
        share = np.maximum(high - low, 1e-9)
        step = np.zeros(top + 2)
        np.add.at(step, own + 1, high * (1 - high) / share / len(rows))
        np.add.at(step, own, -low * (1 - low) / share / len(rows))
        grown[:] += step[1:-1] ** 2
        thresholds[:] = np.maximum.accumulate(thresholds + 0.1 * step[1:-1] / np.sqrt(grown))
        return high + low - 1

    weights, _ = fit_weights(Rows(features, grades), np.arange(len(grades)), slope)
    return GradeModel(weights, thresholds)


def train(docs: DataFrame, ratings: DataFrame, grade_col: str = "grade", rows: int = TRAINING_ROWS) -> GradeModel:
    """Fit on at most ``rows`` rated documents. Without any, every text gets the same even chance."""
    features, grades = training_sample(docs, ratings, [grade_col], rows)
    return fit_grades(features, grades[:, 0])


def grade_texts(docs: DataFrame, model: GradeModel, min_grade: int = MIN_GRADE, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Expected grade, probability of ``min_grade`` or better, and verdict for every document.

    Null and empty texts are graded by the features of an empty text; repeated rows alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = TextFeatures()
        for batch in slices(batches):
            tails = model.tails(np.array([model.weights[features(t or "")].sum() for t in batch["text"].to_pylist()]))
            chance = tails[:, min_grade - 1]
            columns = [batch["doc_id"], pa.array(tails.sum(axis=1)), pa.array(chance), pa.array(chance >= min_probability)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "expected_grade", "tail_probability", "kept"])

    schema = "doc_id long, expected_grade double, tail_probability double, kept boolean"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, schema)


def keep_graded(docs: DataFrame, model: GradeModel, min_grade: int = MIN_GRADE, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text reaches the wanted grade."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = TextFeatures()
        for batch in slices(batches):
            scores = np.array([model.weights[features(t or "")].sum() for t in batch["text"].to_pylist()])
            yield batch.filter(pa.array(model.tails(scores)[:, min_grade - 1] >= min_probability))

    return docs.mapInArrow(run, docs.schema)


def ratings_from(labels: DataFrame) -> DataFrame:
    """Grades from the two labels: 0 poor, 1 well written but toxic, 2 well written and clean."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).otherwise(2 - F.col("toxic")).alias("grade"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document with a model fitted on the rated ones."""
    docs = table(spark, data_dir, "documents")
    return grade_texts(docs, train(docs, ratings_from(table(spark, data_dir, "labels"))))

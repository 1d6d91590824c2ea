"""A random forest as flat arrays, evaluated on batches of rows in one pass.

A fitted Spark ML forest is a tree of objects, which every executor would have to hold for each part of
the forest. Here each node is a few numbers: the slot it tests, its threshold, its right child (the left
one follows it) and the share of fraud among the training rows that reached it. A row's probability is
the mean share of its leaves, as in Spark ML. What each split on the way changes in that share tells how
much the split's column raised or lowered the probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsleuth.schema import MODEL_CATEGORICAL, MODEL_NUMERIC
from cardsleuth.session import new_folder

STATES = 250_000  # (row, tree) pairs that are followed at once
COLUMNS = [*MODEL_CATEGORICAL, *MODEL_NUMERIC]


def node_table(model: RandomForestClassificationModel, spark, first_tree: int) -> DataFrame:
    """(tree, id, slot, threshold, right_child, share) of every node; ``slot`` is -1 for leaves."""
    path = f"{new_folder(spark, 'forest')}/model"
    model.write().save(path)
    node = F.col("nodeData")
    return spark.read.parquet(f"{path}/data").select(
        (F.col("treeID") + first_tree).alias("tree"), node["id"].alias("id"), node["split"]["featureIndex"].alias("slot"),
        F.get(node["split"]["leftCategoriesOrThreshold"], F.lit(0)).alias("threshold"), node["rightChild"].alias("right_child"),
        (node["impurityStats"][1] / (node["impurityStats"][0] + node["impurityStats"][1])).alias("share"),
    )


@dataclass
class Forest:
    """All trees behind each other. Their size follows the bounded number of rows that they were grown on."""

    nodes: DataFrame
    importances: np.ndarray

    def arrays(self) -> dict[str, np.ndarray]:
        """The nodes in order, with ``right`` and ``roots`` as places in the arrays."""
        if not hasattr(self, "_arrays"):
            table = self.nodes.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])
            columns = {c: table[c].to_numpy() for c in ("tree", "slot", "threshold", "right_child", "share")}
            roots = np.flatnonzero(np.diff(columns.pop("tree"), prepend=-1))
            start = np.repeat(roots, np.diff(roots, append=table.num_rows))
            self._arrays = {
                "slot": columns["slot"].astype(np.int32), "threshold": np.nan_to_num(columns["threshold"]),
                "right": (columns["right_child"] + start).astype(np.int32), "share": columns["share"], "roots": roots.astype(np.int32),
            }
        return self._arrays

    def tree_sizes(self) -> list[tuple[int, int]]:
        """(nodes, depth) of every tree."""
        a = self.arrays()
        sizes, depths = np.diff(a["roots"], append=len(a["slot"])), np.zeros(len(a["roots"]), int)
        trees, at = np.arange(len(a["roots"])), a["roots"]
        while len(at := at[inner := a["slot"][at] >= 0]):
            trees = trees[inner]
            depths[trees] += 1
            trees, at = np.concatenate([trees, trees]), np.concatenate([at + 1, a["right"][at]])
            inner = np.unique(trees * len(a["slot"]) + at, return_index=True)[1]
            trees, at = trees[inner], at[inner]
        return list(zip(sizes.tolist(), depths.tolist()))


def compact(forest: Forest, encoder) -> tuple[dict, dict]:
    """Nodes that test a column instead of a slot, and the values of each text column that some node asks for."""
    a = dict(forest.arrays())
    slot, starts = a.pop("slot"), np.array(list(encoder.starts().values()))
    # The last column that starts at or before a slot holds it; columns without values hold none.
    column = np.where(slot >= 0, np.searchsorted(starts[: len(COLUMNS)], slot, side="right") - 1, -1).astype(np.int8)
    is_text = (column >= 0) & (column < len(MODEL_CATEGORICAL))
    used, codes = np.unique(slot[is_text], return_inverse=True)
    threshold = a["threshold"].copy()
    threshold[is_text] = codes
    spark = encoder.slots.sparkSession
    wanted = spark.createDataFrame([(int(s), i) for i, s in enumerate(used)], "slot long, code long")
    asked = {c: ([], []) for c in MODEL_CATEGORICAL}
    for r in encoder.slots.join(wanted, "slot").collect():
        asked[r["source_column"]][0].append(r["value"])
        asked[r["source_column"]][1].append(r["code"])
    asked = {c: (pa.array(values, pa.string()), np.array([*codes, -1])) for c, (values, codes) in asked.items()}
    return a | {"column": column, "threshold": threshold}, asked


def follow(trees: dict[str, np.ndarray], values: np.ndarray, reasons: bool) -> tuple[np.ndarray, np.ndarray]:
    """Mean leaf share of each row, and each column's mean change of the share on the way (zeros without ``reasons``)."""
    n, n_trees, width = len(values), len(trees["roots"]), values.shape[1]
    at = np.tile(trees["roots"], n)
    rows, changes = np.repeat(np.arange(n), n_trees), np.zeros(n * width)
    active = np.arange(len(at))
    while len(active := active[trees["column"][at[active]] >= 0]):
        node, row = at[active], rows[active]
        column, limit = trees["column"][node], trees["threshold"][node]
        value = values[row, column]
        goes_right = np.where(column < len(MODEL_CATEGORICAL), value == limit, value > limit)
        at[active] = following = np.where(goes_right, trees["right"][node], node + 1)
        if reasons:
            changes += np.bincount(row * width + column, trees["share"][following] - trees["share"][node], n * width)
    return trees["share"][at].reshape(n, n_trees).mean(axis=1), changes.reshape(n, width) / n_trees


def score(forest: Forest, encoder, rows: DataFrame, keep: tuple[str, ...], reasons: bool = False) -> DataFrame:
    """``keep`` columns plus ``probability`` of fraud, and with ``reasons`` each column's ``contributions`` to it.

    ``rows`` has the 14 feature columns. Text that no training row had counts as no value of its column,
    and a missing number as the training median.
    """
    trees, asked = compact(forest, encoder)
    shared = rows.sparkSession.sparkContext.broadcast((trees, asked))
    medians = {c: encoder.medians[c] or 0.0 for c in MODEL_NUMERIC}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, asked = shared.value
        step = max(1, STATES // len(trees["roots"]))
        for batch in batches:
            coded = [codes[pc.index_in(batch[f"_{c}"], values).fill_null(-1).to_numpy(zero_copy_only=False)] for c, (values, codes) in asked.items()]
            numbers = [batch[f"_{c}"].fill_null(medians[c]).to_numpy(zero_copy_only=False) for c in MODEL_NUMERIC]
            values = np.stack([*coded, *numbers], axis=1).astype(float)
            found = [follow(trees, values[i : i + step], reasons) for i in range(0, len(values), step)]
            if found:
                columns = [*(batch[c] for c in keep), pa.array(np.concatenate([p for p, _ in found]))]
                if reasons:
                    columns.append(pa.array([c for _, part in found for c in part], pa.list_(pa.float64())))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = [*keep, "probability", *(["contributions"] if reasons else [])]
    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep), "probability double", *(["contributions array<double>"] if reasons else [])])
    numbers = [F.col(c).cast("double").alias(f"_{c}") for c in MODEL_NUMERIC]
    return rows.select(*keep, *(F.col(c).alias(f"_{c}") for c in MODEL_CATEGORICAL), *numbers).mapInArrow(run, schema)

"""Per-class distribution summaries behind box and violin plots.

Quantiles follow the plotting convention: position ``p*n - 0.5`` (zero-based), clamped to the
data, with linear interpolation. Whiskers reach the furthest values within 1.5 IQR of the box.
Values are first reduced to a persisted (class, value, count) table; every statistic is then a
small aggregate over it, and only per-class numbers reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsleuth.operators.aggregates import label_name
from cardsleuth.operators.ranking import distinct_counts, values_at_ranks

QUARTILES = (0.25, 0.5, 0.75)
BOX_SCHEMA = (
    "label_name string, n bigint, q1 double, median double, q3 double, lower_whisker double, "
    "upper_whisker double, mean double, n_outliers bigint"
)
DENSITY_SCHEMA = "label_name string, point bigint, x double, density double"


def class_values(clean: DataFrame, value_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of class 0 or 1 with a non-null value, as (*keep, label_name, value)."""
    return clean.where(F.col("Fraud_Label").isin(0, 1) & F.col(value_col).isNotNull()).select(
        *keep, label_name().alias("label_name"), F.col(value_col).cast("double").alias("value")
    )


def hazen_positions(n: int, p: float) -> tuple[float, int, int]:
    pos = min(max(p * n - 0.5, 0.0), n - 1.0)
    lo = math.floor(pos)
    return pos, lo, min(lo + 1, n - 1)


def _per_group(col: Column, values: dict) -> Column:
    expr = None
    for g, v in values.items():
        expr = F.when(col == g, F.lit(v)) if expr is None else expr.when(col == g, F.lit(v))
    return expr if expr is not None else F.lit(None)


class ClassCounts:
    """A persisted (g, v, c) table of one value column per class, with exact statistics."""

    def __init__(self, values: DataFrame, group_col: str = "label_name", value_col: str = "value"):
        self.counts = distinct_counts(values, group_col, value_col).persist(StorageLevel.MEMORY_AND_DISK)
        rows = self.counts.groupBy("g").agg(
            F.sum("c").alias("n"),
            (F.sum(F.col("v") * F.col("c")) / F.sum("c")).alias("mean"),
            F.min("v").alias("lo"),
            F.max("v").alias("hi"),
        ).collect()
        self.stats = {r["g"]: r.asDict() for r in rows}

    def close(self) -> None:
        self.counts.unpersist()

    def quantiles(self, probs=QUARTILES) -> dict:
        """{g: [quantile per p]}, exact with Hazen positions."""
        ranks = {
            g: sorted({i for p in probs for i in hazen_positions(s["n"], p)[1:]}) for g, s in self.stats.items()
        }
        at = values_at_ranks(self.counts, ranks)
        out = {}
        for g, s in self.stats.items():
            qs = []
            for p in probs:
                pos, lo, hi = hazen_positions(s["n"], p)
                qs.append(at[g][lo] + (pos - lo) * (at[g][hi] - at[g][lo]))
            out[g] = qs
        return out

    def sample_sd(self) -> dict:
        mean = _per_group(F.col("g"), {g: s["mean"] for g, s in self.stats.items()})
        dev = F.col("v") - mean
        rows = self.counts.groupBy("g").agg(F.sum(F.col("c") * dev * dev).alias("ss")).collect()
        return {
            r["g"]: math.sqrt(r["ss"] / (self.stats[r["g"]]["n"] - 1)) if self.stats[r["g"]]["n"] > 1 else None
            for r in rows
        }

    def box(self, quant: dict | None = None) -> list[dict]:
        quant = quant or self.quantiles()
        lf = {g: q[0] - 1.5 * (q[2] - q[0]) for g, q in quant.items()}
        uf = {g: q[2] + 1.5 * (q[2] - q[0]) for g, q in quant.items()}
        v, c = F.col("v"), F.col("c")
        lfe, ufe = _per_group(F.col("g"), lf), _per_group(F.col("g"), uf)
        tails = self.counts.groupBy("g").agg(
            F.min(F.when(v >= lfe, v)).alias("lw"),
            F.max(F.when(v <= ufe, v)).alias("uw"),
            F.sum(F.when((v < lfe) | (v > ufe), c).otherwise(0)).alias("out"),
        ).collect()
        rows = []
        for r in tails:
            g = r["g"]
            q1, med, q3 = quant[g]
            rows.append(dict(label_name=g, n=self.stats[g]["n"], q1=q1, median=med, q3=q3, lower_whisker=r["lw"],
                             upper_whisker=r["uw"], mean=self.stats[g]["mean"], n_outliers=r["out"]))
        return rows


def box_stats(clean: DataFrame, value_col: str) -> DataFrame:
    """Per fraud class: n, quartiles, whiskers, mean and outlier count of ``value_col``."""
    counts = ClassCounts(class_values(clean, value_col))
    try:
        rows = counts.box()
    finally:
        counts.close()
    return clean.sparkSession.createDataFrame(rows, BOX_SCHEMA)


def box_outliers(clean: DataFrame, value_col: str, id_col: str = "Transaction_ID") -> DataFrame:
    """Rows whose value lies outside their class's whiskers: (id, label_name, value)."""
    values = class_values(clean, value_col, keep=(id_col,))
    counts = ClassCounts(values.select("label_name", "value"))
    try:
        rows = counts.box()
    finally:
        counts.close()
    lw = _per_group(F.col("label_name"), {r["label_name"]: r["lower_whisker"] for r in rows})
    uw = _per_group(F.col("label_name"), {r["label_name"]: r["upper_whisker"] for r in rows})
    return values.where((F.col("value") < lw) | (F.col("value") > uw)).select(
        id_col, "label_name", F.col("value").alias(value_col)
    )


def _density_rows(counts: ClassCounts, quant: dict, sd: dict, points: int, groups: dict) -> list[tuple]:
    """KDE rows (label, point, x, density) for the count groups in ``groups`` (group -> label)."""
    grid, flat = {}, []
    for g, label in groups.items():
        s = counts.stats[g]
        iqr = quant[g][-1] - quant[g][0]
        spread = [x for x in (sd.get(g), iqr / 1.349) if x is not None and not math.isnan(x)]
        h = max(1.059 * min(spread) * s["n"] ** (-0.2) if spread else 0.0, 0.01 * (s["hi"] - s["lo"]))
        if h > 0:
            x0 = s["lo"] - 2 * h
            grid[g] = (s["n"], h, x0, ((s["hi"] + 2 * h) - x0) / (points - 1))
        else:
            flat.append((label, 0, s["lo"], None))

    def partial_sums(batches):
        for pdf in batches:
            for g, part in pdf.groupby("g"):
                if g not in grid:
                    continue
                _, h, x0, step = grid[g]
                xs = x0 + step * np.arange(points)
                z = (xs[:, None] - part["v"].to_numpy()[None, :]) / h
                sums = (np.exp(-0.5 * z * z) * part["c"].to_numpy()[None, :]).sum(axis=1)
                yield pd.DataFrame({"g": g, "point": np.arange(points, dtype="int64"), "s": sums})

    sums = (
        counts.counts.where(F.col("g").isin(list(grid)))
        .mapInPandas(partial_sums, "g string, point bigint, s double")
        .groupBy("g", "point")
        .agg(F.sum("s").alias("s"))
        .collect()
    ) if grid else []
    norm = 1.0 / math.sqrt(2 * math.pi)
    rows = [
        (groups[r["g"]], r["point"], grid[r["g"]][2] + grid[r["g"]][3] * r["point"], r["s"] * norm / (grid[r["g"]][0] * grid[r["g"]][1]))
        for r in sums
    ]
    return rows + flat


def kernel_density(clean: DataFrame, value_col: str = "Risk_Score", points: int = 100) -> DataFrame:
    """Per class, the Gaussian KDE at ``points`` evenly spaced x from min - 2h to max + 2h.

    Bandwidth h = max(1.059 min(sd, IQR/1.349) n^-1/5, 1% of the range). Each task sums kernel
    contributions of its (value, count) rows for the small grid and emits one partial sum per
    (class, point); a final aggregation adds the partials. No (point, value) pairs are built.
    A class with h = 0 gives one row at its value with a null density.
    """
    counts = ClassCounts(class_values(clean, value_col))
    try:
        quant = counts.quantiles(probs=(0.25, 0.75))
        rows = _density_rows(counts, quant, counts.sample_sd(), points, {g: g for g in counts.stats})
    finally:
        counts.close()
    return clean.sparkSession.createDataFrame(rows, DENSITY_SCHEMA)


_SEP = "\u001f"


def figure_numbers(clean: DataFrame, box_columns: list[str], density_column: str, points: int = 100) -> dict[str, DataFrame]:
    """Box statistics of several columns and the density of one, from one shared count table.

    Values of all columns are stacked as (column, class) groups, so the distinct counts, bucket
    totals and rank selection run once for every figure instead of once per figure.
    """
    cols = list(dict.fromkeys(box_columns + [density_column]))
    base = clean.where(F.col("Fraud_Label").isin(0, 1)).select(label_name().alias("label_name"), *cols)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols]))
    stacked = base.select("label_name", pairs.alias("p")).select(
        F.concat_ws(_SEP, F.col("p.column"), F.col("label_name")).alias("g"), F.col("p.value").alias("value")
    )
    counts = ClassCounts(stacked, group_col="g", value_col="value")
    try:
        quant = counts.quantiles()
        boxes = counts.box(quant)
        groups = {g: g.split(_SEP, 1)[1] for g in counts.stats if g.split(_SEP, 1)[0] == density_column}
        sd = counts.sample_sd()
        density = _density_rows(counts, {g: [quant[g][0], quant[g][2]] for g in groups}, sd, points, groups)
    finally:
        counts.close()
    spark = clean.sparkSession
    out = {}
    for c in box_columns:
        rows = [{**r, "label_name": r["label_name"].split(_SEP, 1)[1]} for r in boxes if r["label_name"].split(_SEP, 1)[0] == c]
        out[c] = spark.createDataFrame(rows, BOX_SCHEMA)
    out[f"{density_column}_density"] = spark.createDataFrame(density, DENSITY_SCHEMA)
    return out


def approx_quantiles(clean: DataFrame, value_col: str, accuracy: int = 10_000) -> DataFrame:
    """Per class: exact n and approximate quartiles (rank error about n / accuracy), one pass."""
    values = class_values(clean, value_col)
    q = F.percentile_approx("value", list(QUARTILES), accuracy)
    return values.groupBy("label_name").agg(F.count("value").alias("n"), q.alias("q")).select(
        "label_name", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )

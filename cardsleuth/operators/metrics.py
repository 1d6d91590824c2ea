"""Evaluation of fraud scores and predictions: exact ROC area, confusion matrix, class report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsleuth.operators.ranking import bucket_offsets, with_buckets
from cardsleuth.session import stored_table


def roc_auc(df: DataFrame, score_col: str, label_col: str = "Fraud_Label") -> DataFrame:
    """Exact area under the ROC curve (ties count one half) as one row (auc, n_pos, n_neg).

    AUC = sum over distinct scores s of pos(s) * (negatives below s + neg(s) / 2) / (P * N).
    Scores are reduced to distinct values, cut into value-ordered buckets of bounded size, and
    the running count of negatives is a window inside each bucket plus the bucket's offset.
    """
    rows = df.where(F.col(label_col).isin(0, 1) & F.col(score_col).isNotNull())
    per_score = rows.groupBy(F.col(score_col).cast("double").alias("v")).agg(
        F.count_if(F.col(label_col) == 1).alias("pos"), F.count_if(F.col(label_col) == 0).alias("neg")
    )
    # Distinct scores are read by several small jobs (sizes, bounds, totals, the final sum).
    per_score = stored_table(per_score)
    bucketed = with_buckets(per_score.withColumn("g", F.lit(0)).withColumn("c", F.col("neg")))
    offsets = bucket_offsets(bucketed)
    offset_expr = None
    for (_, b), (start, _) in offsets.items():
        offset_expr = F.when(F.col("b") == b, F.lit(start)) if offset_expr is None else offset_expr.when(F.col("b") == b, F.lit(start))
    offset_expr = offset_expr if offset_expr is not None else F.lit(0)
    w = Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    contrib = bucketed.withColumn("below", F.coalesce(F.sum("neg").over(w), F.lit(0)) + offset_expr)
    totals = contrib.agg(
        F.sum(F.col("pos") * (F.col("below") + F.col("neg") / 2.0)).alias("area"),
        F.sum("pos").cast("long").alias("n_pos"),
        F.sum("neg").cast("long").alias("n_neg"),
    )
    return totals.select(
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("area") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
        F.coalesce("n_pos", F.lit(0)).alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).alias("n_neg"),
    )


def confusion_matrix(df: DataFrame, actual_col: str = "actual", predicted_col: str = "predicted") -> DataFrame:
    """Rows per (actual, predicted) in {0, 1} x {0, 1}; all four cells, zeros included."""
    a, p = F.col(actual_col), F.col(predicted_col)
    cells = [(x, y) for x in (0, 1) for y in (0, 1)]
    wide = df.agg(*[F.count_if((a == x) & (p == y)).cast("long").alias(f"c{x}{y}") for x, y in cells])
    return wide.select(
        F.explode(F.array(*[F.struct(F.lit(x).alias("actual"), F.lit(y).alias("predicted"), F.col(f"c{x}{y}").alias("n")) for x, y in cells])).alias("s")
    ).select("s.actual", "s.predicted", "s.n")


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support for classes 0 and 1, accuracy, macro and weighted avg."""
    cells = confusion.agg(*[F.sum(F.when((F.col("actual") == x) & (F.col("predicted") == y), F.col("n")).otherwise(0)).alias(f"c{x}{y}") for x in (0, 1) for y in (0, 1)])
    c00, c01, c10, c11 = (F.col(n) for n in ("c00", "c01", "c10", "c11"))
    total = c00 + c01 + c10 + c11
    stats = {}
    for cls, tp, fp, fn, support in ((0, c00, c10, c01, c00 + c01), (1, c11, c01, c10, c10 + c11)):
        prec, rec = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
        stats[cls] = (prec, rec, _ratio(2 * prec * rec, prec + rec), support)
    def avg(i, weighted):
        if weighted:
            return _ratio(stats[0][i] * stats[0][3] + stats[1][i] * stats[1][3], total)
        return (stats[0][i] + stats[1][i]) / 2
    rows = [
        F.struct(F.lit("0").alias("row_name"), stats[0][0].alias("precision"), stats[0][1].alias("recall"), stats[0][2].alias("f1"), stats[0][3].cast("long").alias("support")),
        F.struct(F.lit("1").alias("row_name"), stats[1][0].alias("precision"), stats[1][1].alias("recall"), stats[1][2].alias("f1"), stats[1][3].cast("long").alias("support")),
        F.struct(F.lit("accuracy").alias("row_name"), F.lit(None).cast("double").alias("precision"), F.lit(None).cast("double").alias("recall"), _ratio(c00 + c11, total).alias("f1"), total.cast("long").alias("support")),
        F.struct(F.lit("macro avg").alias("row_name"), avg(0, False).alias("precision"), avg(1, False).alias("recall"), avg(2, False).alias("f1"), total.cast("long").alias("support")),
        F.struct(F.lit("weighted avg").alias("row_name"), avg(0, True).alias("precision"), avg(1, True).alias("recall"), avg(2, True).alias("f1"), total.cast("long").alias("support")),
    ]
    return cells.select(F.explode(F.array(*rows)).alias("r")).select("r.*")

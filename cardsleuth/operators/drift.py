"""How far the values of columns depart between two sets of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsleuth.operators.ranking import with_buckets
from cardsleuth.session import stored_table


def value_drift(base: DataFrame, new: DataFrame, text_cols: Sequence[str], number_cols: Sequence[str]) -> DataFrame:
    """Per column: the missing share of both sides and the distance between their values, 0 to 1.

    For text the distance is half the summed difference of the values' shares; for numbers it is the
    greatest difference of the shares up to any value. It is null when a side has no values, and a
    missing share is null when its side has no rows.

    Rows are reduced to counts of distinct values first. Numbers are then ranked in value-ordered
    buckets of bounded size, so that no column is sorted in one task.
    """
    text = [F.struct(F.lit(c).alias("g"), F.col(c).alias("text"), F.lit(None).cast("double").alias("v")) for c in text_cols]
    numbers = [F.struct(F.lit(c).alias("g"), F.lit(None).cast("string").alias("text"), F.col(c).cast("double").alias("v")) for c in number_cols]
    values = F.explode(F.array(*text, *numbers)).alias("value")
    both = base.select(values, F.lit(False).alias("is_new")).unionByName(new.select(values, F.lit(True).alias("is_new")))
    counts = stored_table(
        both.groupBy("value.g", "value.text", "value.v").agg(F.count_if(~F.col("is_new")).alias("base"), F.count_if("is_new").alias("new"))
    )
    present = F.col("text").isNotNull() | F.col("v").isNotNull()
    sizes = counts.groupBy("g").agg(
        *[F.sum(side).alias(f"{side}_rows") for side in ("base", "new")],
        *[F.coalesce(F.sum(F.when(present, F.col(side))), F.lit(0)).alias(f"{side}_values") for side in ("base", "new")],
    )
    apart = F.abs(F.try_divide("base", "base_values") - F.try_divide("new", "new_values"))
    of_text = counts.where("text is not null").join(sizes, "g").groupBy("g").agg((F.sum(apart) / 2).alias("distance"))

    bucketed = with_buckets(counts.where("v is not null").withColumn("c", F.col("base") + F.col("new")))
    totals = bucketed.groupBy("g", "b").agg(F.sum("base").alias("base"), F.sum("new").alias("new"))
    lower = Window.partitionBy("g").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("g", "b", *[F.coalesce(F.sum(side).over(lower), F.lit(0)).alias(f"{side}_lower") for side in ("base", "new")])
    upto = Window.partitionBy("g", "b").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = bucketed.select("g", "b", *[F.sum(side).over(upto).alias(side) for side in ("base", "new")]).join(offsets, ["g", "b"])
    shares = running.select("g", *[(F.col(side) + F.col(f"{side}_lower")).alias(side) for side in ("base", "new")])
    of_numbers = shares.join(sizes, "g").groupBy("g").agg(F.max(apart).alias("distance"))

    columns = base.sparkSession.createDataFrame([(c,) for c in (*text_cols, *number_cols)], "g string")
    missing = lambda side: (1 - F.try_divide(f"{side}_values", f"{side}_rows")).alias(f"{side}_missing")
    return (
        columns.join(sizes, "g", "left").join(of_text.unionByName(of_numbers), "g", "left")
        .select(F.col("g").alias("feature"), missing("base"), missing("new"), "distance")
    )

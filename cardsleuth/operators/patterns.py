"""Combinations of transaction attributes that carry more fraud than any of their parts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsleuth.schema import LABEL_COLUMN

PATTERN_ATTRIBUTES = (
    "Transaction_Type", "Device_Type", "Location", "Merchant_Category",
    "IP_Address_Flag", "Previous_Fraudulent_Activity", "Card_Type", "Authentication_Method",
)


def pattern_counts(rows: DataFrame, attributes: Sequence[str], longest: int, min_rows: int) -> DataFrame:
    """Rows and frauds of every pattern of up to ``longest`` values with ``min_rows`` rows, and of the empty pattern.

    ``conditions`` lists the pattern's values as name=value, in the order of ``attributes``. Rows are counted
    by all attributes together before these counts are added up for every choice of attributes.
    """
    together = rows.groupBy(*(F.col(c).cast("string").alias(c) for c in attributes)).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL_COLUMN) == 1).alias("frauds")
    )
    choices = [[F.col(c) for c in chosen] for size in range(longest + 1) for chosen in combinations(attributes, size)]
    counts = together.groupingSets(choices, *(F.col(c) for c in attributes)).agg(
        F.sum("n").alias("n"), F.sum("frauds").alias("frauds"), F.grouping_id().alias("left_out")
    )
    conditions = F.array_compact(F.array(*(F.concat(F.lit(f"{c}="), F.col(c)) for c in attributes)))
    # Where an attribute was chosen but has no value, fewer conditions than chosen attributes are left.
    whole = F.size("conditions") + F.bit_count("left_out") == len(attributes)
    frequent = (F.col("n") >= min_rows) | (F.size("conditions") == 0)
    return counts.select(conditions.alias("conditions"), "n", "frauds", "left_out").where(whole & frequent).drop("left_out")


def fraud_patterns(rows: DataFrame, attributes: Sequence[str] = PATTERN_ATTRIBUTES, min_rows: int = 100) -> DataFrame:
    """Patterns of one to three values whose fraud rate is above that of each pattern with one value less.

    Every part of a pattern covers at least the pattern's rows, so all parts are among the counted patterns.
    ``lift`` compares the rate with the highest among the parts.
    """
    labelled = rows.where(F.col(LABEL_COLUMN).isin(0, 1))
    rated = pattern_counts(labelled, attributes, 3, min_rows).withColumn("fraud_rate", F.col("frauds") / F.col("n"))
    without_one = F.transform("conditions", lambda dropped: F.filter("conditions", lambda c: c != dropped))
    parts = rated.select(F.col("conditions").alias("part"), F.col("fraud_rate").alias("part_rate"))
    highest = rated.where("frauds > 0").withColumn("part", F.explode(without_one)).join(parts, "part").groupBy(
        "conditions", "n", "frauds", "fraud_rate"
    ).agg(F.max("part_rate").alias("part_rate"))
    named = [F.coalesce(F.get("conditions", F.lit(i)), F.lit("")).alias(f"condition_{i + 1}") for i in range(3)]
    return highest.where("fraud_rate > part_rate").select(*named, "n", "frauds", "fraud_rate", (F.col("fraud_rate") / F.col("part_rate")).alias("lift"))

"""Grouped summaries of clean transactions: per user, per class, per location, per flag.

All are hash aggregations with map-side partial aggregation, so a hot key (one user with a
tenth of all rows, a city with most transactions) is reduced inside each map task before the
shuffle. Null group keys are dropped first where the summary is defined over present values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsleuth.schema import IP_FLAG_NAMES, LABEL_COLUMN, LABEL_NAMES, PREVIOUS_FRAUD_NAMES


def name_values(c: Column, names: dict[int, str]) -> Column:
    """Map codes to names; any other value (or null) gives null."""
    expr = None
    for code, name in names.items():
        expr = F.when(c == code, F.lit(name)) if expr is None else expr.when(c == code, F.lit(name))
    return expr


def label_name(label: Column | None = None) -> Column:
    """Fraud class name: 0 Non-Fraud, 1 Fraud, anything else null."""
    return name_values(F.col(LABEL_COLUMN) if label is None else label, LABEL_NAMES)


def user_locations(clean: DataFrame, sign: Column | None = None) -> DataFrame:
    """Counts and sums per (User_ID, Location), which the map side reduces to one row per pair and task.

    With ``sign`` (1 or -1) rows are added or taken back. Amounts are then summed as decimals with eight
    places, so what is taken back leaves no rounding error behind.
    """
    amount = F.col("Transaction_Amount") if sign is None else F.col("Transaction_Amount").cast("decimal(30,8)")
    one = F.lit(1) if sign is None else sign
    return clean.where(F.col("User_ID").isNotNull()).groupBy("User_ID", "Location").agg(
        F.sum(one).alias("rows"),
        F.sum(amount * one).alias("amount_sum"),
        F.coalesce(F.sum(F.when(F.col("Transaction_Amount").isNotNull(), one)), F.lit(0)).alias("amount_n"),
        F.coalesce(F.sum(F.col(LABEL_COLUMN) * one), F.lit(0)).alias("label_sum"),
        F.coalesce(F.sum(F.when(F.col(LABEL_COLUMN).isNotNull(), one)), F.lit(0)).alias("label_n"),
    )


def add_user_locations(parts: DataFrame) -> DataFrame:
    """Sum ``user_locations`` of several parts; pairs without rows vanish."""
    sums = [F.sum(c).cast(parts.schema[c].dataType).alias(c) for c in parts.columns if c not in ("User_ID", "Location")]
    return parts.groupBy("User_ID", "Location").agg(*sums).where("rows > 0")


def summarize_users(pairs: DataFrame) -> DataFrame:
    """Per user: row count, mean amount, most frequent location and mean label, from ``user_locations``.

    The most frequent location ignores nulls, counts '' as a value, breaks ties by the smallest value and
    is null when the user has no location.
    """
    rank_key = F.when(F.col("Location").isNotNull(), F.struct((-F.col("rows")).alias("r"), F.col("Location")))
    return pairs.groupBy("User_ID").agg(
        F.sum("rows").alias("Total_Transactions"),
        F.try_divide(F.sum("amount_sum").cast("double"), F.sum("amount_n")).alias("Avg_Transaction_Amount"),
        F.min_by(F.col("Location"), rank_key).alias("Most_Frequent_Location"),
        F.try_divide(F.sum("label_sum"), F.sum("label_n")).cast("double").alias("Fraud_Rate"),
    )


def user_aggregation(clean: DataFrame) -> DataFrame:
    """Summary per user of the clean rows (see ``summarize_users``), by way of small sums per location."""
    return summarize_users(user_locations(clean))


def class_balance(clean: DataFrame) -> DataFrame:
    """Rows per fraud class name, null name included when it occurs."""
    return clean.groupBy(label_name().alias("label_name")).agg(F.count(F.lit(1)).alias("n"))


def top_fraud_locations(clean: DataFrame, min_transactions: int = 100, limit: int = 15) -> DataFrame:
    """Locations with enough rows ranked by fraud rate (ties by name), top ``limit``."""
    per_location = clean.where(F.col("Location").isNotNull()).groupBy("Location").agg(
        F.count(F.lit(1)).alias("Transactions"),
        F.avg(LABEL_COLUMN).alias("Fraud_Rate"),
    )
    return (
        per_location.where(F.col("Transactions") >= min_transactions)
        .orderBy(F.desc("Fraud_Rate"), F.asc("Location"))
        .limit(limit)
    )


def fraud_rate_by_flag(clean: DataFrame, flag_col: str, names: dict[int, str]) -> DataFrame:
    """Mean label per present flag value, with the value named (unknown codes keep a null name)."""
    return (
        clean.where(F.col(flag_col).isNotNull())
        .groupBy(F.col(flag_col).alias("flag_value"))
        .agg(F.avg(LABEL_COLUMN).alias("Fraud_Rate"))
        .select("flag_value", name_values(F.col("flag_value"), names).alias("flag_name"), "Fraud_Rate")
    )


def fraud_rate_by_previous_fraud(clean: DataFrame) -> DataFrame:
    return fraud_rate_by_flag(clean, "Previous_Fraudulent_Activity", PREVIOUS_FRAUD_NAMES)


def fraud_rate_by_ip_flag(clean: DataFrame) -> DataFrame:
    return fraud_rate_by_flag(clean, "IP_Address_Flag", IP_FLAG_NAMES)


def card_type_by_label(clean: DataFrame) -> DataFrame:
    """Rows per observed (card type, class name) pair; null card types and classes left out."""
    named = clean.select("Card_Type", label_name().alias("label_name"))
    return (
        named.where(F.col("Card_Type").isNotNull() & F.col("label_name").isNotNull())
        .groupBy("Card_Type", "label_name")
        .agg(F.count(F.lit(1)).alias("Count"))
    )


def approx_distinct_users_by_location(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per location: exact row count and HyperLogLog++ estimate of distinct users."""
    return (
        clean.where(F.col("Location").isNotNull())
        .groupBy("Location")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.approx_count_distinct("User_ID", rsd).alias("users"),
        )
    )

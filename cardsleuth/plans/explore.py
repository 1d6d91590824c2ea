"""Exploration stage: the numbers behind the charts that compare fraud with non-fraud.

Each figure is a DataFrame over the reloaded clean table; ``explore_tables`` computes all of
them from one clean table and ``explore_report`` stacks them into one long table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsleuth.operators import aggregates, distributions, patterns
from cardsleuth.plans.etl import reloaded_clean
from cardsleuth.session import stored_table

BOX_STATS = ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "mean", "n_outliers"]


def explore_tables(clean: DataFrame) -> dict[str, DataFrame]:
    """The eight chart tables over a reloaded clean table (box and density figures share one pass)."""
    numbers = distributions.figure_numbers(
        clean, ["Risk_Score", "Amount_to_Balance_Ratio", "Failed_Transaction_Count_7d"], "Risk_Score"
    )
    return {
        "class_balance": aggregates.class_balance(clean),
        "top_fraud_locations": aggregates.top_fraud_locations(clean),
        "risk_score_box": numbers["Risk_Score"],
        "risk_score_density": numbers["Risk_Score_density"],
        "ratio_box": numbers["Amount_to_Balance_Ratio"],
        "fraud_rate_by_previous_fraud": aggregates.fraud_rate_by_previous_fraud(clean),
        "failed_count_box": numbers["Failed_Transaction_Count_7d"],
        "fraud_rate_by_ip_flag": aggregates.fraud_rate_by_ip_flag(clean),
        "card_type_by_label": aggregates.card_type_by_label(clean),
    }


def _long(figure: str, df: DataFrame, series: str | None, key: str | None, values: list[str]) -> DataFrame:
    return df.select(
        F.lit(figure).alias("figure"),
        (F.col(series).cast("string") if series else F.lit(None).cast("string")).alias("series"),
        (F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("key"),
        F.explode(F.array(*[F.struct(F.lit(v).alias("measure"), F.col(v).cast("double").alias("value")) for v in values])).alias("m"),
    ).select("figure", "series", "key", "m.measure", "m.value")


def explore_report_from(clean: DataFrame) -> DataFrame:
    """All chart tables as one long table (figure, series, key, measure, value)."""
    t = explore_tables(clean)
    parts = [
        _long("class_balance", t["class_balance"], "label_name", None, ["n"]),
        _long("top_fraud_locations", t["top_fraud_locations"], None, "Location", ["Transactions", "Fraud_Rate"]),
        _long("risk_score_box", t["risk_score_box"], "label_name", None, BOX_STATS),
        _long("risk_score_density", t["risk_score_density"], "label_name", "point", ["x", "density"]),
        _long("ratio_box", t["ratio_box"], "label_name", None, BOX_STATS),
        _long("fraud_rate_by_previous_fraud", t["fraud_rate_by_previous_fraud"], "flag_name", "flag_value", ["Fraud_Rate"]),
        _long("failed_count_box", t["failed_count_box"], "label_name", None, BOX_STATS),
        _long("fraud_rate_by_ip_flag", t["fraud_rate_by_ip_flag"], "flag_name", "flag_value", ["Fraud_Rate"]),
        _long("card_type_by_label", t["card_type_by_label"], "label_name", "Card_Type", ["Count"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.class_balance(reloaded_clean(spark, data_dir))


def top_fraud_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.top_fraud_locations(reloaded_clean(spark, data_dir))


def risk_score_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.box_stats(reloaded_clean(spark, data_dir), "Risk_Score")


def risk_score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.kernel_density(reloaded_clean(spark, data_dir), "Risk_Score")


def ratio_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.box_stats(reloaded_clean(spark, data_dir), "Amount_to_Balance_Ratio")


def ratio_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.box_outliers(reloaded_clean(spark, data_dir), "Amount_to_Balance_Ratio")


def failed_count_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.box_stats(reloaded_clean(spark, data_dir), "Failed_Transaction_Count_7d")


def fraud_rate_by_previous_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.fraud_rate_by_previous_fraud(reloaded_clean(spark, data_dir))


def fraud_rate_by_ip_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.fraud_rate_by_ip_flag(reloaded_clean(spark, data_dir))


def card_type_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.card_type_by_label(reloaded_clean(spark, data_dir))


def approx_distinct_users_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.approx_distinct_users_by_location(reloaded_clean(spark, data_dir))


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.approx_quantiles(reloaded_clean(spark, data_dir), "Amount_to_Balance_Ratio")


def fraud_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of up to three attributes with more fraud than any of their parts."""
    return patterns.fraud_patterns(stored_table(reloaded_clean(spark, data_dir)))


def explore_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All figures; the clean table is cleaned once and checkpointed, then read by each figure."""
    return explore_report_from(stored_table(reloaded_clean(spark, data_dir)))

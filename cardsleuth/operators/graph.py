"""The transaction property graph as three tables, and the one-hop queries over it.

Tables: ``vertices(label, key)``, ``edges(src_label, src, rel, dst_label, dst)`` and
``transactions`` (typed properties plus embedding, one row per transaction key). Every query
is a node scan or a single hop, so each is a join on the transaction key (unique, never skewed)
followed by an aggregation whose partial phase absorbs high-degree entities such as a device
type or the hot user. Stored edges also carry the key of their transaction, ``tx``: edges and
transactions lie in buckets of that key, so the join needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsleuth.schema import ENTITY_RELATIONSHIPS, NODE_KEYS

RAW_ID = "_raw_Transaction_ID"
EMBEDDING_SIZE = 8


def graph_vertices(export: DataFrame) -> DataFrame:
    """One vertex per distinct non-null key of each node label."""
    pairs = F.explode(F.array(*[F.struct(F.lit(label).alias("label"), F.col(key).alias("key")) for label, key in NODE_KEYS]))
    return export.select(pairs.alias("v")).select("v.label", "v.key").where(F.col("key").isNotNull()).distinct()


def keyed_edges(export: DataFrame) -> DataFrame:
    """User MADE Transaction plus five Transaction -> entity edges, distinct, no null endpoint, with ``tx``."""
    # Equal edges are found by their transaction, kind and other end alone; the labels would only widen the rows compared.
    kinds = [("MADE", "User", "User_ID"), *ENTITY_RELATIONSHIPS]
    ends = F.array(*(F.struct(F.lit(i).alias("kind"), F.col(key).alias("end")) for i, (_, _, key) in enumerate(kinds)))
    known = export.where(F.col("Transaction_ID").isNotNull()).select(F.col("Transaction_ID").alias("tx"), F.explode(ends).alias("e"))
    edges = known.select("tx", "e.*").where(F.col("end").isNotNull()).distinct()
    named = lambda names: F.get(F.array(*(F.lit(name) for name in names)), F.col("kind"))
    made, transaction, other = F.col("kind") == 0, F.lit("Transaction"), named([label for _, label, _ in kinds])
    return edges.select(
        "tx", F.when(made, other).otherwise(transaction).alias("src_label"), F.when(made, F.col("end")).otherwise(F.col("tx")).alias("src"),
        named([rel for rel, _, _ in kinds]).alias("rel"),
        F.when(made, transaction).otherwise(other).alias("dst_label"), F.when(made, F.col("tx")).otherwise(F.col("end")).alias("dst"),
    )


def graph_edges(export: DataFrame) -> DataFrame:
    """The edges by their ends alone."""
    return keyed_edges(export).drop("tx")


def with_transaction(edges: DataFrame) -> DataFrame:
    """Edges with the key of their transaction, which stored ones have already."""
    at_source = F.col("src_label") == "Transaction"
    return edges if "tx" in edges.columns else edges.withColumn("tx", F.when(at_source, F.col("src")).otherwise(F.col("dst")))


def _as_double(df: DataFrame, c: str):
    return (F.col(c) if c in df.columns else F.lit(None)).cast("double")


def _as_long(df: DataFrame, c: str):
    return (F.col(c) if c in df.columns else F.lit(None)).cast("double").try_cast("bigint")


def graph_transactions(export: DataFrame) -> DataFrame:
    """One typed record per distinct transaction key.

    Rows sharing a key (raw IDs that collide after normalisation) merge into one node whose
    properties come from the row with the greatest raw ID, taken from the ``_raw_Transaction_ID``
    helper column when present (else from the greatest input position). Each task keeps one row per
    key before the shuffle.
    """
    embedding = F.array(*[F.col(f"emb_{i}").cast("double") for i in range(EMBEDDING_SIZE)])
    props = [
        _as_double(export, "Transaction_Amount").alias("Transaction_Amount"),
        _as_double(export, "Amount_to_Balance_Ratio").alias("Amount_to_Balance_Ratio"),
        _as_double(export, "Risk_Score").alias("Risk_Score"),
        _as_long(export, "Failed_Transaction_Count_7d").alias("Failed_Transaction_Count_7d"),
        _as_double(export, "Transaction_Distance").alias("Transaction_Distance"),
        _as_double(export, "Card_Age").alias("Card_Age"),
        _as_long(export, "Hour").alias("Hour"),
        _as_long(export, "Is_Weekend").alias("Is_Weekend"),
        _as_long(export, "Fraud_Label").alias("Fraud_Label"),
        embedding.alias("embedding"),
    ]
    order = [RAW_ID] if RAW_ID in export.columns else [c for c in ("source_file", "source_line") if c in export.columns]
    last = Window.partitionBy("Transaction_ID").orderBy(*(F.desc(c) for c in order or ["Transaction_ID"]))
    known = export.where(F.col("Transaction_ID").isNotNull())
    return known.withColumn("_version", F.row_number().over(last)).where(F.col("_version") == 1).select("Transaction_ID", *props)


def counts_by_label(vertices: DataFrame) -> DataFrame:
    return vertices.groupBy("label").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc("label"))


def pick_transaction(transactions: DataFrame) -> DataFrame:
    """The smallest transaction key, or no row for an empty graph."""
    return transactions.agg(F.min("Transaction_ID").alias("tx")).where(F.col("tx").isNotNull())


def _labels(transactions: DataFrame) -> DataFrame:
    return transactions.select(F.col("Transaction_ID").alias("_tx"), F.col("Fraud_Label").alias("_fraud"))


def made_paths(edges: DataFrame, transactions: DataFrame) -> DataFrame:
    made = with_transaction(edges).where(F.col("rel") == "MADE").select(F.col("src").alias("user"), F.col("tx").alias("_tx"))
    return made.join(transactions.withColumnRenamed("Transaction_ID", "_tx"), "_tx", "inner")


def user_transaction_sample(edges: DataFrame, transactions: DataFrame, limit: int = 5) -> DataFrame:
    """The first user-to-transaction paths by transaction, then user."""
    return (
        made_paths(edges, transactions)
        .select(
            F.col("user").alias("User"), F.col("_tx").alias("Transaction"), F.col("Transaction_Amount").alias("Amount"),
            F.col("Risk_Score").alias("RiskScore"), F.col("Fraud_Label").alias("FraudLabel"),
        )
        .orderBy("Transaction", "User")
        .limit(limit)
    )


def top_users_by_fraud(edges: DataFrame, transactions: DataFrame, min_tx: int = 10, limit: int = 20) -> DataFrame:
    """Users by fraudulent transactions among users with at least ``min_tx`` stored transactions."""
    made = with_transaction(edges).where(F.col("rel") == "MADE").select(F.col("src").alias("user"), F.col("tx").alias("_tx"))
    per_user = made.join(_labels(transactions), "_tx", "inner").groupBy("user").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("_fraud") == 1).alias("frauds")
    )
    return (
        per_user.where(F.col("total") >= min_tx)
        .withColumn("fraud_rate", F.col("frauds") / F.col("total"))
        .orderBy(F.desc("frauds"), F.desc("fraud_rate"), F.asc("user"))
        .limit(limit)
    )


def fraud_rate_by_entity(edges: DataFrame, transactions: DataFrame, rels=None) -> DataFrame:
    """Edges, frauds and fraud rate per (entity label, entity) over transaction -> entity edges."""
    rels = rels or [r for r, _, _ in ENTITY_RELATIONSHIPS]
    hops = with_transaction(edges).where(F.col("rel").isin(rels)).select(
        F.col("dst_label").alias("entity_label"), F.col("dst").alias("entity"), F.col("tx").alias("_tx")
    )
    return (
        hops.join(_labels(transactions), "_tx", "inner")
        .groupBy("entity_label", "entity")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_fraud") == 1).alias("frauds"))
        .withColumn("fraud_rate", F.col("frauds") / F.col("n"))
    )


def fraud_rate_by_device(edges: DataFrame, transactions: DataFrame, limit: int = 20) -> DataFrame:
    return (
        fraud_rate_by_entity(edges, transactions, rels=["USING_DEVICE"])
        .select(F.col("entity").alias("device"), "n", "frauds", "fraud_rate")
        .orderBy(F.desc("fraud_rate"), F.desc("n"), F.asc("device"))
        .limit(limit)
    )


def top_failed_transactions(transactions: DataFrame, limit: int = 50) -> DataFrame:
    """Transactions with the most failed attempts; then risk (nulls first), then key."""
    return (
        transactions.where(F.col("Failed_Transaction_Count_7d").isNotNull())
        .select(
            F.col("Transaction_ID").alias("tx"), F.col("Failed_Transaction_Count_7d").alias("failed_7d"),
            F.col("Transaction_Amount").alias("amount"), F.col("Risk_Score").alias("risk"), F.col("Fraud_Label").alias("fraud"),
        )
        .orderBy(F.desc("failed_7d"), F.desc_nulls_first("risk"), F.asc("tx"))
        .limit(limit)
    )

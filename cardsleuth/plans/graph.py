"""Graph stage: embeddings, the stored graph tables, and the demonstration queries over them."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsleuth.operators import cells, embeddings, graph, similarity
from cardsleuth.plans.etl import reloaded_clean
from cardsleuth.session import stored_table, work_dir
from cardsleuth.sources import keyed, landed, store, versions

KEYS = {"edges": "tx", "transactions": "Transaction_ID"}


def export_embeddings_to(clean: DataFrame, path: str) -> DataFrame:
    """Write the clean table plus emb_0 .. emb_7 to ``path`` (replacing it) and return it."""
    store.write_table(embeddings.with_embedding_columns(clean), path)
    return clean.sparkSession.read.parquet(path)


def build_graph(clean: DataFrame, location: str, overwrite: bool = False) -> DataFrame:
    """Standardise, export embeddings, then store vertices, edges and transactions once.

    When a non-empty graph is already stored, the load is skipped and its transactions are returned, unless
    ``overwrite``. All tables become current in one step, so a stop part-way makes the next run build them all.
    The export is shuffled into buckets of the transaction key; edges and transactions keep to them.
    """
    spark = clean.sparkSession
    if not overwrite and has_graph(spark, location):
        return stored_graph(spark, location)["transactions"]
    run, buckets = versions.new_run(location), keyed.bucket_count(spark, clean.count())
    placed = embeddings.with_embedding_columns(clean).repartition(buckets, "Transaction_ID")
    export = keyed.write_keyed(placed, f"{run}/export", "Transaction_ID", buckets)
    store.write_table(graph.graph_vertices(export), f"{run}/vertices")
    schemas = {}
    for name, df in (("edges", graph.keyed_edges(export)), ("transactions", graph.graph_transactions(export))):
        keyed.write_keyed(df, f"{run}/{name}", KEYS[name], buckets)
        schemas[name] = df.schema.json()
    last = versions.current(spark, location)
    versions.publish(spark, location, last[0] + 1 if last else 0, {"run": run, "buckets": buckets, "schemas": schemas})
    return stored_graph(spark, location)["transactions"]


def stored_graph(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The current tables; edges and transactions lie in buckets of the transaction key."""
    _, content = versions.current(spark, location)
    tables = {"vertices": spark.read.parquet(f"{content['run']}/vertices")}
    for name, schema in content["schemas"].items():
        schema = StructType.fromJson(json.loads(schema))
        tables[name] = keyed.read_keyed(spark, f"{content['run']}/{name}", schema, KEYS[name], content["buckets"])
    return tables


def has_graph(spark: SparkSession, location: str) -> bool:
    """True when a graph with at least one transaction is stored at ``location``."""
    return versions.current(spark, location) is not None and not stored_graph(spark, location)["transactions"].isEmpty()


def graph_report_from(tables: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """Demonstration report as one long table (section, detail as JSON)."""
    tx = tables["transactions"]
    picked = graph.pick_transaction(tx).first()
    txid = picked["tx"] if picked else None
    sections = {
        "pick_transaction": graph.pick_transaction(tx),
        "knn_by_transaction": similarity.knn_by_transaction(tx, txid, k),
        "counts_by_label": graph.counts_by_label(tables["vertices"]),
        "top_users_by_fraud": graph.top_users_by_fraud(tables["edges"], tx, limit=10).limit(5),
        "fraud_rate_by_device": graph.fraud_rate_by_device(tables["edges"], tx, limit=10).limit(5),
        "top_failed_transactions": graph.top_failed_transactions(tx, limit=15),
    }
    parts = []
    for name, df in sections.items():
        parts.append(df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("detail")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Query functions over the landed tables ------------------------------------------------------


def _clean(spark: SparkSession, data_dir: str, raw_id_col: str | None = None) -> DataFrame:
    """The reloaded clean table, cleaned once and checkpointed: the embedding statistics and
    the graph tables both read it, so the cleaning pipeline does not run twice."""
    return stored_table(reloaded_clean(spark, data_dir, raw_id_col=raw_id_col))


def _export(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-plan export table carrying the raw transaction ID used to merge colliding keys."""
    return embeddings.with_embedding_columns(_clean(spark, data_dir, raw_id_col=graph.RAW_ID))


def _location(spark: SparkSession, data_dir: str) -> str:
    """Where the graph of the landed table, as it is now, is stored."""
    version = landed.table_version(spark, landed.table_path(data_dir, "card_txn"))
    return work_dir(spark, "graph_build", data_dir, version)


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The stored graph, built by the first query that needs it."""
    graph_build(spark, data_dir)
    return stored_graph(spark, _location(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return embeddings.standardize_features(_clean(spark, data_dir))


def transaction_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return embeddings.transaction_embeddings(_clean(spark, data_dir))


def export_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    location = work_dir(spark, "export_embeddings", data_dir)
    path = versions.new_run(location)
    export = export_embeddings_to(_clean(spark, data_dir), path)
    versions.publish_tables(spark, location, {"export": path})
    return export


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_vertices(_export(spark, data_dir))


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_edges(_export(spark, data_dir))


def graph_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_transactions(_export(spark, data_dir))


def graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored transactions; the landed table is read and cleaned only if there are none yet."""
    location = _location(spark, data_dir)
    if has_graph(spark, location):
        return stored_graph(spark, location)["transactions"]
    clean = _clean(spark, data_dir, raw_id_col=graph.RAW_ID)
    return build_graph(clean, location)


def counts_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.counts_by_label(_tables(spark, data_dir)["vertices"])


def pick_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.pick_transaction(graph_build(spark, data_dir))


def user_transaction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return graph.user_transaction_sample(t["edges"], t["transactions"])


def top_users_by_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return graph.top_users_by_fraud(t["edges"], t["transactions"])


def fraud_rate_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return graph.fraud_rate_by_device(t["edges"], t["transactions"])


def fraud_rate_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return graph.fraud_rate_by_entity(t["edges"], t["transactions"])


def top_failed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.top_failed_transactions(graph_build(spark, data_dir))


def knn_by_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = graph_build(spark, data_dir)
    picked = graph.pick_transaction(tx).first()
    return similarity.knn_by_transaction(tx, picked["tx"] if picked else None)


def searchable_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, cells.CellIndex]:
    """The stored transactions and their cell index, which is stored beside them."""
    transactions = graph_build(spark, data_dir)
    return transactions, cells.neighbour_index(transactions, f"{_location(spark, data_dir)}/cells")


def knn_for_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    probes = spark.read.parquet(landed.table_path(data_dir, "txn_probe"))
    return cells.knn_for_probes(*searchable_graph(spark, data_dir), probes)


def knn_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.knn_approximate(*searchable_graph(spark, data_dir))


def graph_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_report_from(_tables(spark, data_dir))

from pyspark.sql import functions as F

from cardsleuth.functions.text import with_missing_as_null
from cardsleuth.operators import cleaning, embeddings, graph
from cardsleuth.plans.graph import build_graph, stored_graph
from cardsleuth.sources import keyed
from cardsleuth.sources.store import reload_clean
from tests.helpers import landed


def export_of(spark, rows):
    clean = reload_clean(cleaning.clean_transactions(with_missing_as_null(landed(spark, rows)), raw_id_col=graph.RAW_ID))
    return embeddings.with_embedding_columns(clean)


def test_colliding_ids_merge_into_one_node(spark):
    rows = [
        {"Transaction_ID": "T8", "User_ID": "U1", "Transaction_Amount": "10"},
        {"Transaction_ID": "t8", "User_ID": "U2", "Transaction_Amount": "20"},
        {"Transaction_ID": "T9", "User_ID": "U1", "Merchant_Category": "  "},
    ]
    export = export_of(spark, rows)
    tx = {r["Transaction_ID"]: r for r in graph.graph_transactions(export).collect()}
    assert set(tx) == {"t8", "t9"} and tx["t8"]["Transaction_Amount"] == 20.0
    edges = graph.graph_edges(export)
    made = {(r["src"], r["dst"]) for r in edges.where(F.col("rel") == "MADE").collect()}
    assert made == {("u1", "t8"), ("u2", "t8"), ("u1", "t9")}
    assert edges.where((F.col("rel") == "IN_CATEGORY") & (F.col("src") == "t9")).count() == 0
    vertices = graph.graph_vertices(export)
    keys = {(r["label"], r["key"]) for r in vertices.collect()}
    ends = {(r["src_label"], r["src"]) for r in edges.collect()} | {(r["dst_label"], r["dst"]) for r in edges.collect()}
    assert ends <= keys
    users = {r["user"]: r["total"] for r in graph.top_users_by_fraud(edges, graph.graph_transactions(export), min_tx=1).collect()}
    assert users == {"u1": 2, "u2": 1}


def test_standardisation_population_sd(spark):
    rows = [{"Transaction_ID": "a", "Transaction_Amount": "1"}, {"Transaction_ID": "b", "Transaction_Amount": "3"}]
    clean = reload_clean(cleaning.clean_transactions(with_missing_as_null(landed(spark, rows))))
    z = {r["Transaction_ID"]: (r["z_0"], r["z_7"]) for r in embeddings.standardize_features(clean).collect()}
    assert z == {"a": (-1.0, 0.0), "b": (1.0, 0.0)}


def test_graph_build_once(spark, scratch_dir):
    clean = reload_clean(cleaning.clean_transactions(with_missing_as_null(landed(spark, [{}, {"Transaction_ID": "X2"}]))))
    first = build_graph(clean, scratch_dir).count()
    more = reload_clean(cleaning.clean_transactions(with_missing_as_null(landed(spark, [{}, {"Transaction_ID": "X3"}, {"Transaction_ID": "X4"}]))))
    assert build_graph(more, scratch_dir).count() == first == 2
    assert build_graph(more, scratch_dir, overwrite=True).count() == 3


def test_top_failed_order_nulls_first(spark):
    rows = [("a", 4, None), ("b", 4, 0.9), ("c", 3, 0.99), ("d", None, 1.0)]
    tx = spark.createDataFrame(rows, "Transaction_ID string, Failed_Transaction_Count_7d bigint, Risk_Score double").withColumn(
        "Transaction_Amount", F.lit(1.0)).withColumn("Fraud_Label", F.lit(0))
    assert [r["tx"] for r in graph.top_failed_transactions(tx).collect()] == ["a", "b", "c"]


def test_stored_graph_is_joined_without_a_shuffle(spark, scratch_dir):
    """Also after the catalog forgot the tables, as it does when an application ends."""
    rows = [{"Transaction_ID": f"T{i}", "User_ID": f"U{i % 3}", "Fraud_Label": str(int(i % 6 == 0))} for i in range(60)]
    rows += [{"Transaction_ID": "t0", "User_ID": "U1"}, {"Transaction_ID": " ", "User_ID": "U1"}, {"Transaction_ID": None, "User_ID": "U1"}]
    clean = reload_clean(cleaning.clean_transactions(with_missing_as_null(landed(spark, rows)), raw_id_col=graph.RAW_ID))
    build_graph(clean, scratch_dir)
    for table in spark.catalog.listTables():
        if table.name.startswith("keyed_"):
            spark.sql(f"DROP TABLE {table.name}")
    tables = stored_graph(spark, scratch_dir)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        paths = graph.made_paths(tables["edges"], tables["transactions"])
        plan = paths._jdf.queryExecution().executedPlan().toString()
        users = {r["user"]: (r["total"], r["frauds"]) for r in graph.top_users_by_fraud(tables["edges"], tables["transactions"]).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    # T0 and t0 are one transaction of two users; its properties are those of t0, which is no fraud.
    assert users == {"u0": (20, 9), "u1": (21, 0), "u2": (20, 0)}
    assert tables["edges"].drop("tx").exceptAll(graph.graph_edges(embeddings.with_embedding_columns(clean))).isEmpty()
    assert tables["transactions"].count() == 60


def test_an_empty_graph_is_built_again(spark, scratch_dir):
    none = reload_clean(cleaning.clean_transactions(with_missing_as_null(landed(spark, [{}]).limit(0))))
    assert build_graph(none, scratch_dir).count() == 0
    one = reload_clean(cleaning.clean_transactions(with_missing_as_null(landed(spark, [{}]))))
    assert build_graph(one, scratch_dir).count() == 1


def test_edges_are_compared_without_their_labels(spark, capsys):
    """Rows that agree give an edge once, and what one task compares holds no text that is the same in every edge."""
    rows = [{"Transaction_ID": "a", "User_ID": "u"}, {"Transaction_ID": "A", "User_ID": "u", "Location": "rome"}, {"Transaction_ID": None}]
    edges = graph.graph_edges(export_of(spark, rows))
    assert edges.count() == 7
    assert sorted(tuple(r) for r in edges.where("rel in ('MADE', 'AT')").collect()) == [
        ("Transaction", "a", "AT", "Location", "paris"), ("Transaction", "a", "AT", "Location", "rome"), ("User", "u", "MADE", "Transaction", "a"),
    ]
    edges.explain()
    dealt = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(tx" in line]
    assert dealt and not any("src_label" in line for line in dealt)


def test_buckets_stay_small_enough_for_one_task(spark):
    assert 120_000_000 / keyed.bucket_count(spark, 120_000_000) <= 250_000

"""Reports over a few made-up transactions, with results worked out by hand."""

import json

import pytest

from cardsleuth.plans import etl, explore, graph, model
from tests.helpers import landed

ROWS = [
    {"Transaction_ID": "T1", "User_ID": "U1", "Location": "Paris", "Device_Type": "Mobile", "Fraud_Label": "1", "Previous_Fraudulent_Activity": "1", "IP_Address_Flag": "1", "Transaction_Amount": "10", "Failed_Transaction_Count_7d": "4"},
    {"Transaction_ID": "T2", "User_ID": "U1", "Location": "Paris", "Device_Type": "Laptop", "Fraud_Label": "0", "IP_Address_Flag": "1", "Card_Type": "Credit", "Transaction_Amount": "20"},
    {"Transaction_ID": "T3", "User_ID": "U2", "Location": "Rome", "Device_Type": "Mobile", "Fraud_Label": "1", "Previous_Fraudulent_Activity": "1", "Transaction_Amount": "30", "Risk_Score": "0.9"},
    {"Transaction_ID": "T4", "User_ID": "U2", "Location": "  ", "Device_Type": " MOBILE", "Fraud_Label": "0", "Card_Age": "junk", "Transaction_Amount": "40"},
    {"Transaction_ID": "T5", "User_ID": "U3", "Location": "Rome", "Device_Type": "Tablet", "Fraud_Label": "2", "Card_Age": None, "Transaction_Amount": "50"},
    {"Transaction_ID": "T6", "Transaction_Amount": "-1"},
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("few"))
    landed(spark, ROWS).coalesce(1).write.parquet(f"{path}/card_txn.parquet")
    return path


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_exploration(spark, folder):
    assert rows(explore.class_balance(spark, folder)) == [("Fraud", 2), ("Non-Fraud", 2), (None, 1)]
    assert rows(explore.card_type_by_label(spark, folder).select("Card_Type", "label_name", "Count")) == [
        ("credit", "Non-Fraud", 1), ("debit", "Fraud", 2), ("debit", "Non-Fraud", 1)
    ]
    # The label 2 counts as written in a mean label.
    assert rows(explore.fraud_rate_by_previous_fraud(spark, folder).select("flag_name", "Fraud_Rate")) == [("No Previous Fraud", 2 / 3), ("Previous Fraud", 1.0)]
    assert rows(explore.fraud_rate_by_ip_flag(spark, folder).select("flag_name", "Fraud_Rate")) == [("Normal IP", 1.0), ("Suspicious IP", 0.5)]
    assert explore.top_fraud_locations(spark, folder).count() == 0  # none has 100 transactions
    top = explore.aggregates.top_fraud_locations(etl.reloaded_clean(spark, folder), min_transactions=2)
    assert [tuple(r) for r in top.collect()] == [("rome", 2, 1.5), ("paris", 2, 0.5)]
    assert {r.figure for r in explore.explore_report(spark, folder).collect()} >= {"class_balance", "risk_score_box", "card_type_by_label"}
    assert rows(explore.approx_distinct_users_by_location(spark, folder)) == [("paris", 2, 1), ("rome", 2, 2)]


def test_profiles(spark, folder):
    assert rows(etl.numeric_null_counts(spark, folder)) == [("Card_Age", 2)]
    assert rows(etl.blank_string_counts(spark, folder)) == [("Location", 1)]


def test_graph(spark, folder):
    assert [tuple(r) for r in graph.counts_by_label(spark, folder).collect()] == [
        ("Transaction", 5), ("DeviceType", 3), ("User", 3), ("CardType", 2), ("Location", 2), ("AuthMethod", 1), ("MerchantCategory", 1)
    ]
    assert rows(graph.pick_transaction(spark, folder)) == [("t1",)]
    assert [tuple(r) for r in graph.fraud_rate_by_device(spark, folder).collect()] == [("mobile", 3, 2, 2 / 3), ("laptop", 1, 0, 0.0), ("tablet", 1, 0, 0.0)]
    sample = [tuple(r) for r in graph.user_transaction_sample(spark, folder).collect()]
    assert len(sample) == 5 and sample[0] == ("u1", "t1", 10.0, 0.5, 1) and sample[2] == ("u2", "t3", 30.0, 0.9, 1)
    every = {(r.entity_label, r.entity): (r.n, r.frauds) for r in graph.fraud_rate_by_entity(spark, folder).collect()}
    assert every["Location", "rome"] == (2, 1) and every["CardType", "debit"] == (4, 2) and ("Location", "") not in every
    report = [(r.section, json.loads(r.detail)) for r in graph.graph_report(spark, folder).collect()]
    assert ("pick_transaction", {"tx": "t1"}) in report and len([s for s, _ in report if s == "knn_by_transaction"]) == 2  # t4 and t5 lack a card age
    assert next(d for s, d in report if s == "top_failed_transactions")["tx"] == "t1"


def test_embeddings(spark, folder):
    amount = {r.Transaction_ID: r.embedding[0] for r in graph.transaction_embeddings(spark, folder).collect()}
    assert {t: round(z, 9) for t, z in amount.items()} == {t: round((a - 30) / 200**0.5, 9) for t, a in zip(["t1", "t2", "t3", "t4", "t5"], [10, 20, 30, 40, 50])}
    for _ in range(2):  # the second export replaces the first
        export = {r.Transaction_ID: (r.emb_0, r.emb_5) for r in graph.export_embeddings(spark, folder).collect()}
    assert {t: e for t, (e, _) in export.items()} == amount and export["t4"][1] is None and export["t1"][1] == 0.0


def test_model_rows(spark, folder):
    features = {r.Transaction_ID: r for r in model.model_features(spark, folder).collect()}
    assert set(features) == {"t1", "t2", "t3", "t4"}  # the label 2 is none
    assert features["t4"].Location is None and features["t4"].Device_Type == "mobile" and features["t4"].Card_Age is None
    assert (features["t1"].Fraud_Label, features["t1"].Failed_Transaction_Count_7d, features["t1"].Hour) == (1, 4.0, 10.0)


def test_csv_lines_become_a_stored_clean_table(spark, tmp_path):
    lines = [
        ("a", 1, "Transaction_ID,Transaction_Amount,Timestamp,User_ID,Fraud_Label"), ("a", 2, 'X1,5,2024-01-01 00:00:00,"U,1",0'),
        ("b", 1, "Transaction_ID,Transaction_Amount,Timestamp,User_ID,Fraud_Label"), ("b", 2, "X1,6,2024-01-02 00:00:00,U2,1"), ("b", 3, "X2,0,2024-01-02 00:00:00,U2,1"),
        ("c", 1, "Fraud_Label,Timestamp,User_ID,Transaction_ID,Transaction_Amount"), ("c", 2, "0,2024-01-03 00:00:00,U3,X3,7"),
    ]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{tmp_path}/csv_lines.parquet")
    clean = etl.read_transactions(spark, str(tmp_path))
    assert rows(clean.select("Transaction_ID", "User_ID", "Transaction_Amount")) == [("X1", "U,1", "5"), ("X1", "U2", "6"), ("X2", "U2", "0"), ("X3", "U3", "7")]

"""Spark queries against the DuckDB statements that state what they return."""

import math

import duckdb
import pytest

from cardsleuth.plans import etl, explore, graph, model, reference_sql

CASES = {
    "parse_timestamps": etl.parse_timestamps,
    "dedup_latest": etl.dedup_latest,
    "coerce_numeric": etl.coerce_numeric,
    "reject_rows": etl.reject_rows,
    "accepted_rows": etl.accepted_rows,
    "normalize_text": etl.normalize_text,
    "clean_transactions": etl.clean_transactions,
    "stage_row_counts": etl.stage_row_counts,
    "user_aggregation": etl.user_aggregation,
    "missing_counts": etl.missing_counts,
    "flag_value_counts": etl.flag_value_counts,
    "class_balance": explore.class_balance,
    "top_fraud_locations": explore.top_fraud_locations,
    "card_type_by_label": explore.card_type_by_label,
    "fraud_rate_by_previous_fraud": explore.fraud_rate_by_previous_fraud,
    "fraud_rate_by_ip_flag": explore.fraud_rate_by_ip_flag,
    "ratio_box": explore.ratio_box,
    "risk_score_box": explore.risk_score_box,
    "failed_count_box": explore.failed_count_box,
    "roc_auc": model.roc_auc,
    "confusion_matrix": model.confusion_matrix,
    "top_users_by_fraud": graph.top_users_by_fraud,
    "fraud_rate_by_device": graph.fraud_rate_by_device,
    "counts_by_label": graph.counts_by_label,
    "top_failed_transactions": graph.top_failed_transactions,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("card_txn", "card_txn_legacy", "csv_lines", "txn_probe"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, duck, name):
    expected = duck.execute(getattr(reference_sql, name.upper())).fetchall()
    got = CASES[name](spark, small_dir).collect()
    assert _rows(got) == _rows(expected)


def test_odd_tables(spark, data_root):
    """The small table with nulls, repeated rows and repeated keys gives the same clean rows."""
    odd = f"{data_root}/odd"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW card_txn AS SELECT * FROM read_parquet('{odd}/card_txn.parquet')")
    for name in ("clean_transactions", "user_aggregation", "stage_row_counts", "reject_rows"):
        expected = con.execute(getattr(reference_sql, name.upper())).fetchall()
        assert _rows(CASES[name](spark, odd).collect()) == _rows(expected), name

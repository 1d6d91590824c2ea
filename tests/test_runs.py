"""Whole-stage jobs: what they store, and what they leave alone."""

import os

import pytest
from pyspark.sql import functions as F

from cardsleuth.functions.timestamps import parse_iso_utc
from cardsleuth.operators import cleaning
from cardsleuth.operators.cleaning import order_columns
from cardsleuth.operators.graph import RAW_ID, graph_transactions
from cardsleuth.operators.model import ForestParams
from cardsleuth.plans import etl, graph, model, run
from cardsleuth.plans.etl import etl_run, landed_transactions
from cardsleuth.session import work_dir
from cardsleuth.sources import versions


def _stored(folder: str) -> set[str]:
    return {f"{d}/{name}" for d, _, names in os.walk(folder.removeprefix("file:")) for name in names}


def test_times_end_with_the_text(spark):
    rows = [("2024-01-01T10:00:00Z",), ("2024-01-01T10:00:00Z\n",), ("2024-01-01 10:00:00\n",)]
    out = spark.createDataFrame(rows, "t string").select(parse_iso_utc(F.col("t")).isNull().alias("none")).collect()
    assert [r.none for r in out] == [False, True, True]


def test_derived_columns_have_fixed_places(spark):
    wide = spark.range(1).select(F.lit(1).alias("Hour"), F.lit(1).alias("Timestamp"), *(F.lit(1).alias(f"c{i}") for i in range(20)), F.lit(1).alias("Amount_to_Balance_Ratio"))
    columns = order_columns(wide).columns
    assert columns[5] == "Amount_to_Balance_Ratio" and columns[19] == "Hour" and "Timestamp" not in columns
    assert [c for c in columns if c[0] == "c"] == [f"c{i}" for i in range(20)]
    assert order_columns(wide.select("Hour", "c1", "c2")).columns == ["c1", "c2", "Hour"]


def test_a_stored_graph_is_left_alone(spark, small_dir):
    first = graph.graph_build(spark, small_dir).count()
    shared = work_dir(spark)
    before = _stored(shared)
    assert graph.graph_build(spark, small_dir).count() == first > 0
    assert _stored(shared) == before


def test_the_greatest_raw_id_gives_the_properties(spark):
    rows = [("tx1", "TX1", 1.0), ("tx1", "tx1", 2.0), ("tx1", None, 3.0), (None, "TX9", 4.0)]
    export = spark.createDataFrame(rows, f"Transaction_ID string, {RAW_ID} string, Transaction_Amount double")
    export = export.withColumns({f"emb_{i}": F.lit(0.0) for i in range(8)})
    assert [(r.Transaction_ID, r.Transaction_Amount) for r in graph_transactions(export).collect()] == [("tx1", 2.0)]


def test_the_whole_run_stores_the_same_graph(spark, small_dir, scratch_dir):
    """IDs that collide once case is ignored take their properties from the same row in both."""
    run.run_all(landed_transactions(spark, small_dir), scratch_dir, forest=ForestParams(num_trees=2, trees_per_fit=2, max_depth=3))
    stored = graph.stored_graph(spark, f"{scratch_dir}/graph")["transactions"].drop("embedding")
    expected = graph.graph_transactions(spark, small_dir).drop("embedding")
    assert stored.exceptAll(expected).isEmpty() and stored.count() == expected.count() > 0


def test_csv_files_through_every_stage(spark, small_dir, scratch_dir):
    """The tables written as CSV read back as they were, and the reports of every stage are stored."""
    raw = etl.read_transactions(spark, small_dir)
    odd = raw.withColumn("Merchant_Category", F.when(F.col("line_no") % 2 == 0, F.lit(' a,"b"\nÉ\t ')).otherwise(F.col("Merchant_Category")))  # made up
    few = ForestParams(num_trees=2, trees_per_fit=2, max_depth=3)
    rows = run.run_all(odd, scratch_dir, forest=few, order_cols=etl.CSV_ORDER, fmt="csv").collect()
    n = {(r.stage, r.measure): r.n for r in rows}
    assert n["etl", "raw"] == raw.count() and n["etl", "after_dedup"] == n["etl", "rejects"] + n["etl", "clean"] > 0
    assert n["graph", "report"] > 5 and {r.stage for r in rows} == {"etl", "graph", "explore", "model"}
    rejects = cleaning.reject_rows(cleaning.prepare(odd, etl.CSV_ORDER))
    stored = etl.read_output(spark, f"{scratch_dir}/etl", "rejects", rejects.schema)
    blank_as_null = lambda df: df.withColumns({c: F.nullif(c, F.lit("")) for c, t in df.dtypes if t == "string"})
    assert blank_as_null(stored).exceptAll(blank_as_null(rejects)).isEmpty() and stored.count() == n["etl", "rejects"]


def test_other_stages_run_without_the_graph(spark, small_dir, scratch_dir, monkeypatch):
    def fail(*_):
        raise OSError("no space for the graph")

    monkeypatch.setattr(run, "graph_stage", fail)
    few = ForestParams(num_trees=2, trees_per_fit=2, max_depth=3)
    assert {r.stage for r in run.run_all(landed_transactions(spark, small_dir), scratch_dir, forest=few).collect()} == {"etl", "explore", "model"}


def test_a_run_that_stops_changes_nothing(spark, small_dir, scratch_dir, monkeypatch):
    raw = landed_transactions(spark, small_dir)
    etl.run_etl(raw, scratch_dir)
    before = {t: etl.read_output(spark, scratch_dir, t).count() for t in etl.ETL_TABLES}

    def fail(*_):
        raise OSError("stopped")

    monkeypatch.setattr(etl.aggregates, "user_aggregation", fail)
    with pytest.raises(OSError):
        etl.run_etl(raw.limit(10), scratch_dir)
    assert {t: etl.read_output(spark, scratch_dir, t).count() for t in etl.ETL_TABLES} == before
    stages = {r.stage: r.n for r in etl.read_output(spark, scratch_dir, "stage_counts").collect()}
    assert stages == {r.stage: r.n for r in etl.stage_row_counts(spark, small_dir).collect()}


def test_earlier_results_stay_readable(spark, small_dir):
    first = etl_run(spark, small_dir)
    assert etl_run(spark, small_dir).count() == first.count() > 0


def test_evaluation_is_stored_and_training_rows_are_bounded(spark, small_dir, scratch_dir):
    small = dict(num_trees=10, trees_per_fit=5, max_depth=6)
    clean = model.reloaded_clean(spark, small_dir)
    whole = model.fit_fraud_model(clean, ForestParams(**small))
    bounded = model.fit_fraud_model(clean, ForestParams(**small, max_training_rows=200))
    assert bounded.forest.nodes.count() < 0.5 * whole.forest.nodes.count()
    for _ in range(2):  # the second report replaces the first
        model.write_evaluation(model.evaluation(whole), scratch_dir)
    number, content = versions.current(spark, scratch_dir)
    assert number == 1
    read = {name: versions.read_current(spark, scratch_dir, name) for name in content["tables"]}
    assert set(read) == {"roc_auc", "confusion_matrix", "classification_report", "top_feature_importances", "grouped_feature_importances"}
    tested = whole.rows.where("is_test").count()
    assert read["confusion_matrix"].agg(F.sum(read["confusion_matrix"].columns[-1])).first()[0] == tested
    assert read["top_feature_importances"].count() == 20
    assert abs(read["grouped_feature_importances"].agg(F.sum("importance")).first()[0] - 1) < 1e-9

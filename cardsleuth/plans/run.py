"""The whole application in one job: ETL, the optional graph stage, exploration and the model.

Stages communicate through stored tables, as they would across separate runs: the ETL writes the
clean table, the later stages read it back (blank text becomes missing), and the graph is stored
once. The result summarises what each stage produced; the reports themselves are stored beside it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsleuth.operators import model as model_ops
from cardsleuth.operators.graph import RAW_ID
from cardsleuth.plans import etl
from cardsleuth.plans import explore as explore_plan
from cardsleuth.plans import graph as graph_plan
from cardsleuth.plans import model as model_plan
from cardsleuth.schema import LANDING_ORDER
from cardsleuth.session import work_dir
from cardsleuth.sources import store, versions


def _sizes(stage: str, tables: dict[str, DataFrame]) -> list[tuple]:
    return [(stage, name, df.count(), None) for name, df in tables.items()]


def graph_stage(clean: DataFrame, out_dir: str) -> list[tuple]:
    """Store the graph and its demonstration report; sizes of both."""
    graph_plan.build_graph(clean, f"{out_dir}/graph")
    tables = graph_plan.stored_graph(clean.sparkSession, f"{out_dir}/graph")
    return _sizes("graph", tables | {"report": _report(graph_plan.graph_report_from(tables), out_dir, "graph_report")})


def _report(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Store a report as the current one of its name."""
    path = versions.new_run(f"{out_dir}/{name}")
    store.write_table(df.coalesce(1), path)
    versions.publish_tables(df.sparkSession, f"{out_dir}/{name}", {name: path})
    return df.sparkSession.read.parquet(path)


def run_all(
    raw: DataFrame,
    out_dir: str,
    with_graph: bool = True,
    forest: model_ops.ForestParams | None = None,
    fitted: model_plan.FraudModel | None = None,
    order_cols: Sequence[str] = LANDING_ORDER,
    fmt: str = "parquet",
) -> DataFrame:
    """Run every stage over ``raw`` with outputs under ``out_dir``; returns (stage, measure, n, score).

    ``order_cols`` is the input order of ``raw`` and ``fmt`` the format of the ETL's tables. The later stages
    run even if the graph stage fails; its error is logged. ``fitted`` reuses a model already fitted on the
    same data instead of fitting again.
    """
    spark = raw.sparkSession
    with_raw_id = store.reload_clean(etl.run_etl(raw, f"{out_dir}/etl", order_cols, fmt, raw_id_col=RAW_ID))
    clean = with_raw_id.drop(RAW_ID)
    counts = etl.read_output(spark, f"{out_dir}/etl", "stage_counts", "stage string, n long")
    users = etl.read_output(spark, f"{out_dir}/etl", "user_aggregation")
    summary = [("etl", r["stage"], r["n"], None) for r in counts.collect()] + _sizes("etl", {"users": users})
    if with_graph:
        try:
            summary += graph_stage(with_raw_id, out_dir)
        except Exception:
            logging.getLogger(__name__).exception("The graph stage failed; the other stages go on.")
    report = _report(explore_plan.explore_report_from(clean), out_dir, "explore_report")
    summary += [("explore", r["figure"], r["count"], None) for r in report.groupBy("figure").count().collect()]
    fitted = fitted or model_plan.fit_fraud_model(clean, forest)
    model_plan.write_evaluation(model_plan.evaluation(fitted), f"{out_dir}/model")
    summary += [("model", r["metric"], None, r["value"]) for r in model_plan.read_metrics(spark, f"{out_dir}/model").collect()]
    return spark.createDataFrame(summary, "stage string, measure string, n long, score double")


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the landed table; the forest is the stored fit for this input, if any."""
    fitted = model_plan.fitted_model(spark, data_dir)
    location = work_dir(spark, "full_run", data_dir, etl.landed_version(spark, data_dir, "card_txn"))
    return run_all(etl.landed_transactions(spark, data_dir), location, fitted=fitted)


def full_run_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages from CSV export files on, with the cleaned tables written as CSV."""
    location = work_dir(spark, "full_run_from_csv", data_dir, etl.landed_version(spark, data_dir, "csv_lines"))
    return run_all(etl.read_transactions(spark, data_dir), location, order_cols=etl.CSV_ORDER, fmt="csv")

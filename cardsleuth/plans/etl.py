"""Batch ETL over landed tables: cleaning steps, profiles and the stored clean/reject/user tables.

Every function here takes a session and the folder holding the landed Parquet tables, and
returns a DataFrame; ``run_etl`` is the reusable core that stores the outputs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardsleuth.functions.timestamps import parse_iso_utc
from cardsleuth.operators import aggregates, cleaning, profiling, restatements
from cardsleuth.operators.history import user_history, version_history
from cardsleuth.schema import LANDING_ORDER
from cardsleuth.session import new_folder, stored_table, work_dir
from cardsleuth.sources import landed, store, versions
from cardsleuth.sources.csv_export import read_csv_lines, read_transactions_csv

CSV_ORDER = ["file_name", "line_no"]
ETL_TABLES = ("clean_transactions", "rejects", "user_aggregation", "stage_counts")


def landed_transactions(spark: SparkSession, data_dir: str, table: str = "card_txn") -> DataFrame:
    """Landed records with missing tokens as null."""
    return landed.read_landed(spark, landed.table_path(data_dir, table))


def landed_version(spark: SparkSession, data_dir: str, table: str) -> str:
    """Names the state of a landed table, for results that are built from it once."""
    return landed.table_version(spark, landed.table_path(data_dir, table))


def observed_versions(raw: DataFrame, order_cols: Sequence[str]) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """The stored typed table (latest versions), and the row counts of each cleaning stage gathered meanwhile."""
    arrived, kept = Observation(), Observation()
    time = F.col("Timestamp")
    timed = raw.withColumn("Timestamp", parse_iso_utc(time)).observe(
        arrived, F.count(F.lit(1)).alias("raw"), F.count_if(time.isNull()).alias("bad_timestamp")
    )
    typed = cleaning.dedup_latest(cleaning.coerce_numeric(timed.where(time.isNotNull())), order_cols=order_cols)
    rejected = cleaning.reject_condition(typed)
    stored = stored_table(typed.observe(
        kept, F.count(F.lit(1)).alias("after_dedup"), F.count_if(rejected).alias("rejects"), F.count_if(~rejected).alias("clean")
    ))
    return stored, lambda: arrived.get | kept.get


def run_etl(
    raw: DataFrame,
    output_dir: str,
    order_cols: Sequence[str] = LANDING_ORDER,
    fmt: str = "parquet",
    raw_id_col: str | None = None,
) -> DataFrame:
    """Clean ``raw`` and store the tables ``ETL_TABLES`` under ``output_dir``. Returns the stored clean table.

    The typed, deduplicated table is stored first, so that the outputs share one shuffle and the rows of each
    cleaning stage are counted on the way (``stage_counts``). Every run writes a folder of its own, and all its
    tables become current in one step: ``read_output`` never sees two runs mixed or a run that stopped
    part-way. With ``raw_id_col`` the clean table ends with the raw Transaction_ID under that name, which the
    graph needs.
    """
    spark = raw.sparkSession
    typed, counts = observed_versions(raw, order_cols)
    clean_plan = cleaning.finish_clean(cleaning.accepted_rows(typed), raw_id_col=raw_id_col)
    run = versions.new_run(output_dir)
    paths = {name: f"{run}/{name}" for name in ETL_TABLES}
    store.write_table(cleaning.reject_rows(typed), paths["rejects"], fmt)
    store.write_table(clean_plan, paths["clean_transactions"], fmt)
    clean = store.read_table(spark, paths["clean_transactions"], fmt, schema=clean_plan.schema)
    store.write_table(aggregates.user_aggregation(clean), paths["user_aggregation"], fmt)
    store.write_table(spark.createDataFrame(list(counts().items()), "stage string, n long").coalesce(1), paths["stage_counts"], fmt)
    versions.publish_tables(spark, output_dir, paths, fmt)
    return clean


def read_output(spark: SparkSession, output_dir: str, table: str, schema=None) -> DataFrame:
    """One of the ``ETL_TABLES`` of the last complete run under ``output_dir``."""
    return versions.read_current(spark, output_dir, table, schema)


# Query functions over the landed tables ---------------------------------------------------


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions_csv(read_csv_lines(spark, landed.table_path(data_dir, "csv_lines")))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_timestamps(landed_transactions(spark, data_dir))


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedup_latest(cleaning.parse_timestamps(landed_transactions(spark, data_dir)))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.prepare(landed_transactions(spark, data_dir))


def reject_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.reject_rows(cleaning.prepare(landed_transactions(spark, data_dir)))


def accepted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.accepted_rows(cleaning.prepare(landed_transactions(spark, data_dir)))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_text(accepted_rows(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(landed_transactions(spark, data_dir))


def user_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.user_aggregation(normalize_text(spark, data_dir))


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of a transaction that was ever in force, with the time it was replaced."""
    return version_history(parse_timestamps(spark, data_dir))


def user_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count and seven-day average from each user's own history, beside the stated ones."""
    stated = ["Transaction_ID", "User_ID", "Timestamp", "Daily_Transaction_Count", "Avg_Transaction_Amount_7d"]
    rows = stored_table(normalize_text(spark, data_dir).select(*stated, "Transaction_Amount"))
    return user_history(rows).select(*stated, "daily_count", "avg_amount_7d")


def legacy_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(landed_transactions(spark, data_dir, "card_txn_legacy"))


def combined_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and older exports cleaned as one input; columns a table lacks are null."""
    current = landed_transactions(spark, data_dir)
    legacy = landed_transactions(spark, data_dir, "card_txn_legacy")
    both = current.unionByName(legacy, allowMissingColumns=True)
    return cleaning.clean_transactions(both)


def reloaded_clean(spark: SparkSession, data_dir: str, raw_id_col: str | None = None) -> DataFrame:
    """The clean table as the later stages read it back (blank text missing), computed in-plan."""
    return store.reload_clean(cleaning.clean_transactions(landed_transactions(spark, data_dir), raw_id_col=raw_id_col))


def etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL over the landed table; its outputs last under the shared folder, one current run for each data folder."""
    return run_etl(landed_transactions(spark, data_dir), work_dir(spark, "etl_run", data_dir))


def etl_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_transactions(spark, data_dir)
    return run_etl(raw, work_dir(spark, "etl_from_csv", data_dir), order_cols=CSV_ORDER)


def read_clean_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL, then reload its stored clean table."""
    out = new_folder(spark, "etl_run")
    run_etl(landed_transactions(spark, data_dir), out)
    return store.reload_clean(read_output(spark, out, "clean_transactions"))


def restated_daily_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's transaction count, amount and frauds changed as late rows and corrections arrived."""
    return restatements.restated_daily_figures(cleaning.coerce_numeric(parse_timestamps(spark, data_dir)))


# Profiles -----------------------------------------------------------------------------------


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_counts(landed.read_landed(spark, landed.table_path(data_dir, "card_txn"), tokens_as_null=False))


def flag_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.flag_value_counts(landed_transactions(spark, data_dir))


def numeric_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_null_counts(coerce_numeric(spark, data_dir))


def blank_string_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.blank_string_counts(accepted_rows(spark, data_dir))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.stage_row_counts(landed_transactions(spark, data_dir))

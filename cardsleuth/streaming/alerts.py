"""Fraud alerts for transactions as they arrive, from a stored model.

Each micro-batch is scored row by row, and the rows above the threshold go to ``alerts/batch_id=N``, which a
replayed batch overwrites. A transaction's alert is the first of its versions to arrive among all of these,
so neither later versions nor repeated deliveries raise another one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsleuth.functions.text import with_missing_as_null
from cardsleuth.operators import cleaning
from cardsleuth.schema import LABEL_COLUMN
from cardsleuth.sources import store

ARRIVAL = ("received_at", "source_file", "source_line")
ALERT = ("Transaction_ID", "User_ID", "Transaction_Amount", "source_file", "source_line", "received_at")


def valid_arrivals(landed: DataFrame) -> DataFrame:
    """Clean values of every valid row, whatever other versions there are; ``alert`` keeps those as written.

    Labels come later than transactions, so a row without one is valid here.
    """
    typed = cleaning.coerce_numeric(cleaning.parse_timestamps(with_missing_as_null(landed.drop(LABEL_COLUMN))))
    accepted = cleaning.accepted_rows(typed).withColumn("alert", F.struct(*ALERT))
    return store.reload_clean(cleaning.finish_clean(accepted))


def first_alerts(alerts: DataFrame) -> DataFrame:
    """The first alert of each transaction, in the order of arrival."""
    first = alerts.groupBy("Transaction_ID").agg(F.min_by(F.struct("*"), F.struct(*ARRIVAL)).alias("first"))
    return first.select("first.*")


def start_fraud_alerts(stream: DataFrame, score: Callable[[DataFrame], DataFrame], out_dir: str, threshold: float = 0.5, available_now: bool = True):
    """``score`` returns the columns ``alert`` and ``probability`` for clean rows."""

    def judge(batch: DataFrame, batch_id: int) -> None:
        hits = score(valid_arrivals(batch)).where(F.col("probability") > threshold).select("alert.*", "probability")
        store.write_table(first_alerts(hits), f"{out_dir}/alerts/batch_id={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(judge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return first_alerts(spark.read.parquet(f"{out_dir}/alerts").drop("batch_id"))

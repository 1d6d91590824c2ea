"""How the figures of past days changed as late transactions and corrected versions arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsleuth.operators import cleaning
from cardsleuth.operators.history import version_history
from cardsleuth.session import stored_table


def utc_date(time: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def restated_daily_figures(parsed: DataFrame) -> DataFrame:
    """Count, amount and frauds of each ``event_date`` as known at the end of each day that changed them.

    ``parsed`` holds landed rows with parsed times and numbers. A version counts from the day it arrived
    until the day another replaced it, if it passes the validity rules; one replaced on the day it arrived
    was never part of a day's final figures.

    Versions are first summed by the days between which they counted. Only these sums, a few for each date, are
    stored and looked through for each change, so no figure is reached by subtraction.
    """
    versions = cleaning.accepted_rows(version_history(parsed)).select(
        utc_date("Timestamp").alias("event_date"),
        utc_date("received_at").alias("since"),
        utc_date("superseded_at").alias("until"),
        "Transaction_Amount",
        (F.col("Fraud_Label") == 1).alias("fraud"),
    )
    spans = stored_table(versions.where("until is null or until > since").groupBy("event_date", "since", "until").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Transaction_Amount").alias("amount"), F.count_if("fraud").alias("frauds")
    ))
    changes = spans.select("event_date", F.explode(F.array("since", "until")).alias("known_on")).where("known_on is not null").distinct()
    counted = F.expr("since <= known_on and (until is null or until > known_on)")
    figure = lambda name, none: F.coalesce(F.sum(F.when(counted, F.col(name))), F.lit(none)).alias(name)
    return changes.join(spans, "event_date").groupBy("event_date", "known_on").agg(figure("n", 0), figure("amount", 0.0), figure("frauds", 0))

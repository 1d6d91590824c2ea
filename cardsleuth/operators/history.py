"""What was known of a transaction at any time, and what its user had done before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsleuth.schema import LANDING_ORDER

DAY = 86_400_000_000  # microseconds


def version_history(
    parsed: DataFrame,
    id_col: str = "Transaction_ID",
    ts_col: str = "Timestamp",
    received_col: str = "received_at",
    order_cols: Sequence[str] = LANDING_ORDER,
) -> DataFrame:
    """Every version that was ever the latest of its ID, with ``superseded_at``, when it was replaced.

    Versions are compared as in ``dedup_latest``. One that arrives after a better one, or at the same
    time, was never in force and is left out, as are copies and rows without an ID.
    """
    version = F.struct(ts_col, *order_cols)
    arrival = Window.partitionBy(id_col).orderBy(F.col(received_col), *[F.col(c).desc() for c in (ts_col, *order_cols)])
    earlier = F.max(version).over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    known = parsed.where(F.col(id_col).isNotNull()).withColumn("_earlier", earlier)
    in_force = known.where(F.col("_earlier").isNull() | (version > F.col("_earlier"))).drop("_earlier")
    following = Window.partitionBy(id_col).orderBy(received_col)
    return in_force.withColumn("superseded_at", F.lead(received_col).over(following))


def user_history(rows: DataFrame, user_col: str = "User_ID", ts_col: str = "Timestamp", amount_col: str = "Transaction_Amount") -> DataFrame:
    """``rows`` plus ``daily_count`` and ``avg_amount_7d``, from the user's own transactions.

    ``daily_count`` counts those of the same UTC date up to the row's time, which is included;
    ``avg_amount_7d`` averages those of the 168 hours before it, null if there are none.

    A user's transactions are first summed per instant, then handled day by day, so a user with very
    many of them does not meet in one task. The 168 hours are the day so far, six whole days, and the
    rest of the day a week ago, which is moved forward to lie beside the current one. Each is a running
    sum: no frame is read again for every row, and nothing is subtracted.
    """
    at = F.unix_micros(ts_col)
    instants = rows.groupBy(F.col(user_col).alias("user"), at.alias("at")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(amount_col).alias("amount")
    )
    day = (F.col("at") - F.pmod("at", F.lit(DAY))).alias("day")
    none = F.lit(None)
    now = instants.select("user", "at", "n", "amount", none.cast("long").alias("past_n"), none.cast("double").alias("past_amount"))
    week_ago = instants.select(
        "user", (F.col("at") + 7 * DAY).alias("at"), none.cast("long").alias("n"), none.cast("double").alias("amount"),
        F.col("n").alias("past_n"), F.col("amount").alias("past_amount"),
    )
    beside = now.unionByName(week_ago).select("*", day)
    one_day = Window.partitionBy("user", "day")
    so_far = one_day.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = one_day.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    onward = one_day.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = beside.select(
        "user", "at", "day", "n", F.sum("n").over(so_far).alias("daily_count"),
        F.sum("n").over(before).alias("n_today"), F.sum("amount").over(before).alias("amount_today"),
        F.sum("past_n").over(onward).alias("n_past"), F.sum("past_amount").over(onward).alias("amount_past"),
    ).where("n is not null")

    days = instants.select("*", day).groupBy("user", "day").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    six_days = Window.partitionBy("user").orderBy("day").rangeBetween(-6 * DAY, -DAY)
    whole = days.select("user", "day", F.sum("n").over(six_days).alias("n_whole"), F.sum("amount").over(six_days).alias("amount_whole"))

    total = lambda kind: sum((F.coalesce(f"{kind}_{part}", F.lit(0)) for part in ("today", "past", "whole")), F.lit(0))
    figures = within.join(whole, ["user", "day"]).select(
        "user", "at", "daily_count", F.try_divide(total("amount"), total("n")).alias("avg_amount_7d")
    )
    joined = rows.join(figures, (rows[user_col] == figures["user"]) & (F.unix_micros(rows[ts_col]) == figures["at"]))
    return joined.drop("user", "at")

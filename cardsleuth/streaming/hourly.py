"""Hourly event-time counts of landed transactions, on-time and late rows kept apart.

Files may arrive in any order and lines may be delivered twice, in the same or in later batches. Each
micro-batch therefore adds its lines, reduced to what is counted, to ``lines/batch_id=N``, and counts
the landing files that it touched anew from all their lines so far, each line once. The counts go to
``counts/batch_id=N`` (both are overwritten on replay), and the result sums the latest counts of every
landing file. Nothing depends on a watermark, so no row is ever dropped for being late. A row is on
time when it arrived at most ``grace`` after the end of its hour; late rows are counted, never merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsleuth.functions.numbers import parse_whole
from cardsleuth.functions.text import with_missing_as_null
from cardsleuth.functions.timestamps import parse_iso_utc
from cardsleuth.sources import store
from cardsleuth.sources.keyed import bucket_count

LINE = ["source_file", "source_line"]


def counted_lines(landed: DataFrame, grace_hours: int = 24) -> DataFrame:
    """Per line with a parsable time: its UTC hour, whether it was on time, and whether it was fraud."""
    rows = with_missing_as_null(landed).withColumn("_ts", parse_iso_utc(F.col("Timestamp"))).where(F.col("_ts").isNotNull())
    start = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("_ts")) / 3600) * 3600)
    on_time = F.col("received_at") <= start + F.expr(f"INTERVAL {int(grace_hours) + 1} HOURS")
    fraud = F.coalesce(parse_whole(F.col("Fraud_Label")) == 1, F.lit(False))
    return rows.select(*LINE, start.alias("window_start"), on_time.alias("on_time"), fraud.alias("fraud"))


def count_files(lines: DataFrame) -> DataFrame:
    """Per landing file and hour: on-time and late lines and on-time frauds, repeated lines once.

    Hardly any lines are equal, so they are dealt to small parts first, each of which one task holds to compare them.
    """
    parts = bucket_count(lines.sparkSession, lines.count())
    return lines.repartition(parts, *LINE).dropDuplicates(LINE).groupBy("source_file", "window_start").agg(
        F.count_if("on_time").alias("n_on_time"),
        F.count_if(~F.col("on_time")).alias("n_late"),
        F.count_if(F.col("on_time") & F.col("fraud")).alias("frauds_on_time"),
    )


def start_hourly_counts(stream: DataFrame, out_dir: str, grace_hours: int = 24, available_now: bool = True):
    def count_batch(batch: DataFrame, batch_id: int) -> None:
        own = f"{out_dir}/lines/batch_id={batch_id}"
        store.write_table(counted_lines(batch, grace_hours), own)
        spark = batch.sparkSession
        touched = spark.read.parquet(own).select("source_file").distinct()
        lines = spark.read.parquet(f"{out_dir}/lines").drop("batch_id").join(touched, "source_file", "left_semi")
        store.write_table(count_files(lines), f"{out_dir}/counts/batch_id={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(count_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = spark.read.parquet(f"{out_dir}/counts")
    latest = counts.groupBy("source_file").agg(F.max("batch_id").alias("batch_id"))
    return counts.join(latest, ["source_file", "batch_id"]).groupBy("window_start").agg(
        F.sum("n_on_time").alias("n_on_time"), F.sum("n_late").alias("n_late"), F.sum("frauds_on_time").alias("frauds_on_time"),
    ).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "n_on_time", "n_late", "frauds_on_time"
    )

"""CSV export files delivered as text lines: one row per line, header on line 1 of each file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsleuth.functions.text import null_if_missing

# Comma-separated fields; a quoted field may hold commas, and "" inside it stands for one quote.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    from cardsleuth.sources.landed import spread

    return spread(spark.read.parquet(path))


def read_transactions_csv(
    lines: DataFrame,
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    line_col: str = "line",
) -> DataFrame:
    """Parse CSV files held as lines into one string row per record.

    Line 1 of each file names its columns; every later line is one record. Fields equal to a
    missing-value token become null; other values are kept exactly as written. Files may order
    their columns differently: each file's fields are mapped by its own header. The output has
    the header columns (first layout's order, then new names) plus the file name and line number.

    Most files share one header, so records are joined only with the files that have another one: mostly none
    or few, which Spark broadcasts. A file without a line 1 is read by the header that most files have.
    """
    commas = F.length(line_col) - F.length(F.replace(F.col(line_col), F.lit(","), F.lit("")))
    headers = lines.where(F.col(line_no_col) == 1)
    width = (headers.agg(F.max(commas)).first()[0] or 0) + 1

    parsed = F.from_csv(F.col(line_col), ", ".join(f"_c{i} STRING" for i in range(width)), CSV_OPTIONS)
    # Inside a function of its one result, so that a line is parsed once and not once per field.
    fields = F.get(F.transform(F.array(parsed), lambda f: F.array(*(f[f"_c{i}"] for i in range(width)))), F.lit(0))
    named = headers.select(file_col, line_col, fields.alias("_names"))
    places = named.select(line_col, F.posexplode("_names").alias("_at", "_name")).where(F.col("_name").isNotNull())
    first = places.groupBy("_name").agg(F.min(F.struct(line_col, "_at")).alias("_first")).orderBy("_first").collect()
    usual = named.groupBy("_names").count().orderBy(F.desc("count"), "_names").first()
    records = lines.where(F.col(line_no_col) > 1)
    if usual is None:
        return records.select(file_col, line_no_col).limit(0)
    usual_names = F.array(*(F.lit(name) for name in usual["_names"]))
    unusual = named.where(~F.col("_names").eqNullSafe(usual_names)).select(file_col, F.col("_names").alias("_own"))
    if not unusual.isEmpty():
        records = records.join(unusual, file_col, "left").withColumn("_names", F.coalesce("_own", usual_names))
    else:
        records = records.withColumn("_names", usual_names)
    values = records.select(file_col, line_no_col, "_names", fields.alias("_values"))
    value = lambda name: F.get("_values", F.array_position("_names", F.lit(name)).cast("int") - 1)
    return values.select(*(null_if_missing(value(r["_name"])).alias(r["_name"]) for r in first), file_col, line_no_col)


# Input order of records read from CSV files: file, block of the file, position in the split.
FILE_ORDER = ["file_name", "file_block", "row_in_split"]


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV export files (one record per line) as strings, tokens null.

    Adds ``FILE_ORDER`` columns, the input order that deduplication needs: the file path, the
    start of the file block, and the record's position in its split, all captured at the scan
    before any shuffle. Files are split normally; ``multiLine`` is not used, so large files stay
    splittable.
    """
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("header", "true")
        .option("inferSchema", "false")
        .csv(path)
    )
    cols = df.columns
    return df.select(
        *[null_if_missing(F.col(c)).alias(c) for c in cols],
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("file_block"),
        (F.monotonically_increasing_id() % F.lit(1 << 33)).alias("row_in_split"),
    )

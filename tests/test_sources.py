from cardsleuth.plans import etl
from cardsleuth.sources.csv_export import read_transactions_csv
from cardsleuth.sources.store import write_table
from tests.helpers import landed


def lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_csv_quotes_tokens_and_per_file_headers(spark):
    header = "Transaction_ID,User_ID,Location"
    other = "Location,Transaction_ID,User_ID"
    # Export lines made up for the test, with a quoted comma and doubled quotes.
    df = lines(spark, [
        ("a.csv", 1, header),
        ("a.csv", 2, 'T1,U1,"x ""y"", z"'),
        ("a.csv", 3, "T2,,NA"),
        ("b.csv", 1, other),
        ("b.csv", 2, " Paris ,T3,U3"),
    ])
    out = {r["Transaction_ID"]: r for r in read_transactions_csv(df).collect()}
    assert out["T1"]["Location"] == 'x "y", z' and out["T1"]["line_no"] == 2
    assert out["T2"]["User_ID"] is None and out["T2"]["Location"] is None
    assert out["T3"]["Location"] == " Paris " and out["T3"]["file_name"] == "b.csv"


def test_read_transactions_law(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/csv_lines.parquet")
    files = raw.select("file_name").distinct().count()
    out = etl.read_transactions(spark, small_dir)
    assert out.count() == raw.count() - files
    assert out.columns[-2:] == ["file_name", "line_no"] and len(out.columns) == 23


def test_etl_run_outputs_and_rerun(spark, small_dir, scratch_dir):
    raw = etl.landed_transactions(spark, small_dir)
    first = etl.run_etl(raw, scratch_dir)
    n = first.count()
    again = etl.run_etl(raw, scratch_dir)
    assert again.count() == n == etl.clean_transactions(spark, small_dir).count()
    rejects = etl.read_output(spark, scratch_dir, "rejects").count()
    assert rejects == etl.reject_rows(spark, small_dir).count()
    users = etl.read_output(spark, scratch_dir, "user_aggregation")
    assert users.groupBy().sum("Total_Transactions").first()[0] == n
    assert etl.read_output(spark, scratch_dir, "clean_transactions").count() == n


def test_csv_output_keeps_text(spark, scratch_dir):
    df = landed(spark, [{"Location": "  two spaces ", "Merchant_Category": ""}]).select("Location", "Merchant_Category")
    write_table(df, f"{scratch_dir}/t", fmt="csv")
    text = [r["value"] for r in spark.read.text(f"{scratch_dir}/t").collect()]
    assert "Location,Merchant_Category" in text and '  two spaces ,""' in text


def test_csv_files_round_trip_and_order(spark, small_dir, scratch_dir):
    from pyspark.sql import functions as F

    from cardsleuth.operators import cleaning
    from cardsleuth.sources.csv_export import FILE_ORDER, read_csv_files

    lines = spark.read.parquet(f"{small_dir}/csv_lines.parquet")
    first = lines.select("file_name").orderBy("file_name").first()["file_name"]
    text = [r["line"] for r in lines.where(F.col("file_name") == first).orderBy("line_no").collect()]
    with open(f"{scratch_dir}/export.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join(text) + "\n")
    from_files = read_csv_files(spark, f"{scratch_dir}/export.csv")
    from_lines = etl.read_transactions(spark, small_dir).where(F.col("file_name") == first)
    cols = [c for c in from_lines.columns if c not in ("file_name", "line_no")]
    assert sorted(map(tuple, from_files.select(*cols).collect()), key=repr) == sorted(map(tuple, from_lines.select(*cols).collect()), key=repr)
    ordered = [r["Transaction_ID"] for r in from_files.orderBy(*FILE_ORDER).collect()]
    assert ordered == [r["Transaction_ID"] for r in from_lines.orderBy("line_no").collect()]
    clean = cleaning.clean_transactions(from_files, order_cols=FILE_ORDER)
    assert clean.count() == cleaning.clean_transactions(from_lines, order_cols=["file_name", "line_no"]).count()


def test_legacy_and_combined_laws(spark, small_dir):
    from pyspark.sql import functions as F

    legacy = etl.legacy_clean_transactions(spark, small_dir)
    assert "Amount_to_Balance_Ratio" not in legacy.columns and legacy.columns.index("Hour") == 19
    assert legacy.columns[18] == "Merchant_Note"
    combined = etl.combined_clean_transactions(spark, small_dir)
    current = etl.clean_transactions(spark, small_dir)
    assert combined.columns == current.columns + ["Merchant_Note"]
    expected = current.withColumn("Merchant_Note", F.lit(None).cast("string")).unionByName(
        legacy.withColumn("Account_Balance", F.lit(None).cast("double"))
        .withColumn("Risk_Score", F.lit(None).cast("double"))
        .withColumn("Amount_to_Balance_Ratio", F.lit(0.0)),
    ).select(*combined.columns)
    assert sorted(map(tuple, combined.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_roundtrip_turns_blank_text_missing(spark, small_dir):
    from pyspark.sql import functions as F

    reloaded = etl.read_clean_roundtrip(spark, small_dir)
    clean = etl.clean_transactions(spark, small_dir)
    assert reloaded.count() == clean.count() and reloaded.columns == clean.columns
    assert reloaded.where(F.col("Location") == "").count() == 0
    blanks = clean.where(F.col("Location") == "").count()
    assert reloaded.where(F.col("Location").isNull()).count() == clean.where(F.col("Location").isNull()).count() + blanks

from pyspark.sql import functions as F

from cardsleuth.functions.numbers import parse_decimal
from cardsleuth.functions.text import with_missing_as_null
from cardsleuth.operators import aggregates, cleaning, profiling
from cardsleuth.sources.store import reload_clean
from tests.helpers import landed


def clean_rows(spark, rows):
    raw = with_missing_as_null(landed(spark, rows))
    return {r["source_line"]: r for r in cleaning.clean_transactions(raw).collect()}


def test_valid_row_gets_hour_and_ratio(spark):
    out = clean_rows(spark, [{}])
    row = out[2]
    assert row["Hour"] == 10 and abs(row["Amount_to_Balance_Ratio"] - 0.1) < 1e-12
    assert row["Transaction_ID"] == "tx1"


def test_clean_column_order(spark):
    clean = cleaning.clean_transactions(with_missing_as_null(landed(spark, [{}])))
    assert clean.columns[5] == "Amount_to_Balance_Ratio" and clean.columns[19] == "Hour"
    assert "Timestamp" not in clean.columns and clean.columns[-3:] == ["source_file", "source_line", "received_at"]


def test_timestamp_forms(spark):
    rows = [
        {"Transaction_ID": "A", "Timestamp": "2024-01-01T23:30:00+02:00"},
        {"Transaction_ID": "B", "Timestamp": "nope"},
        {"Transaction_ID": "C", "Timestamp": None},
        {"Transaction_ID": "D", "Timestamp": "01/02/2024 10:00"},
        {"Transaction_ID": "E", "Timestamp": "2024-02-30 10:00:00"},
        {"Transaction_ID": "F", "Timestamp": "2024-01-01T05:00:00Z"},
        {"Transaction_ID": "G", "Timestamp": "2024-01-01 05:00:00.123456"},
        {"Transaction_ID": "H", "Timestamp": "12:30:00"},
    ]
    out = {r["Transaction_ID"]: r["Hour"] for r in clean_rows(spark, rows).values()}
    assert out == {"a": 21, "f": 5, "g": 5}


def test_parse_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = clean_rows(spark, [{"Timestamp": "2024-01-01 10:00:00"}])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert out[2]["Hour"] == 10


def test_dedup_latest_and_ties(spark):
    rows = [
        {"Transaction_ID": "T1", "Timestamp": "2024-01-01 11:00:00", "Transaction_Amount": "11"},
        {"Transaction_ID": "T1", "Timestamp": "2024-01-01 10:00:00", "Transaction_Amount": "10"},
        {"Transaction_ID": "T2", "Transaction_Amount": "1"},
        {"Transaction_ID": "T2", "Transaction_Amount": "2"},
        {"Transaction_ID": "T3"},
        {"Transaction_ID": "T3", "Timestamp": "bad"},
    ]
    out = {r["Transaction_ID"]: r["Transaction_Amount"] for r in clean_rows(spark, rows).values()}
    assert out == {"t1": 11.0, "t2": 2.0, "t3": 100.0}


def test_invalid_latest_hides_valid_older_and_null_ids_form_one_group(spark):
    rows = [
        {"Transaction_ID": "T1", "Timestamp": "2024-01-01 10:00:00"},
        {"Transaction_ID": "T1", "Timestamp": "2024-01-01 11:00:00", "Transaction_Amount": "-1"},
        {"Transaction_ID": None},
        {"Transaction_ID": "NA"},
    ]
    raw = with_missing_as_null(landed(spark, rows))
    typed = cleaning.prepare(raw)
    assert cleaning.accepted_rows(typed).count() == 0
    assert cleaning.reject_rows(typed).count() == 2


def test_reject_rules(spark):
    cases = {
        "a0": {"Transaction_Amount": "0"},
        "a1": {"Transaction_Amount": "-5"},
        "a2": {"Transaction_Amount": "abc"},
        "a3": {"Transaction_Amount": "1d"},
        "a4": {"Transaction_Amount": "NaN"},
        "a5": {"Transaction_Amount": None},
        "u": {"User_ID": None},
        "l": {"Fraud_Label": None},
        "l2": {"Fraud_Label": "yes"},
    }
    for col in ["Daily_Transaction_Count", "Avg_Transaction_Amount_7d", "Failed_Transaction_Count_7d", "Card_Age", "Transaction_Distance"]:
        cases[f"{col}-neg"] = {col: "-1"}
        cases[f"{col}-zero"] = {col: "0"}
        cases[f"{col}-null"] = {col: None}
    rows = [{**v, "Transaction_ID": k} for k, v in cases.items()]
    typed = cleaning.prepare(with_missing_as_null(landed(spark, rows)))
    rejected = {r["Transaction_ID"] for r in cleaning.reject_rows(typed).collect()}
    expected = {"a0", "a1", "a2", "a3", "a4", "a5", "u", "l", "l2"} | {k for k in cases if k.endswith("-neg")}
    assert rejected == expected


def test_numeric_coercion(spark):
    rows = [
        {"Transaction_ID": "n1", "Transaction_Amount": " 12.5 ", "Fraud_Label": "1.0", "Is_Weekend": " 1"},
        {"Transaction_ID": "n2", "Transaction_Amount": "1e3", "Fraud_Label": "2", "IP_Address_Flag": "0.5"},
        {"Transaction_ID": "n3", "Transaction_Amount": "$40.00", "Fraud_Label": "-1", "IP_Address_Flag": "true"},
        {"Transaction_ID": "n4", "Transaction_Amount": "12,50", "Fraud_Label": "Infinity"},
    ]
    typed = cleaning.prepare(with_missing_as_null(landed(spark, rows)))
    out = {r["Transaction_ID"]: r for r in typed.collect()}
    assert out["n1"]["Transaction_Amount"] == 12.5 and out["n1"]["Fraud_Label"] == 1 and out["n1"]["Is_Weekend"] == 1
    assert out["n2"]["Transaction_Amount"] == 1000.0 and out["n2"]["Fraud_Label"] == 2 and out["n2"]["IP_Address_Flag"] is None
    assert out["n3"]["Transaction_Amount"] is None and out["n3"]["Fraud_Label"] == -1 and out["n3"]["IP_Address_Flag"] is None
    assert out["n4"]["Transaction_Amount"] is None and out["n4"]["Fraud_Label"] is None


def test_balance_cases_and_missing_balance_column(spark):
    rows = [
        {"Transaction_ID": "b0", "Account_Balance": "0"},
        {"Transaction_ID": "b1", "Account_Balance": None},
        {"Transaction_ID": "b2", "Account_Balance": "-500"},
    ]
    out = {r["Transaction_ID"]: r["Amount_to_Balance_Ratio"] for r in clean_rows(spark, rows).values()}
    assert out == {"b0": 0.0, "b1": 0.0, "b2": -0.2}
    raw = with_missing_as_null(landed(spark, [{}])).drop("Account_Balance", "Risk_Score")
    clean = cleaning.clean_transactions(raw)
    assert "Amount_to_Balance_Ratio" not in clean.columns and clean.columns.index("Hour") == 19


def test_unicode_white_space_and_case(spark):
    # Location made up for the test: tab prefix and a no-break space suffix.
    rows = [{"Transaction_ID": "w1", "Location": "\t New York "}, {"Transaction_ID": "w2", "Location": "  "},
            {"Transaction_ID": "w3", "Location": "　"}]
    raw = with_missing_as_null(landed(spark, rows))
    accepted = cleaning.accepted_rows(cleaning.prepare(raw))
    blanks = {r["column_name"]: r["n"] for r in profiling.blank_string_counts(accepted).collect()}
    assert blanks == {"Location": 2}
    clean = cleaning.finish_clean(accepted)
    locs = {r["Transaction_ID"]: r["Location"] for r in clean.collect()}
    assert locs == {"w1": "new york", "w2": "", "w3": ""}
    again = cleaning.normalize_text(clean)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, clean.collect()))
    reloaded = {r["Transaction_ID"]: r["Location"] for r in reload_clean(clean).collect()}
    assert reloaded["w2"] is None


def test_colliding_ids_after_normalisation(spark):
    rows = [{"Transaction_ID": "T8", "User_ID": "U1"}, {"Transaction_ID": "t8", "User_ID": "U2"}]
    clean = cleaning.clean_transactions(with_missing_as_null(landed(spark, rows)))
    assert sorted(r["Transaction_ID"] for r in clean.collect()) == ["t8", "t8"]


def test_user_aggregation_mode_ties_and_nulls(spark):
    rows = [
        {"Transaction_ID": "1", "User_ID": "A", "Location": "b"},
        {"Transaction_ID": "2", "User_ID": "a ", "Location": "a"},
        {"Transaction_ID": "3", "User_ID": "B", "Location": None},
        {"Transaction_ID": "4", "User_ID": "C", "Location": "  ", "Fraud_Label": "2"},
    ]
    clean = cleaning.clean_transactions(with_missing_as_null(landed(spark, rows)))
    users = {r["User_ID"]: r for r in aggregates.user_aggregation(clean).collect()}
    assert users["a"]["Total_Transactions"] == 2 and users["a"]["Most_Frequent_Location"] == "a"
    assert users["b"]["Most_Frequent_Location"] is None
    assert users["c"]["Most_Frequent_Location"] == "" and users["c"]["Fraud_Rate"] == 2.0


def test_stage_counts_law(spark, small_dir):
    from cardsleuth.plans import etl

    counts = {r["stage"]: r["n"] for r in etl.stage_row_counts(spark, small_dir).collect()}
    assert counts["raw"] - counts["bad_timestamp"] >= counts["after_dedup"]
    assert counts["after_dedup"] == counts["rejects"] + counts["clean"]
    assert counts["clean"] == etl.clean_transactions(spark, small_dir).count()


def test_missing_and_flag_profiles(spark):
    rows = [{"Fraud_Label": "NA"}, {"Fraud_Label": " 1"}, {"Fraud_Label": "1"}]
    raw = landed(spark, rows)
    miss = {r["column_name"]: r["n"] for r in profiling.missing_counts(raw).collect()}
    assert miss["Fraud_Label"] == 1 and miss["User_ID"] == 0 and len(miss) == raw.columns.__len__()
    flags = {(r["column_name"], r["value"]): r["n"] for r in profiling.flag_value_counts(with_missing_as_null(raw)).collect()}
    assert flags[("Fraud_Label", None)] == 1 and flags[("Fraud_Label", " 1")] == 1 and flags[("Fraud_Label", "1")] == 1


def test_dedup_survives_repartitioning(spark, small_dir):
    from cardsleuth.plans import etl

    raw = etl.landed_transactions(spark, small_dir)
    a = cleaning.clean_transactions(raw).select(F.sha2(F.to_json(F.struct("*")), 256).alias("h"))
    b = cleaning.clean_transactions(raw.repartition(7)).select(F.sha2(F.to_json(F.struct("*")), 256).alias("h"))
    assert sorted(r["h"] for r in a.collect()) == sorted(r["h"] for r in b.collect())


def test_versions_are_sorted_by_hash_first(spark):
    raw = landed(spark, [{"Transaction_ID": f"TX00000000{i % 7}", "Transaction_Amount": str(i + 1)} for i in range(20)])
    latest = cleaning.dedup_latest(cleaning.parse_timestamps(raw))
    plan = latest._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64" in plan
    assert sorted(r["Transaction_Amount"] for r in latest.collect()) == sorted(str(i + 1) for i in range(13, 20))


def test_numbers_with_white_space_around_them(spark):
    texts = ["12", " 12", "12\n", "12 ", " -1.5e1 ", "1 2", "12d", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r[0] for r in df.orderBy("i").select(parse_decimal(F.col("t"))).collect()] == [12, 12, 12, 12, -15, None, None, None, None]

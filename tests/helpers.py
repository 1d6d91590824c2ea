"""Builders of small landed tables for tests."""

from __future__ import annotations

import datetime as dt

from cardsleuth.schema import TRANSACTION_COLUMNS

LANDED_SCHEMA = ", ".join(f"{c} string" for c in TRANSACTION_COLUMNS) + ", source_file string, source_line bigint, received_at timestamp"

# A made-up valid transaction; each test row changes only the fields it lists.
BASE = {
    "Transaction_ID": "TX1",
    "User_ID": "U1",
    "Transaction_Amount": "100",
    "Transaction_Type": "Online",
    "Timestamp": "2024-01-01 10:00:00",
    "Account_Balance": "1000",
    "Device_Type": "Mobile",
    "Location": "Paris",
    "Merchant_Category": "Fuel",
    "IP_Address_Flag": "0",
    "Previous_Fraudulent_Activity": "0",
    "Daily_Transaction_Count": "3",
    "Avg_Transaction_Amount_7d": "50",
    "Failed_Transaction_Count_7d": "1",
    "Card_Type": "Debit",
    "Card_Age": "10",
    "Transaction_Distance": "5",
    "Authentication_Method": "PIN",
    "Risk_Score": "0.5",
    "Is_Weekend": "0",
    "Fraud_Label": "0",
}


def landed(spark, rows: list[dict], schema: str = LANDED_SCHEMA):
    """Landed rows from partial dicts over a valid base row; line numbers follow list order."""
    out = []
    for i, r in enumerate(rows):
        full = {**BASE, **r}
        out.append(
            tuple(full.get(c) for c in TRANSACTION_COLUMNS)
            + (full.get("source_file", "f1.csv"), full.get("source_line", i + 2), full.get("received_at", dt.datetime(2024, 1, 2)))
        )
    return spark.createDataFrame(out, schema)

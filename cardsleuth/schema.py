"""Column names, value lists and layout rules of the card-transaction data.

Everything that has to agree between the cleaning, graph, exploration and
model stages is declared here once.
"""

from __future__ import annotations

# Transaction columns of a landed record, in file order.
TRANSACTION_COLUMNS = [
    "Transaction_ID",
    "User_ID",
    "Transaction_Amount",
    "Transaction_Type",
    "Timestamp",
    "Account_Balance",
    "Device_Type",
    "Location",
    "Merchant_Category",
    "IP_Address_Flag",
    "Previous_Fraudulent_Activity",
    "Daily_Transaction_Count",
    "Avg_Transaction_Amount_7d",
    "Failed_Transaction_Count_7d",
    "Card_Type",
    "Card_Age",
    "Transaction_Distance",
    "Authentication_Method",
    "Risk_Score",
    "Is_Weekend",
    "Fraud_Label",
]

# Landing columns that identify where a record came from; they give the input order.
LANDING_ORDER = ["source_file", "source_line"]

# Field values that the CSV tooling of the source system reads as missing.
MISSING_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# Text columns turned into DOUBLE; a column may be absent (older exports lack balance and risk).
DOUBLE_COLUMNS = [
    "Transaction_Amount",
    "Account_Balance",
    "Daily_Transaction_Count",
    "Avg_Transaction_Amount_7d",
    "Failed_Transaction_Count_7d",
    "Card_Age",
    "Transaction_Distance",
    "Risk_Score",
]

# 0/1 text columns turned into INT when the value is a whole number.
FLAG_COLUMNS = ["IP_Address_Flag", "Previous_Fraudulent_Activity", "Is_Weekend", "Fraud_Label"]

# The four raw 0/1 columns profiled before cleaning, in report order.
PROFILED_FLAGS = ["Fraud_Label", "Is_Weekend", "Previous_Fraudulent_Activity", "IP_Address_Flag"]

# Rows missing any of these are rejected.
REQUIRED_COLUMNS = ["Transaction_ID", "User_ID", "Timestamp", "Transaction_Amount", "Fraud_Label"]

# Rows with a negative value in any of these are rejected; a null does not reject.
NON_NEGATIVE_COLUMNS = [
    "Daily_Transaction_Count",
    "Failed_Transaction_Count_7d",
    "Avg_Transaction_Amount_7d",
    "Card_Age",
    "Transaction_Distance",
]

RATIO_COLUMN = "Amount_to_Balance_Ratio"
HOUR_COLUMN = "Hour"

# Zero-based positions that the derived columns take in the clean table, applied in this order.
DERIVED_POSITIONS = [(RATIO_COLUMN, 5), (HOUR_COLUMN, 19)]

# Unicode white space as Python's str.strip() understands it, as code points.
WHITESPACE_CODEPOINTS = [
    0x09, 0x0A, 0x0B, 0x0C, 0x0D,
    0x1C, 0x1D, 0x1E, 0x1F, 0x20,
    0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]

# Fraud class names used by the exploration tables.
LABEL_NAMES = {0: "Non-Fraud", 1: "Fraud"}
PREVIOUS_FRAUD_NAMES = {0: "No Previous Fraud", 1: "Previous Fraud"}
IP_FLAG_NAMES = {0: "Normal IP", 1: "Suspicious IP"}

# Embedding slots 0-7: the standardised features packed into each transaction's vector.
EMBEDDING_FEATURES = [
    "Transaction_Amount",
    "Amount_to_Balance_Ratio",
    "Risk_Score",
    "Failed_Transaction_Count_7d",
    "Transaction_Distance",
    "Card_Age",
    "Hour",
    "Is_Weekend",
]

# Graph node labels and the clean column holding each label's key.
NODE_KEYS = [
    ("Transaction", "Transaction_ID"),
    ("User", "User_ID"),
    ("Location", "Location"),
    ("DeviceType", "Device_Type"),
    ("MerchantCategory", "Merchant_Category"),
    ("CardType", "Card_Type"),
    ("AuthMethod", "Authentication_Method"),
]

# Graph relationships from a transaction to an entity: (relationship, entity label, key column).
ENTITY_RELATIONSHIPS = [
    ("AT", "Location", "Location"),
    ("USING_DEVICE", "DeviceType", "Device_Type"),
    ("IN_CATEGORY", "MerchantCategory", "Merchant_Category"),
    ("PAID_WITH", "CardType", "Card_Type"),
    ("AUTHED_VIA", "AuthMethod", "Authentication_Method"),
]

# Model inputs: categorical then numeric features; Risk_Score is never a feature.
MODEL_CATEGORICAL = ["Transaction_Type", "Device_Type", "Location", "Card_Type", "Authentication_Method"]
MODEL_NUMERIC = [
    "Transaction_Amount",
    "Amount_to_Balance_Ratio",
    "Hour",
    "Is_Weekend",
    "IP_Address_Flag",
    "Previous_Fraudulent_Activity",
    "Failed_Transaction_Count_7d",
    "Card_Age",
    "Transaction_Distance",
]
LABEL_COLUMN = "Fraud_Label"

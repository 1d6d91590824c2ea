"""DuckDB SQL stating what several queries return, used as independent checks in tests.

Each constant is a complete statement over the landed tables registered as views under their
names (card_txn, ...). The cleaning steps are shared common table expressions, assembled from
the same column lists the Spark code uses.
"""

from __future__ import annotations

from cardsleuth.functions.text import WS_CLASS
from cardsleuth.functions.numbers import DECIMAL_PATTERN
from cardsleuth.schema import (
    DOUBLE_COLUMNS,
    FLAG_COLUMNS,
    MISSING_TOKENS,
    NON_NEGATIVE_COLUMNS,
    REQUIRED_COLUMNS,
    TRANSACTION_COLUMNS,
)


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


TOKENS = ", ".join(_q(t) for t in MISSING_TOKENS)
TEXT_COLUMNS = [c for c in TRANSACTION_COLUMNS if c not in DOUBLE_COLUMNS + FLAG_COLUMNS + ["Timestamp"]] + ["source_file"]
LANDED = TRANSACTION_COLUMNS + ["source_file", "source_line", "received_at"]


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def _decimal(x: str) -> str:
    s = _strip(x)
    return f"CASE WHEN regexp_full_match({s}, '{DECIMAL_PATTERN[1:-2]}') THEN TRY_CAST({s} AS DOUBLE) END"


def _whole(x: str) -> str:
    d = _decimal(x)
    return f"CASE WHEN ({d}) = floor({d}) THEN TRY_CAST({d} AS INTEGER) END"


_raw_cols = ",\n    ".join(
    f"CASE WHEN {c} IN ({TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in TRANSACTION_COLUMNS + ["source_file"]
)
_ts = (
    r"CASE WHEN regexp_full_match(Timestamp, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?') THEN timezone('UTC', TRY_CAST("
    "CASE WHEN regexp_matches(Timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN Timestamp ELSE Timestamp || 'Z' END"
    " AS TIMESTAMPTZ)) END"
)
_typed_cols = ",\n    ".join(
    [f"{_decimal(c)} AS {c}" for c in DOUBLE_COLUMNS] + [f"{_whole(c)} AS {c}" for c in FLAG_COLUMNS]
)
_reject = " OR ".join(
    [f"{c} IS NULL" for c in REQUIRED_COLUMNS]
    + ["COALESCE(Transaction_Amount <= 0, FALSE)"]
    + [f"COALESCE({c} < 0, FALSE)" for c in NON_NEGATIVE_COLUMNS]
)
_norm_cols = ",\n    ".join(f"lower({_strip(c)}) AS {c}" for c in TEXT_COLUMNS)
_clean_order = [
    "Transaction_ID", "User_ID", "Transaction_Amount", "Transaction_Type", "Account_Balance", "Amount_to_Balance_Ratio",
    "Device_Type", "Location", "Merchant_Category", "IP_Address_Flag", "Previous_Fraudulent_Activity",
    "Daily_Transaction_Count", "Avg_Transaction_Amount_7d", "Failed_Transaction_Count_7d", "Card_Type", "Card_Age",
    "Transaction_Distance", "Authentication_Method", "Risk_Score", "Hour", "Is_Weekend", "Fraud_Label",
    "source_file", "source_line", "received_at",
]
_reload_cols = ",\n    ".join(
    f"CASE WHEN {c} IN ({TOKENS}) THEN NULL ELSE {c} END AS {c}" if c in TEXT_COLUMNS else c for c in _clean_order
)

CLEANING_STEPS = f"""
raw AS (
  SELECT
    {_raw_cols},
    source_line, timezone('UTC', received_at) AS received_at
  FROM card_txn),
parsed AS (SELECT * REPLACE ({_ts} AS Timestamp) FROM raw),
valid_ts AS (SELECT * FROM parsed WHERE Timestamp IS NOT NULL),
dedup AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Transaction_ID ORDER BY Timestamp DESC, source_file DESC, source_line DESC) AS _rn
    FROM valid_ts)
  WHERE _rn = 1),
typed AS (SELECT * REPLACE (
    {_typed_cols}) FROM dedup),
flagged AS (SELECT *, ({_reject}) AS _bad FROM typed),
rejects AS (SELECT * EXCLUDE (_bad) FROM flagged WHERE _bad),
accepted AS (SELECT * EXCLUDE (_bad) FROM flagged WHERE NOT _bad),
normalized AS (SELECT * REPLACE (
    {_norm_cols}) FROM accepted),
clean AS (
  SELECT {", ".join(c for c in _clean_order if c not in ("Hour", "Amount_to_Balance_Ratio"))},
    CAST(hour(Timestamp) AS INTEGER) AS Hour,
    COALESCE(Transaction_Amount / NULLIF(Account_Balance, 0), 0.0) AS Amount_to_Balance_Ratio
  FROM normalized),
clean_ordered AS (SELECT {", ".join(_clean_order)} FROM clean),
reloaded AS (SELECT
    {_reload_cols}
  FROM clean_ordered),
labelled AS (
  SELECT *, CASE Fraud_Label WHEN 0 THEN 'Non-Fraud' WHEN 1 THEN 'Fraud' END AS label_name FROM reloaded)
"""


def _with(select: str, ctes: str = "") -> str:
    """A statement over the shared cleaning steps plus optional further CTEs."""
    more = f",\n{ctes.strip()}" if ctes else ""
    return f"WITH {CLEANING_STEPS.strip()}{more}\n{select.strip()}\n"


PARSE_TIMESTAMPS = _with(f"SELECT {', '.join(LANDED)} FROM valid_ts")
DEDUP_LATEST = _with(f"SELECT {', '.join(LANDED)} FROM dedup")
COERCE_NUMERIC = _with(f"SELECT {', '.join(LANDED)} FROM typed")
REJECT_ROWS = _with(f"SELECT {', '.join(LANDED)} FROM rejects")
ACCEPTED_ROWS = _with(f"SELECT {', '.join(LANDED)} FROM accepted")
NORMALIZE_TEXT = _with(f"SELECT {', '.join(LANDED)} FROM normalized")
CLEAN_TRANSACTIONS = _with("SELECT * FROM clean_ordered")

STAGE_ROW_COUNTS = _with("""
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS n FROM raw
UNION ALL SELECT 'bad_timestamp', CAST(count(*) AS BIGINT) FROM parsed WHERE Timestamp IS NULL
UNION ALL SELECT 'after_dedup', CAST(count(*) AS BIGINT) FROM dedup
UNION ALL SELECT 'rejects', CAST(count(*) AS BIGINT) FROM rejects
UNION ALL SELECT 'clean', CAST(count(*) AS BIGINT) FROM clean
""")

USER_AGGREGATION = _with("""
SELECT User_ID,
  CAST(count(*) AS BIGINT) AS Total_Transactions,
  avg(Transaction_Amount) AS Avg_Transaction_Amount,
  (SELECT l.Location FROM normalized l WHERE l.User_ID = u.User_ID AND l.Location IS NOT NULL
     GROUP BY l.Location ORDER BY count(*) DESC, l.Location LIMIT 1) AS Most_Frequent_Location,
  avg(Fraud_Label) AS Fraud_Rate
FROM normalized u
GROUP BY User_ID
""")

MISSING_COUNTS = "\nUNION ALL\n".join(
    f"SELECT {_q(c)} AS column_name, CAST(count_if({c} IS NULL"
    + (f" OR {c} IN ({TOKENS})" if c not in ("source_line", "received_at") else "")
    + f") AS BIGINT) AS n FROM card_txn"
    for c in LANDED
)

FLAG_VALUE_COUNTS = "\nUNION ALL\n".join(
    f"SELECT {_q(c)} AS column_name, CASE WHEN {c} IN ({TOKENS}) THEN NULL ELSE {c} END AS value, "
    f"CAST(count(*) AS BIGINT) AS n FROM card_txn GROUP BY 2"
    for c in ("Fraud_Label", "Is_Weekend", "Previous_Fraudulent_Activity", "IP_Address_Flag")
)

CLASS_BALANCE = _with("SELECT label_name, CAST(count(*) AS BIGINT) AS n FROM labelled GROUP BY label_name")

TOP_FRAUD_LOCATIONS = _with("""
SELECT Location, CAST(count(*) AS BIGINT) AS Transactions, avg(Fraud_Label) AS Fraud_Rate
FROM reloaded WHERE Location IS NOT NULL
GROUP BY Location HAVING count(*) >= 100
ORDER BY Fraud_Rate DESC, Location LIMIT 15
""")

CARD_TYPE_BY_LABEL = _with("""
SELECT Card_Type, label_name, CAST(count(*) AS BIGINT) AS Count
FROM labelled WHERE Card_Type IS NOT NULL AND label_name IS NOT NULL
GROUP BY Card_Type, label_name
""")


def _flag_rate(col: str, zero: str, one: str) -> str:
    return _with(f"""
SELECT {col} AS flag_value,
  CASE {col} WHEN 0 THEN {_q(zero)} WHEN 1 THEN {_q(one)} END AS flag_name,
  avg(Fraud_Label) AS Fraud_Rate
FROM reloaded WHERE {col} IS NOT NULL GROUP BY {col}
""")


FRAUD_RATE_BY_PREVIOUS_FRAUD = _flag_rate("Previous_Fraudulent_Activity", "No Previous Fraud", "Previous Fraud")
FRAUD_RATE_BY_IP_FLAG = _flag_rate("IP_Address_Flag", "Normal IP", "Suspicious IP")


def _box(col: str) -> str:
    ctes = f"""
vals AS (SELECT label_name, CAST({col} AS DOUBLE) AS v FROM labelled WHERE Fraud_Label IN (0, 1) AND {col} IS NOT NULL),
ranked AS (SELECT label_name, v, row_number() OVER (PARTITION BY label_name ORDER BY v) - 1 AS r,
           count(*) OVER (PARTITION BY label_name) AS n FROM vals),
pos AS (SELECT DISTINCT label_name, n, p,
          least(greatest(p * n - 0.5, 0), n - 1) AS x FROM ranked, (VALUES (0.25), (0.5), (0.75)) t(p)),
q AS (
  SELECT pos.label_name, pos.p, pos.n,
    lo.v + (pos.x - floor(pos.x)) * (hi.v - lo.v) AS qv
  FROM pos
  JOIN ranked lo ON lo.label_name = pos.label_name AND lo.r = floor(pos.x)
  JOIN ranked hi ON hi.label_name = pos.label_name AND hi.r = least(floor(pos.x) + 1, pos.n - 1)),
box AS (
  SELECT label_name, max(n) AS n,
    max(qv) FILTER (WHERE p = 0.25) AS q1, max(qv) FILTER (WHERE p = 0.5) AS median,
    max(qv) FILTER (WHERE p = 0.75) AS q3
  FROM q GROUP BY label_name)
"""
    return _with("""
SELECT b.label_name, CAST(b.n AS BIGINT) AS n, b.q1, b.median, b.q3,
  min(v.v) FILTER (WHERE v.v >= b.q1 - 1.5 * (b.q3 - b.q1)) AS lower_whisker,
  max(v.v) FILTER (WHERE v.v <= b.q3 + 1.5 * (b.q3 - b.q1)) AS upper_whisker,
  avg(v.v) AS mean,
  CAST(count_if(v.v < b.q1 - 1.5 * (b.q3 - b.q1) OR v.v > b.q3 + 1.5 * (b.q3 - b.q1)) AS BIGINT) AS n_outliers
FROM box b JOIN vals v ON v.label_name = b.label_name
GROUP BY b.label_name, b.n, b.q1, b.median, b.q3
""", ctes)


RATIO_BOX = _box("Amount_to_Balance_Ratio")
RISK_SCORE_BOX = _box("Risk_Score")
FAILED_COUNT_BOX = _box("Failed_Transaction_Count_7d")

ROC_AUC = _with("""
SELECT CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0 THEN
  (SELECT sum(CASE WHEN p.v > n.v THEN 1.0 WHEN p.v = n.v THEN 0.5 ELSE 0 END) FROM pos p, neg n)
    / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc,
  (SELECT CAST(count(*) AS BIGINT) FROM pos) AS n_pos, (SELECT CAST(count(*) AS BIGINT) FROM neg) AS n_neg
""", """
s AS (SELECT CAST(Risk_Score AS DOUBLE) AS v, Fraud_Label AS y FROM reloaded WHERE Fraud_Label IN (0, 1) AND Risk_Score IS NOT NULL),
pos AS (SELECT v FROM s WHERE y = 1), neg AS (SELECT v FROM s WHERE y = 0)
""")

CONFUSION_MATRIX = _with("""
SELECT g.actual, g.predicted, CAST(count(s.actual) AS BIGINT) AS n
FROM grid g LEFT JOIN s ON s.actual = g.actual AND s.predicted = g.predicted
GROUP BY g.actual, g.predicted
""", """
s AS (SELECT Fraud_Label AS actual, CAST(Risk_Score >= 0.5 AS INTEGER) AS predicted FROM reloaded
        WHERE Fraud_Label IN (0, 1) AND Risk_Score IS NOT NULL),
grid AS (SELECT a AS actual, p AS predicted FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(p))
""")

_GRAPH = """
tx_rows AS (SELECT * FROM reloaded WHERE Transaction_ID IS NOT NULL),
gtx AS (
  SELECT Transaction_ID, arg_max(Fraud_Label, raw_id) AS Fraud_Label,
    arg_max(Failed_Transaction_Count_7d, raw_id) AS failed, arg_max(Transaction_Amount, raw_id) AS amount,
    arg_max(Risk_Score, raw_id) AS risk
  FROM (SELECT r.*, a.Transaction_ID AS raw_id FROM tx_rows r
        JOIN (SELECT Transaction_ID, source_file, source_line FROM accepted) a
          ON lower(""" + _strip("a.source_file") + """) = r.source_file AND a.source_line = r.source_line)
  GROUP BY Transaction_ID),
made AS (SELECT DISTINCT User_ID AS usr, Transaction_ID AS tx FROM tx_rows WHERE User_ID IS NOT NULL),
device AS (SELECT DISTINCT Transaction_ID AS tx, Device_Type AS dev FROM tx_rows WHERE Device_Type IS NOT NULL)
"""

TOP_USERS_BY_FRAUD = _with("""
SELECT m.usr AS "user", CAST(count(*) AS BIGINT) AS total, CAST(count_if(g.Fraud_Label = 1) AS BIGINT) AS frauds,
  count_if(g.Fraud_Label = 1) / count(*) AS fraud_rate
FROM made m JOIN gtx g ON g.Transaction_ID = m.tx
GROUP BY m.usr HAVING count(*) >= 10
ORDER BY frauds DESC, fraud_rate DESC, "user" LIMIT 20
""", _GRAPH)

FRAUD_RATE_BY_DEVICE = _with("""
SELECT d.dev AS device, CAST(count(*) AS BIGINT) AS n, CAST(count_if(g.Fraud_Label = 1) AS BIGINT) AS frauds,
  count_if(g.Fraud_Label = 1) / count(*) AS fraud_rate
FROM device d JOIN gtx g ON g.Transaction_ID = d.tx
GROUP BY d.dev ORDER BY fraud_rate DESC, n DESC, device LIMIT 20
""", _GRAPH)

TOP_FAILED_TRANSACTIONS = _with("""
SELECT Transaction_ID AS tx, CAST(trunc(failed) AS BIGINT) AS failed_7d, amount, risk, CAST(Fraud_Label AS BIGINT) AS fraud
FROM gtx WHERE failed IS NOT NULL
ORDER BY failed_7d DESC, risk DESC NULLS FIRST, tx LIMIT 50
""", _GRAPH)

COUNTS_BY_LABEL = _with("""
SELECT label, CAST(count(*) AS BIGINT) AS n FROM keys WHERE k IS NOT NULL GROUP BY label ORDER BY n DESC, label
""", """
keys AS (
  SELECT 'Transaction' AS label, Transaction_ID AS k FROM reloaded UNION SELECT 'User', User_ID FROM reloaded
  UNION SELECT 'Location', Location FROM reloaded UNION SELECT 'DeviceType', Device_Type FROM reloaded
  UNION SELECT 'MerchantCategory', Merchant_Category FROM reloaded UNION SELECT 'CardType', Card_Type FROM reloaded
  UNION SELECT 'AuthMethod', Authentication_Method FROM reloaded)
""")

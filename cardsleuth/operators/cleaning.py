"""Cleaning of landed transactions: parse, dedup, coerce, split, normalise, derive, reorder.

The steps run in a fixed order and the order changes the result: deduplication happens before
validation (an invalid latest version hides a valid older one) and before normalisation (TX1 and
tx1 both survive and then share an ID). Each step is a DataFrame -> DataFrame function, so any
table with the same column names (older exports, parsed CSV files, stream batches) can be cleaned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsleuth.functions.numbers import parse_decimal
from cardsleuth.functions.text import normalize, string_columns
from cardsleuth.functions.timestamps import parse_iso_utc, utc_hour
from cardsleuth.schema import (
    DERIVED_POSITIONS,
    DOUBLE_COLUMNS,
    FLAG_COLUMNS,
    HOUR_COLUMN,
    LANDING_ORDER,
    NON_NEGATIVE_COLUMNS,
    RATIO_COLUMN,
    REQUIRED_COLUMNS,
)


def parse_timestamps(df: DataFrame, ts_col: str = "Timestamp") -> DataFrame:
    """Parse event times to UTC and drop the rows whose time does not parse."""
    return df.withColumn(ts_col, parse_iso_utc(F.col(ts_col))).where(F.col(ts_col).isNotNull())


def dedup_latest(
    df: DataFrame,
    id_col: str = "Transaction_ID",
    ts_col: str = "Timestamp",
    order_cols: Sequence[str] = LANDING_ORDER,
) -> DataFrame:
    """Keep the latest version of each raw ID: greatest time, then latest in input order.

    IDs are compared exactly as written and all null IDs form one group. Rows equal in time and
    input position are copies, so the result does not depend on which copy wins.

    This is ``row_number() == 1`` over (ID ordered by time, position descending). Spark plans it with a
    partial ``WindowGroupLimit`` before the shuffle, so a hot key (a flood of null IDs, a re-sent file)
    reaches the reducer as at most one row per map task, and unused columns are pruned from the scan.
    IDs often begin alike, which makes them slow to sort; their hashes come first and decide most comparisons.
    """
    w = Window.partitionBy(F.xxhash64(id_col), id_col).orderBy(*[F.col(c).desc() for c in (ts_col, *order_cols)])
    return df.withColumn("_version", F.row_number().over(w)).where(F.col("_version") == 1).drop("_version")


def coerce_numeric(df: DataFrame) -> DataFrame:
    """Numeric text to DOUBLE, 0/1 flags to INT; unparsable text becomes null; absent columns skipped.

    Flags are parsed as decimals first and turned into INT in a second projection, so each text
    value is parsed once.
    """
    flags = [c for c in FLAG_COLUMNS if c in df.columns]
    parsed = df.withColumns({c: parse_decimal(F.col(c)) for c in DOUBLE_COLUMNS + flags if c in df.columns})
    whole = {c: F.when(F.col(c) == F.floor(F.col(c)), F.col(c).try_cast("int")) for c in flags}
    return parsed.withColumns(whole) if whole else parsed


def reject_condition(df: DataFrame) -> Column:
    """True for rows failing a validity rule; never null (a comparison with null does not reject)."""
    rules = [F.col(c).isNull() for c in REQUIRED_COLUMNS if c in df.columns]
    rules.append(F.col("Transaction_Amount") <= 0)
    rules += [F.col(c) < 0 for c in NON_NEGATIVE_COLUMNS if c in df.columns]
    bad = rules[0]
    for r in rules[1:]:
        bad = bad | F.coalesce(r, F.lit(False))
    return F.coalesce(bad, F.lit(False))


def reject_rows(df: DataFrame) -> DataFrame:
    """Typed rows that fail a rule, text unchanged and no reason column."""
    return df.where(reject_condition(df))


def accepted_rows(df: DataFrame) -> DataFrame:
    """Typed rows that pass every rule, before text normalisation."""
    return df.where(~reject_condition(df))


def normalize_text(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Strip Unicode white space and lower-case every text column (except ``keep``)."""
    return df.withColumns({c: normalize(F.col(c)) for c in string_columns(df) if c not in keep})


def add_features(df: DataFrame, ts_col: str = "Timestamp") -> DataFrame:
    """Add the UTC hour and, when there is a balance, amount / balance (0 for a 0 or null balance)."""
    out = df.withColumn(HOUR_COLUMN, utc_hour(F.col(ts_col)))
    if "Account_Balance" in df.columns:
        balance = F.col("Account_Balance")
        ratio = F.try_divide(F.col("Transaction_Amount"), F.when(balance != 0, balance))
        out = out.withColumn(RATIO_COLUMN, F.coalesce(ratio, F.lit(0.0)))
    return out


def order_columns(df: DataFrame, ts_col: str = "Timestamp", trailing: Sequence[str] = ()) -> DataFrame:
    """The clean table's columns: derived ones in their fixed places, the input's in the places between.

    The time is left out, ``trailing`` helper columns come last, and a derived column whose place lies
    beyond a narrow table ends it.
    """
    fixed = {place: name for name, place in DERIVED_POSITIONS if name in df.columns}
    others = [c for c in df.columns if c not in (ts_col, *fixed.values(), *trailing)]
    free = [place for place in range(len(others) + len(fixed)) if place not in fixed]
    places = dict(zip(free, others)) | fixed
    return df.select(*(places[place] for place in sorted(places)), *trailing)


def prepare(raw: DataFrame, order_cols: Sequence[str] = LANDING_ORDER) -> DataFrame:
    """Parse, deduplicate and coerce: the typed table that the reject/accept split reads.

    Coercion is a per-row function that the version choice does not read, so it is applied
    before the dedup window: the result is the same, the parsing runs on the map side, and the
    reject filter above the window reads the parsed columns instead of re-parsing text (a filter
    is not pushed below a window).
    """
    return dedup_latest(coerce_numeric(parse_timestamps(raw)), order_cols=order_cols)


def finish_clean(accepted: DataFrame, raw_id_col: str | None = None) -> DataFrame:
    """Normalise accepted rows, derive hour and ratio, drop the time and reorder.

    With ``raw_id_col`` the pre-normalisation Transaction_ID is kept as a trailing helper column;
    the graph stage uses it to decide which of several colliding rows gives a node's properties.
    """
    if raw_id_col:
        accepted = accepted.withColumn(raw_id_col, F.col("Transaction_ID"))
    normalized = normalize_text(accepted, keep=[raw_id_col] if raw_id_col else [])
    trailing = [raw_id_col] if raw_id_col else []
    return order_columns(add_features(normalized), trailing=trailing)


def clean_transactions(
    raw: DataFrame, order_cols: Sequence[str] = LANDING_ORDER, raw_id_col: str | None = None
) -> DataFrame:
    """The final clean table from raw records whose missing tokens are already null."""
    return finish_clean(accepted_rows(prepare(raw, order_cols)), raw_id_col=raw_id_col)

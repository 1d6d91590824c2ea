"""Column expressions for raw text: missing tokens, Unicode white space, normalisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cardsleuth.schema import MISSING_TOKENS, WHITESPACE_CODEPOINTS

# One character class of Unicode white space, valid in Java and RE2 regular expressions.
WS_CLASS = "[" + "".join(f"\\x{{{cp:04X}}}" for cp in WHITESPACE_CODEPOINTS) + "]"


def null_if_missing(c: Column) -> Column:
    """Null when the text equals a missing-value token (the empty string included)."""
    return F.when(~c.isin(MISSING_TOKENS), c)


def is_missing(c: Column) -> Column:
    """True when the value is null or a missing-value token; never null."""
    return c.isNull() | c.isin(MISSING_TOKENS)


# The same white space as one string, for Spark's character-set trim.
WS_CHARS = "".join(chr(cp) for cp in WHITESPACE_CODEPOINTS)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner characters are kept."""
    return F.btrim(c, F.lit(WS_CHARS))


def is_blank(c: Column) -> Column:
    """True for a non-null value that is empty or only white space."""
    return c.isNotNull() & (strip_ws(c) == "")


def normalize(c: Column) -> Column:
    """Strip surrounding white space and lower-case; null stays null."""
    return F.lower(strip_ws(c))


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def with_missing_as_null(df: DataFrame) -> DataFrame:
    """Turn missing-value tokens into null in every text column."""
    cols = string_columns(df)
    return df.withColumns({c: null_if_missing(F.col(c)) for c in cols}) if cols else df

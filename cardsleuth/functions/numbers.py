"""Strict parsing of numeric text: plain decimals only, anything else null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsleuth.functions.text import strip_ws

# Optional sign, digits with an optional point and fraction, optional exponent; \z, as $ would also match
# before a line break at the end.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"


def parse_decimal(c: Column) -> Column:
    """DOUBLE from plain decimal text after trimming; junk, NaN, Infinity and null give null."""
    # Trimming takes longer than parsing, and most values have nothing to trim. As a function of one value,
    # the steps stay out of the one method that Spark generates for a row, which the JVM would find too large to compile.
    parsed = lambda s: F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
    return F.get(F.transform(F.array(c.cast("string")), lambda s: F.coalesce(parsed(s), parsed(strip_ws(s)))), F.lit(0))


def parse_whole(c: Column) -> Column:
    """INT from decimal text whose value is whole (1.0 gives 1); otherwise null."""
    d = parse_decimal(c)
    return F.when(d == F.floor(d), d.try_cast("int"))

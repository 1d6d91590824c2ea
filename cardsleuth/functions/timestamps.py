"""ISO-8601 event times, parsed row by row and independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, a space or T, time, optional fraction, optional Z or +HH:MM / -HH:MM offset; \z, as $ would
# also match before a line break at the end.
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def parse_iso_utc(c: Column) -> Column:
    """TIMESTAMP of an ISO-8601 text; a value without offset is UTC; anything else is null.

    Impossible dates (2024-02-30), day-first dates and words give null. A naive value gets an
    explicit Z so that the result does not depend on the session time zone.
    """
    # Where the pattern holds, these places tell an offset.
    has_zone = c.endswith("Z") | F.substring(c, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_PATTERN), zoned.try_cast("timestamp"))


def utc_hour(ts: Column) -> Column:
    """Hour of day 0-23 in UTC, whatever the session time zone."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("int")

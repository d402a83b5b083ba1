"""Shapes of feed text and strict typed casts.

Feeds arrive as text. A value only becomes typed when its text has the contract's
exact shape, so nothing depends on how lenient an engine's cast happens to be
(Spark would accept ``1e3`` as a decimal and a slash date as a timestamp).
Patterns are anchored with ``^`` and ``\\z`` so a trailing newline never matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact text shapes of feed values.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MASKED_PAN_PATTERN = r"^[0-9]{6}\*{4,9}[0-9]{4}\z"
# A run of 13 to 19 digits: what a full card number looks like.
PAN_RUN_PATTERN = r"[0-9]{13,19}"
PAN_VALUE_PATTERN = r"^[0-9]{13,19}\z"

MONEY_TYPE = "decimal(18,4)"
SUM_TYPE = "decimal(28,4)"
REDACTED = "***REDACTED***"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: str | Column) -> Column:
    """True when the text is ``-?digits[.digits]``; null for null."""
    return col_of(c).rlike(DECIMAL_PATTERN)


def parse_money(c: str | Column) -> Column:
    """Exact decimal(18,4) of well-shaped text, else null."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(MONEY_TYPE))


def parse_int(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_timestamp(c: str | Column) -> Column:
    """UTC instant of ``YYYY-MM-DDThh:mm:ssZ`` text, else null (real dates only)."""
    c = col_of(c)
    return F.when(
        c.rlike(TIMESTAMP_PATTERN),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )


def parse_date(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


PARSERS = {
    "money": parse_money,
    "int": parse_int,
    "timestamp": parse_timestamp,
    "date": parse_date,
}

SPARK_TYPES = {"money": MONEY_TYPE, "int": "int", "timestamp": "timestamp", "date": "date"}


def parse_as(c: str | Column, kind: str) -> Column:
    """Typed value of ``c`` for a column kind of ``catalog.FEED_TYPES``."""
    return PARSERS[kind](c).cast(SPARK_TYPES[kind])


def redact_pan_runs(c: str | Column) -> Column:
    """Replace every run of 13-19 digits with the redaction marker.

    A longer run is consumed 19 digits at a time, so what remains of it is shorter
    than 13 digits or is replaced in turn."""
    return F.regexp_replace(col_of(c), PAN_RUN_PATTERN, REDACTED)


def blank(c: str | Column) -> Column:
    """Null or empty text."""
    c = col_of(c)
    return c.isNull() | (c == "")

"""UUID version 7 inspection: shape, version and variant, and the embedded time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import col_of

UUID_V7_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-7[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"


def is_uuid_v7(value: str | Column) -> Column:
    return F.coalesce(col_of(value).rlike(UUID_V7_PATTERN), F.lit(False))


def uuid_v7_time(value: str | Column) -> Column:
    """Creation time held in the first 48 bits (Unix milliseconds), for v7 ids only."""
    v = col_of(value)
    millis_hex = F.concat(F.substring(v, 1, 8), F.substring(v, 10, 4))
    millis = F.conv(millis_hex, 16, 10).cast("long")
    return F.when(is_uuid_v7(v), F.timestamp_millis(millis))

"""The business calendar: a business day in a fixed-offset zone that rolls at a
cut-off hour (Asia/Tokyo, UTC+9, 22:00 by default).

Computed from epoch seconds, so the result never depends on the session time zone.
The zone must have a fixed offset; Asia/Tokyo has had no daylight saving since 1951.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom import catalog
from ledgerloom.functions.text import col_of

DAY_SECONDS = 86400


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("date")


def _shift_seconds(offset_hours: int, cutoff_hour: int) -> int:
    # Local time at or after the cut-off belongs to the next business day.
    return offset_hours * 3600 + (24 - cutoff_hour) * 3600


def business_day_number(ts: str | Column,
                        offset_hours: int = catalog.BUSINESS_UTC_OFFSET_HOURS,
                        cutoff_hour: int = catalog.BUSINESS_CUTOFF_HOUR) -> Column:
    seconds = F.unix_seconds(col_of(ts)) + _shift_seconds(offset_hours, cutoff_hour)
    return F.floor(seconds / DAY_SECONDS).cast("int")


def business_date(ts: str | Column,
                  offset_hours: int = catalog.BUSINESS_UTC_OFFSET_HOURS,
                  cutoff_hour: int = catalog.BUSINESS_CUTOFF_HOUR) -> Column:
    """Business date of a UTC instant."""
    return F.date_add(_epoch(), business_day_number(ts, offset_hours, cutoff_hour))


def local_date(ts: str | Column,
               offset_hours: int = catalog.BUSINESS_UTC_OFFSET_HOURS) -> Column:
    """Calendar date of a UTC instant in the business zone (no cut-off)."""
    seconds = F.unix_seconds(col_of(ts)) + offset_hours * 3600
    return F.date_add(_epoch(), F.floor(seconds / DAY_SECONDS).cast("int"))


def before_cutoff(ts: str | Column,
                  offset_hours: int = catalog.BUSINESS_UTC_OFFSET_HOURS,
                  cutoff_hour: int = catalog.BUSINESS_CUTOFF_HOUR) -> Column:
    """True when the local time of day is before the cut-off."""
    micros = F.unix_micros(col_of(ts)) + F.lit(offset_hours * 3600 * 1_000_000)
    return F.pmod(micros, F.lit(DAY_SECONDS * 1_000_000)) < F.lit(cutoff_hour * 3600 * 1_000_000)


def day_bounds(business_date_col: str | Column,
               offset_hours: int = catalog.BUSINESS_UTC_OFFSET_HOURS,
               cutoff_hour: int = catalog.BUSINESS_CUTOFF_HOUR) -> tuple[Column, Column]:
    """UTC instants [start, end) of a business date."""
    days = F.datediff(col_of(business_date_col), _epoch()).cast("long")
    end_seconds = days * DAY_SECONDS + (cutoff_hour - offset_hours) * 3600
    return (F.timestamp_seconds(end_seconds - DAY_SECONDS), F.timestamp_seconds(end_seconds))


def utc_text(ts: str | Column) -> Column:
    """``YYYY-MM-DDThh:mm:ssZ`` text of a UTC instant, independent of session zone."""
    seconds = F.unix_seconds(col_of(ts))
    day = F.date_add(_epoch(), F.floor(seconds / DAY_SECONDS).cast("int"))
    sod = F.pmod(seconds, F.lit(DAY_SECONDS))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_format(day, "yyyy-MM-dd"), F.lit("T"),
        two(F.floor(sod / 3600)), F.lit(":"), two(F.floor(F.pmod(sod, F.lit(3600)) / 60)),
        F.lit(":"), two(F.pmod(sod, F.lit(60))), F.lit("Z"),
    )

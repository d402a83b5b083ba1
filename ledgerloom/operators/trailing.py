"""Running sums over the time up to each row, for keys of any size.

Time is cut into short slices. A row's window is what was inside it when the row's slice
began, plus what has come in since, minus what has gone out since. The first part comes
from sums per slice, which Spark combines before the shuffle; the rest needs the rows of one
slice only. So a key that holds a third of all rows is spread over as many tasks
as it has busy slices, within a single day too, and the sums are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTE_MICROS = 60_000_000


@dataclass(frozen=True)
class TrailingSum:
    """The sum of ``value`` over rows with equal ``keys`` in the ``minutes`` up to a row."""

    name: str
    keys: tuple[str, ...]
    minutes: int
    value: Column


def with_trailing_sums(df: DataFrame, sums: list[TrailingSum], slice_minutes: int = 10) -> DataFrame:
    """``df`` with a column for each of ``sums``, over rows with ``ts`` in (ts - minutes, ts].

    Rows with equal times are in each other's windows. A row without ``ts`` or without the first
    key is in no window and gets null; further keys match when both are null. Null values count as nothing.
    The first key must be the same in all sums, so that one shuffle serves them all, and
    each width must be a multiple of ``slice_minutes``."""
    first, width = sums[0].keys[0], slice_minutes * MINUTE_MICROS
    if any(s.keys[0] != first or s.minutes % slice_minutes for s in sums):
        raise ValueError("sums need the same first key and widths of whole slices")
    timed = F.col(first).isNotNull() & F.col("ts").isNotNull()
    values = df.filter(timed).select(*df.columns, F.unix_micros("ts").alias("_t"),
                                     *[s.value.alias(f"_v{i}") for i, s in enumerate(sums)])

    def event(after_minutes: int, **changes: Column) -> Column:
        amounts = [changes.get(f"_v{i}", F.lit(None)).cast(values.schema[f"_v{i}"].dataType).alias(f"_e{i}")
                   for i in range(len(sums))]
        return F.struct((F.col("_t") + F.lit(after_minutes * MINUTE_MICROS)).alias("_at"),
                        F.lit(after_minutes == 0).alias("_asks"), *amounts)

    enters = event(0, **{f"_v{i}": F.col(f"_v{i}") for i in range(len(sums))})
    leaves = [event(s.minutes, **{f"_v{i}": -F.col(f"_v{i}")}) for i, s in enumerate(sums)]
    at_slice = F.floor(F.col("_at") / F.lit(width)).cast("long")
    events = (values.select(*df.columns, F.inline(F.array(enters, *leaves)))
              .withColumn("_slice", at_slice))
    for i, s in enumerate(sums):
        events = events.unionByName(_inside_at_start(values, s, f"_v{i}", width)
                                    .withColumnRenamed("_inside", f"_e{i}"), allowMissingColumns=True)
    running = [F.sum(f"_e{i}").over(Window.partitionBy(*s.keys, "_slice").orderBy("_at")
                                    .rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias(s.name)
               for i, s in enumerate(sums)]
    summed = events.select(*df.columns, "_asks", *running).filter("_asks").drop("_asks")
    return summed.unionByName(df.filter(~timed), allowMissingColumns=True)


def _inside_at_start(values: DataFrame, wanted: TrailingSum, value: str, width: int) -> DataFrame:
    """What each slice with rows finds inside the window as it begins, as an event at its start."""
    slices = wanted.minutes * MINUTE_MICROS // width
    per_slice = (values.groupBy(*wanted.keys, F.floor(F.col("_t") / F.lit(width)).cast("long").alias("_slice"))
                 .agg(F.sum(value).alias("_sum")))
    before = Window.partitionBy(*wanted.keys).orderBy("_slice").rangeBetween(-slices, -1)
    return per_slice.select(*wanted.keys, "_slice", (F.col("_slice") * F.lit(width)).alias("_at"),
                            F.lit(False).alias("_asks"), F.sum("_sum").over(before).alias("_inside"))

"""Sums over the time up to each row, against adding up all rows one by one."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.trailing import TrailingSum, with_trailing_sums

START = datetime(2026, 9, 13, 23, 0, tzinfo=timezone.utc)
SCHEMA = "id int, card string, currency string, ts timestamp, amount long"


def sums(*widths):
    return [TrailingSum("n", ("card",), widths[0], F.lit(1)),
            TrailingSum("total", ("card", "currency"), widths[1], F.col("amount"))]


def plain(rows, minutes, same):
    """Rows in each row's window, found by comparing all rows."""
    return {r[0]: [o for o in rows if same(r, o) and r[3] - timedelta(minutes=minutes) < o[3] <= r[3]]
            for r in rows if r[1] is not None and r[3] is not None}


def test_sums_equal_adding_up_every_window(spark):
    rng = random.Random(5)
    # Made-up purchases of one busy card and two others, many on the same second or exactly one width apart.
    rows = [(i, rng.choice(["busy"] * 4 + ["a", "b"]), rng.choice(["JPY", "USD", None]),
             START + timedelta(seconds=rng.choice([30, 600, 3600]) * rng.randrange(60)),
             rng.choice([None, -3, 5, 70])) for i in range(700)]
    odd = [(900, None, "JPY", START, 1), (901, None, "JPY", START, 2), (902, "a", "JPY", None, 4)]
    df = spark.createDataFrame(rows + odd, SCHEMA)
    got = {r.id: (r.n, r.total or 0) for r in with_trailing_sums(df, sums(60, 1440)).collect()}
    hour = plain(rows, 60, lambda r, o: r[1] == o[1])
    day = plain(rows, 1440, lambda r, o: r[1:3] == o[1:3])
    want = {i: (len(hour[i]), sum(r[4] or 0 for r in day[i])) for i in hour}
    assert got == want | {900: (None, 0), 901: (None, 0), 902: (None, 0)}


def test_a_busy_day_is_spread_over_its_slices(spark):
    df = spark.range(50_000).select(
        F.col("id").cast("int"), F.lit("busy").alias("card"), F.lit("JPY").alias("currency"),
        (F.lit(START) + F.make_dt_interval(secs=F.col("id"))).alias("ts"), F.lit(1).alias("amount"))
    found = with_trailing_sums(df, sums(60, 1440))
    wrong = found.filter((F.col("n") != F.least(F.col("id") + 1, F.lit(3600))) | (F.col("total") != F.col("id") + 1))
    assert found.count() == 50_000 and wrong.count() == 0
    tasks = found.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and max(r["count"] for r in tasks) < 25_000


def test_widths_must_be_whole_slices(spark):
    with pytest.raises(ValueError):
        with_trailing_sums(spark.createDataFrame([], SCHEMA), sums(60, 1445))

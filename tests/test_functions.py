"""Scalar building blocks: fees, rounding, minor units, calendar, cards, ids."""

from __future__ import annotations

import hashlib
import hmac
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from ledgerloom.functions import calendar, cards, ids, text
from ledgerloom.operators.validation import money_text_check


def _utc(*a):
    return datetime(*a, tzinfo=timezone.utc)


def test_money_text_verdicts(spark):
    rows = [("5000.00", "JPY", "OK"), ("50.25", "USD", "OK"), ("5000.50", "JPY", "EXCESS_DECIMALS"),
            ("50.2545", "USD", "EXCESS_DECIMALS"), ("1e3", "JPY", "NOT_A_NUMBER"),
            ("12,000", "JPY", "NOT_A_NUMBER"), (None, "JPY", "NOT_A_NUMBER"),
            ("10", "ZZZ", "UNKNOWN_CURRENCY"), ("10", " JPY", "UNKNOWN_CURRENCY"),
            ("10", None, "UNKNOWN_CURRENCY"), ("1" * 20, "JPY", "OUT_OF_RANGE"),
            (" 10", "JPY", "NOT_A_NUMBER"), ("-5", "USD", "OK")]
    df = spark.createDataFrame(rows, "t string, c string, want string")
    got = df.select("want", money_text_check(F.col("t"), F.col("c")).alias("v")).collect()
    assert all(r.want == r.v for r in got), got


def test_strict_parsers(spark):
    df = spark.createDataFrame([("2026-09-14T21:59:00Z", "2026-02-30", "12"),
                                ("2026/09/14 10:00:00", "2026-13-45", "1.5"),
                                ("2026-09-14T10:00:00Z\n", "2026-09-14", "-3")],
                               "ts string, d string, i string")
    rows = df.select(text.parse_timestamp("ts").alias("ts"), text.parse_date("d").alias("d"),
                     text.parse_int("i").alias("i")).collect()
    assert rows[0].ts is not None and rows[0].d is None and rows[0].i == 12
    assert rows[1].ts is None and rows[1].d is None and rows[1].i is None
    assert rows[2].ts is None and rows[2].d == date(2026, 9, 14) and rows[2].i == -3


def test_business_calendar_cutoff(spark):
    cases = [
        (_utc(2026, 9, 14, 12, 59, 59), date(2026, 9, 14), True),   # 21:59:59 Tokyo
        (_utc(2026, 9, 14, 13, 0, 0), date(2026, 9, 15), False),    # 22:00 Tokyo
        (_utc(2026, 9, 30, 14, 0, 0), date(2026, 10, 1), False),    # 30 Sep 23:00 Tokyo
        (_utc(2026, 9, 14, 20, 0, 0), date(2026, 9, 15), True),     # 15th 05:00 Tokyo
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "ts timestamp")
    rows = df.select(calendar.business_date("ts").alias("bd"),
                     calendar.before_cutoff("ts").alias("before")).collect()
    assert [(r.bd, r.before) for r in rows] == [(c[1], c[2]) for c in cases]
    start, end = calendar.day_bounds(F.lit(date(2026, 9, 15)))
    b = spark.range(1).select(start.alias("s"), end.alias("e"),
                              calendar.utc_text(start).alias("st")).first()
    assert b.st == "2026-09-14T13:00:00Z"
    assert (b.e - b.s).total_seconds() == 86400


def test_business_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(_utc(2026, 9, 14, 13, 0, 0),)], "ts timestamp")
    before = df.select(calendar.business_date("ts")).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = df.select(calendar.business_date("ts")).first()[0]
        assert df.select(calendar.utc_text("ts")).first()[0] == "2026-09-14T13:00:00Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == date(2026, 9, 15)


def test_card_token_matches_python_hmac(spark):
    # Card numbers made up for the test.
    pans = ["4111111111111111", "60114074465736310", "5555555555554444"]
    key = "synthetic-token-secret-01"
    df = spark.createDataFrame([(p,) for p in pans], "pan string")
    rows = df.select(cards.card_token("pan", key).alias("t"), cards.mask_pan("pan").alias("m")) \
        .collect()
    for p, r in zip(pans, rows):
        want = "tok_" + hmac.new(key.encode(), p.encode(), hashlib.sha256).hexdigest()[:40]
        assert r.t == want
    assert rows[0].m == "411111******1111"


def test_long_hmac_key_is_hashed_first(spark):
    key = "k" * 100
    df = spark.createDataFrame([("4111111111111111",)], "pan string")
    got = df.select(cards.hmac_sha256_hex("pan", key)).first()[0]
    assert got == hmac.new(key.encode(), b"4111111111111111", hashlib.sha256).hexdigest()


def test_card_expiry_last_day(spark):
    df = spark.createDataFrame([(12, 2026), (2, 2028), (13, 2026), (None, 2026)], "m int, y int")
    days = [r[0] for r in df.select(cards.last_valid_day("m", "y")).collect()]
    assert days == [date(2026, 12, 31), date(2028, 2, 29), None, None]


def test_uuid_v7(spark):
    good = "01a059ff-cee0-7006-8000-0138588e9950"
    df = spark.createDataFrame([(good,), (good.upper(),), ("01a059ff-cee0-4006-8000-0138588e9950",),
                                ("01a059ff-cee0-7006-c000-0138588e9950",), (None,)], "id string")
    rows = df.select(ids.is_uuid_v7("id").alias("v"), ids.uuid_v7_time("id").alias("t")).collect()
    assert [r.v for r in rows] == [True, False, False, False, False]
    millis = int("01a059ffcee0", 16)
    assert rows[0].t == datetime.fromtimestamp(millis / 1000, tz=timezone.utc).replace(tzinfo=None) \
        or rows[0].t.timestamp() * 1000 == millis

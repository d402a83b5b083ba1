"""Trial balance, audit coverage, money matching and traces, on rows made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from ledgerloom.operators import crosschecks

LEGS = ("payment_id string, journal_id string, journal_type string, account_code string, direction string, "
        "amount decimal(18,4), currency string, business_date date")


def leg(payment, journal, kind, direction, amount, day=1, account="A", currency="USD"):
    return payment, journal, kind, account, direction, Decimal(amount), currency, day and date(2026, 9, day)


def test_trial_balance_carries_balances_over(spark):
    legs = spark.createDataFrame([leg("p", "j", "CAPTURE", "DEBIT", 5), leg("p", "j", "CAPTURE", "CREDIT", 2),
                                  leg("p", "j", "CAPTURE", "CREDIT", 7, day=3), leg("p", "j", "CAPTURE", "DEBIT", 1, day=None),
                                  leg("p", "j", "CAPTURE", "DEBIT", 9, currency=None)], LEGS)
    rows = {(r.currency, r.business_date and r.business_date.day): tuple(map(int, r[3:])) for r in
            crosschecks.trial_balance(legs).collect()}
    assert rows == {("USD", None): (0, 1, 0, 1), ("USD", 1): (1, 5, 2, 4), ("USD", 3): (4, 0, 7, -3), (None, 1): (0, 9, 0, 9)}


def test_audit_coverage_finds_missing_and_extra_records(spark):
    legs = spark.createDataFrame([leg(p, j, k, d, 1) for p, j, k in [
        ("fine", "j1", "CAPTURE"), ("missing", "j2", "REFUND"), ("twice", "j3", "CAPTURE"), (None, "j4", "CAPTURE")]
        for d in ("DEBIT", "CREDIT")], LEGS)
    events = spark.createDataFrame(
        [("PAYMENT", "fine", "CAPTURE"), ("PAYMENT", "twice", "CAPTURE"), ("PAYMENT", "twice", "CAPTURE"),
         ("PAYMENT", "alone", "REVERSAL"), ("CARD", "missing", "REFUND"), ("PAYMENT", "fine", "AUTHORIZE")],
        "entity_type string, entity_id string, action string")
    assert {tuple(r) for r in crosschecks.audit_coverage(legs, events).collect()} == {
        ("missing", "REFUND", 1, 0, "MISSING_AUDIT"), ("twice", "CAPTURE", 1, 2, "EXTRA_AUDIT"),
        ("alone", "REVERSAL", 0, 1, "EXTRA_AUDIT")}


def test_money_that_disagrees_is_listed(spark):
    payments = spark.createDataFrame(
        [("waiting", "CAPTURED", 5, None), ("uncleared", "SETTLED", 5, None), ("fine", "REFUNDED", 5, 2), ("short", "SETTLED", 5, 2)],
        "payment_id string, status string, captured int, refunded int").selectExpr(
        "payment_id", "'USD' currency", "status", "cast(captured as decimal(18,4)) captured_amount",
        "cast(refunded as decimal(18,4)) refunded_amount")
    legs = spark.createDataFrame([leg(p, "j", "CAPTURE", "DEBIT", 5) for p in ("waiting", "uncleared", "fine", "short")]
                                 + [leg("fine", "k", "REFUND", "DEBIT", 2), leg("short", "k", "REFUND", "DEBIT", 1)], LEGS)
    clearing = spark.createDataFrame(
        [(p, "USD", k, Decimal(n)) for p in ("fine", "short") for k, n in (("PURCHASE", 5), ("REFUND", -2))],
        "payment_id string, currency string, transaction_type string, gross_amount decimal(18,4)")
    got = {(r.payment_id, r.side, *map(int, r[3:])) for r in
           crosschecks.payment_money_match(payments, legs, clearing).collect()}
    assert got == {("uncleared", "CAPTURE", 5, 5, 0), ("short", "REFUND", 2, 1, 2)}


def test_a_trace_by_card_orders_all_records(spark):
    at = datetime(2026, 9, 1, 12, tzinfo=timezone.utc)
    feed = spark.createDataFrame([("x", "p1", "t1", at, "CAPTURED"), ("y", "p2", "t2", at, "CAPTURED"), (None, "p3", "t1", at, "FAILED")],
                                 "correlation_id string, payment_id string, card_token string, ingested_at timestamp, status string")
    ledger = spark.createDataFrame([("x", "e1", "2026-09-01T11:00:00Z", "CAPTURE"), ("x", "e2", "yesterday", "CAPTURE")],
                                   "correlation_id string, entry_id string, posted_at string, journal_type string")
    clearing = spark.createDataFrame([], "correlation_id string, clearing_record_id string, cleared_at string, transaction_type string")
    audit = spark.createDataFrame([("x", "a1", at, "CAPTURE")],
                                  "correlation_id string, audit_event_id string, occurred_at timestamp, action string")
    cards = spark.createDataFrame([("c1", "t1"), ("c2", "t2")], "card_id string, card_token string")
    tables = feed, ledger, clearing, audit
    rows = crosschecks.correlation_trace(*tables, card_ids=cards.where("card_id = 'c1'").select("card_id"), cards=cards).collect()
    assert [(r.correlation_id, r.record_id) for r in sorted(rows, key=lambda r: r.seq)] == [
        ("x", "e1"), ("x", "a1"), ("x", "p1"), ("x", "e2")]
    assert crosschecks.correlation_trace(*tables).count() == 5

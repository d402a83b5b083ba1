"""Validation rules, quarantine and survivor selection on hand-built rows."""

from __future__ import annotations

import re

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom import catalog
from ledgerloom.operators import validation as V
from ledgerloom.sources.landing import raw_schema

T0 = datetime(2026, 9, 15, 3, 0, tzinfo=timezone.utc)
T1 = datetime(2026, 9, 16, 3, 0, tzinfo=timezone.utc)

PAYMENT = dict(
    payment_id="p1", correlation_id="c1", merchant_id="m1", terminal_id="t1",
    card_token="tok_" + "a" * 40, pan_masked="411111******1111", card_scheme="VISA",
    amount="5000", currency="JPY", authorized_amount="5000", captured_amount="5000",
    refunded_amount="0", status="SETTLED", mcc="5411", auth_code="A1B2C3",
    risk_decision="APPROVE", risk_score="0", decline_reason=None,
    created_at="2026-09-14T10:00:00Z", authorized_at="2026-09-14T10:00:05Z",
    captured_at="2026-09-14T10:10:00Z", business_date="2026-09-14", batch_id="B20260914001",
    schema_version="1", _rescued_data=None,
    source_file="payments_2026-09-14_B20260914001_v1.csv", ingested_at=T0,
)


def feed(spark, dataset, rows):
    schema = raw_schema(dataset).add("source_file", "string").add("ingested_at", "timestamp")
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def reasons(spark, dataset, rows):
    return [r[0] for r in V.tag(feed(spark, dataset, rows), dataset).select(V.REASON).collect()]


PAYMENT_CASES = [
    ({}, None),
    ({"_rescued_data": "a,b,c"}, "MALFORMED_ROW"),
    ({"payment_id": None}, "MALFORMED_ROW"),
    ({"amount": None}, "MISSING_REQUIRED_FIELD"),
    ({"status": None, "pan_masked": "4111111111111111"}, "MISSING_REQUIRED_FIELD"),
    # A raw card number made up for the test.
    ({"pan_masked": "4111111111111111"}, "UNMASKED_PAN"),
    ({"pan_masked": None}, None),
    ({"pan_masked": "411111******1111\n"}, "UNMASKED_PAN"),
    ({"currency": "ZZZ"}, "UNKNOWN_CURRENCY"),
    ({"currency": " JPY"}, "UNKNOWN_CURRENCY"),
    ({"amount": "12,000"}, "MALFORMED_AMOUNT"),
    ({"amount": "1e3"}, "MALFORMED_AMOUNT"),
    ({"amount": "-5"}, "NEGATIVE_AMOUNT"),
    ({"amount": "5000.50"}, "INVALID_MINOR_UNITS"),
    ({"amount": "5000.00"}, None),
    ({"amount": "50.25", "currency": "USD", "authorized_amount": "50.25",
      "captured_amount": "50.25"}, None),
    ({"status": "settled"}, "UNKNOWN_STATUS"),
    ({"status": "DECLINED", "decline_reason": ""}, "MISSING_DECLINE_REASON"),
    ({"status": "DECLINED", "decline_reason": "x" * 5000}, None),
    ({"authorized_amount": "6000", "captured_amount": None}, "AUTHORIZED_EXCEEDS_REQUESTED"),
    ({"captured_amount": "5001"}, "CAPTURED_EXCEEDS_AUTHORIZED"),
    ({"refunded_amount": "5001"}, "REFUNDED_EXCEEDS_CAPTURED"),
    ({"authorized_amount": "abc", "captured_amount": None}, "UNCASTABLE_VALUE"),
    ({"created_at": "2026/09/14 10:00:00"}, "MALFORMED_TIMESTAMP"),
    ({"created_at": "2026-02-30T10:00:00Z"}, "UNCASTABLE_VALUE"),
    ({"business_date": "14-09-2026"}, "MALFORMED_BUSINESS_DATE"),
    ({"business_date": "2026-13-45"}, "UNCASTABLE_VALUE"),
    ({"amount": "9" * 20}, "UNCASTABLE_VALUE"),
    ({"risk_score": "high"}, "UNCASTABLE_VALUE"),
    ({"authorized_at": "2026-09-14 10:00:05"}, "UNCASTABLE_VALUE"),
]


@pytest.mark.parametrize("change,want", PAYMENT_CASES)
def test_payment_rules(spark, change, want):
    assert reasons(spark, "payments", [{**PAYMENT, **change}]) == [want]


LEDGER = dict(entry_id="e1", journal_id="j1", correlation_id="c1", payment_id="p1",
              account_code="DUE_FROM_ISSUER", account_type="ASSET", direction="DEBIT",
              amount="100", currency="JPY", journal_type="CAPTURE",
              posted_at="2026-09-14T10:00:00Z", business_date="2026-09-14",
              batch_id="B20260914001", schema_version="1",
              source_file="ledger_entries_2026-09-14_B20260914001_v1.csv", ingested_at=T0)


@pytest.mark.parametrize("change,want", [
    ({}, None), ({"entry_id": None}, "MALFORMED_ROW"), ({"journal_id": None}, "MISSING_REQUIRED_FIELD"),
    ({"currency": "ZZZ"}, "UNKNOWN_CURRENCY"), ({"currency": None}, None),
    ({"amount": "1.5e3"}, "MALFORMED_AMOUNT"), ({"amount": "-1"}, "NEGATIVE_AMOUNT"),
    ({"amount": "1.5"}, "INVALID_MINOR_UNITS"), ({"direction": "debit"}, "UNKNOWN_DIRECTION"),
    ({"posted_at": "yesterday"}, "UNCASTABLE_VALUE"),
])
def test_ledger_rules(spark, change, want):
    assert reasons(spark, "ledger_entries", [{**LEDGER, **change}]) == [want]


CLEARING = dict(clearing_record_id="r1", batch_id="B20260914001", correlation_id="c1",
                payment_id="p1", acquirer_id="ACQ-0001", issuer_id="ISS-0001", merchant_id="m1",
                gross_amount="5000", interchange_fee="100", scheme_fee="15", acquirer_margin="50",
                net_to_merchant="4835", currency="JPY", transaction_type="PURCHASE",
                business_date="2026-09-14", cleared_at="2026-09-14T12:00:00Z", schema_version="1",
                source_file="clearing_2026-09-14_B20260914001_v1.csv", ingested_at=T0)


@pytest.mark.parametrize("change,want", [
    ({}, None), ({"gross_amount": "n/a"}, "MALFORMED_AMOUNT"),
    ({"transaction_type": " refund"}, "UNKNOWN_TRANSACTION_TYPE"),
    ({"transaction_type": "CHARGEBACK"}, "UNKNOWN_TRANSACTION_TYPE"),
    ({"net_to_merchant": "4836"}, "FEE_RECONCILIATION_FAILED"),
    ({"interchange_fee": None}, None),
    ({"interchange_fee": "x"}, "UNCASTABLE_VALUE"),
    ({"transaction_type": "REFUND", "gross_amount": "-5000", "interchange_fee": "-100",
      "scheme_fee": "-15", "acquirer_margin": "-50", "net_to_merchant": "-4835"}, None),
])
def test_clearing_rules(spark, change, want):
    assert reasons(spark, "clearing", [{**CLEARING, **change}]) == [want]


SETTLEMENT = dict(settlement_id="s1", batch_id="B20260914001", participant_id="ISS-0001",
                  participant_type="ISSUER", business_date="2026-09-14", gross_debits="4900",
                  gross_credits="0", net_amount="4900", currency="JPY", transaction_count="1",
                  status="EXECUTED", executed_at="2026-09-15T01:00:00Z", schema_version="1",
                  source_file="settlement_2026-09-14_B20260914001_v1.csv", ingested_at=T0)


@pytest.mark.parametrize("change,want", [
    ({}, None), ({"participant_type": "PROCESSOR"}, "UNKNOWN_PARTICIPANT_TYPE"),
    ({"status": "SETTLED"}, "UNKNOWN_STATUS"), ({"net_amount": "4901"}, "NET_DOES_NOT_RECONCILE"),
    ({"executed_at": ""}, "EXECUTED_WITHOUT_TIMESTAMP"),
    ({"status": "PENDING", "executed_at": None}, None),
    ({"transaction_count": "1.0"}, "UNCASTABLE_VALUE"),
])
def test_settlement_rules(spark, change, want):
    assert reasons(spark, "settlement", [{**SETTLEMENT, **change}]) == [want]


def test_every_reason_is_reachable():
    names = {n for ds in catalog.DATASETS for n in V.reasons_for(ds)}
    planted = {w for _, w in PAYMENT_CASES if w}
    assert planted <= names
    assert len(V.reasons_for("payments")) == 15


def test_survivor_order(spark):
    rows = [
        {**PAYMENT, "status": "CAPTURED", "ingested_at": T0},
        {**PAYMENT, "status": "SETTLED", "ingested_at": T1,
         "source_file": "payments_2026-09-15_B20260915001_v1.csv"},
        {**PAYMENT, "status": "CLEARED", "ingested_at": T1,
         "source_file": "payments_2026-09-15_B20260915001_v2.csv"},
        # Same load and file: the smaller remaining values win, nulls first.
        {**PAYMENT, "payment_id": "p2", "auth_code": "ZZZZZZ"},
        {**PAYMENT, "payment_id": "p2", "auth_code": None},
        {**PAYMENT, "payment_id": "p2", "auth_code": "AAAAAA"},
    ]
    parts = V.silver_parts(feed(spark, "payments", rows), "payments")
    got = {r.payment_id: r for r in parts.silver.collect()}
    assert got["p1"].status == "SETTLED"
    assert got["p1"].source_file.endswith("B20260915001_v1.csv")
    assert got["p2"].auth_code is None
    assert got["p1"].amount == Decimal("5000")
    assert parts.silver.columns == V.silver_columns("payments")
    report = V.silver_report(parts).first()
    assert (report.rows_in, report.clean, report.quarantined, report.duplicates_removed) == (6, 6, 0, 4)


def test_quarantine_redacts_card_numbers(spark):
    # Raw card numbers below are made up for the test.
    rows = [{**PAYMENT, "pan_masked": "4111111111111111"},
            {**PAYMENT, "payment_id": None, "pan_masked": None,
             "_rescued_data": "p9,4111111111111111,99999999999999999999999999"}]
    parts = V.silver_parts(feed(spark, "payments", rows), "payments")
    q = V.quarantine_rows(parts.rejected, "payments").orderBy("reason").collect()
    assert [r.reason for r in q] == ["MALFORMED_ROW", "UNMASKED_PAN"]
    assert all(r.pan_masked == V.REDACTED for r in q)
    assert q[0].rescued_data == f"p9,{V.REDACTED},{V.REDACTED}9999999"
    assert q[0].detail == "dataset=payments source_file=payments_2026-09-14_B20260914001_v1.csv"
    assert q[0].record_key is None
    assert not any(re.search(r"[0-9]{13}", v) for r in q for v in r if isinstance(v, str))


def test_journal_gate(spark):
    legs = [{**LEDGER, "entry_id": "e1"},
            {**LEDGER, "entry_id": "e2", "direction": "CREDIT", "account_code": "DUE_TO_ACQUIRER"},
            {**LEDGER, "entry_id": "e3", "journal_id": "j2"},
            {**LEDGER, "entry_id": "e4", "journal_id": "j2", "direction": "CREDIT", "amount": "99"}]
    silver = V.silver_table(feed(spark, "ledger_entries", legs), "ledger_entries")
    gate = V.journal_balance_gate(silver).collect()
    assert [(r.journal_id, r.imbalance) for r in gate] == [("j2", Decimal("1"))]
    with pytest.raises(V.UnbalancedLedger, match="j2"):
        V.assert_journals_balance(silver)
    V.assert_journals_balance(silver.filter(F.col("journal_id") == "j1"))


def test_survivors_ignore_input_order_and_partitioning(spark, sf001):
    from ledgerloom.sources.tables import read_table

    raw = read_table(spark, sf001, "payment_feed")
    base = V.silver_table(raw, "payments")
    shuffled = V.silver_table(raw.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5)),
                              "payments")
    assert base.count() == shuffled.count()
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_amounts_are_compared_with_all_their_decimals(spark):
    record = dict(clearing_record_id="c1", gross_amount="10.00001", interchange_fee="1", scheme_fee="1", acquirer_margin="1",
                  net_to_merchant="7.00001", currency="USD", transaction_type="PURCHASE", ingested_at=T0)
    off = {**record, "net_to_merchant": "7.00002"}
    assert reasons(spark, "clearing", [record, off]) == [None, "FEE_RECONCILIATION_FAILED"]

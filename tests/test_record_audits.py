"""Audits of single records. All records are made up, most with one fault each."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from ledgerloom.operators.record_audits import operation_audit, payment_audit

T = [datetime(2026, 9, 14, hour) for hour in range(4)]
GOOD = {"amount": 500, "authorized_amount": 500, "captured_amount": 400, "refunded_amount": 0, "currency": "JPY", "status": "SETTLED",
        "created_at": T[0], "authorized_at": T[1], "captured_at": T[2], "decline_reason": None, "mcc": "5411",
        "risk_decision": "APPROVE", "risk_score": 100}
TYPES = {"amount": "decimal(18,4)", "_at": "timestamp", "ts": "timestamp", "score": "int", "applied": "decimal(18,4)", "succeeded": "boolean"}


def table(spark, key, default, changes):
    """One record for each of ``changes``, named by its place."""
    rows = [(str(i), *(Decimal(str(v)) if k.endswith(("amount", "applied")) and v is not None else v for k, v in (default | c).items()))
            for i, c in enumerate(changes)]
    kinds = (next((t for end, t in TYPES.items() if k.endswith(end)), "string") for k in default)
    return spark.createDataFrame(rows, f"{key} string, " + ", ".join(f"{k} {t}" for k, t in zip(default, kinds)))


def test_payments(spark):
    cases = [
        ({}, set()),
        ({"amount": 0, "authorized_amount": None, "captured_amount": None, "authorized_at": None, "captured_at": None, "status": "RECEIVED"},
         {"amount is not positive"}),
        ({"captured_amount": 500.5}, {"captured_amount exceeds authorized_amount", "captured_amount is no whole number of minor units"}),
        ({"captured_amount": 400.5, "currency": "USD"}, set()),
        ({"refunded_amount": 401}, {"refunded_amount exceeds captured_amount"}),
        ({"refunded_amount": -1}, {"refunded_amount is negative"}),
        ({"status": "REFUNDED", "refunded_amount": None}, {"refunded_amount is missing"}),
        ({"captured_at": T[0]}, {"captured_at without an earlier authorized_at"}),
        ({"captured_at": None}, {"captured_at is missing"}),
        ({"status": "DECLINED"}, {"decline_reason is missing"}),
        ({"mcc": "54a1", "currency": "jpy", "risk_score": 101, "risk_decision": "OK"},
         {"mcc is malformed", "currency is malformed", "risk_score is malformed", "risk_decision is malformed"}),
    ]
    found = {}
    for r in payment_audit(table(spark, "payment_id", GOOD, [c for c, _ in cases])).collect():
        found.setdefault(int(r.row_id), set()).add(r.check)
    assert [found.get(i, set()) for i in range(len(cases))] == [want for _, want in cases]


def test_operations(spark):
    moved = {"command": "CAPTURE", "verdict": "ACCEPTED", "amount": None, "amount_applied": 5, "currency": None, "payment_currency": "JPY",
             "ts": T[1], "expires_at": None}
    verdicts = table(spark, "command_id", moved, [
        {}, {"amount_applied": 0}, {"amount_applied": 0, "verdict": "REFUSED"}, {"payment_currency": None},
        {"command": "AUTHORIZE", "expires_at": T[1]}, {"command": "CLEAR", "amount_applied": None, "payment_currency": None}])
    leg = {"amount": 5, "currency": "USD", "account_code": "DUE_FROM_ISSUER", "account_type": "ASSET", "direction": "DEBIT"}
    ledger = table(spark, "entry_id", leg, [{}, {"amount": 1.001}, {"account_code": "CASH"}, {"account_type": "REVENUE"}, {"direction": "debit"}])
    event = {"action": "EXPIRE", "actor_type": "SYSTEM", "reason": "hold ended"}
    events = table(spark, "audit_event_id", event, [{}, {"reason": " "}, {"reason": None, "actor_type": "CUSTOMER"}, {"actor_type": "system"}])
    request = {"idem_key": "k", "ts": T[1], "finished_at": T[2], "succeeded": True}
    requests = table(spark, "request_id", request, [{}, {"idem_key": " "}, {"finished_at": T[0]}, {"succeeded": None},
                                                    {"finished_at": None, "succeeded": None}])
    found = sorted((r.check, r.row_id) for r in operation_audit(verdicts, ledger, events, requests).collect())
    assert found == [
        ("account of another type", "3"), ("amount is no whole number of minor units", "1"), ("authorization ends before it begins", "4"),
        ("money moved without a currency", "3"), ("moved amount is not positive", "1"), ("neither debit nor credit", "4"),
        ("request finished before it began", "2"), ("request with half an outcome", "3"), ("system action without a reason", "1"),
        ("unknown account", "2"), ("unknown actor type", "3"), ("unusable idempotency key", "1")]

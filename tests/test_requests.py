"""Idempotency classes, request de-duplication and risk rules."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

from ledgerloom.operators import requests
from ledgerloom.sources.tables import read_table

REQ_SCHEMA = ("request_id string, idem_key string, endpoint string, body string, ts timestamp, "
              "finished_at timestamp, succeeded boolean")
T = datetime(2026, 9, 14, 1, 0, tzinfo=timezone.utc)


def at(seconds=0, hours=0):
    return T + timedelta(seconds=seconds, hours=hours)


def test_idempotency_classes(spark):
    body = '{"amount": "100", "currency": "JPY"}'
    same = '{ "currency":"JPY","amount":"100" }'
    rows = [
        ("r1", "k1", "POST /payments", body, at(0), at(5), True),
        ("r2", "k1", "POST /payments", same, at(2), at(3), True),      # holder still running
        ("r3", "k1", "POST /payments", same, at(10), at(11), True),    # holder finished
        ("r4", "k1", "POST /payments", '{"amount": "200"}', at(12), None, None),
        ("r5", "k1", "POST /payments/p1/capture", body, at(13), at(14), True),  # other endpoint
        ("r6", "k1", "POST /payments", body, at(hours=24), at(hours=24, seconds=1), True),
        ("f1", "k2", "POST /payments", body, at(0), at(1), False),
        ("f2", "k2", "POST /payments", '{"amount": "7"}', at(1), at(2), True),   # failed at 1: freed
        ("x1", None, "POST /payments", body, at(0), None, None),
        ("x2", "   ", "POST /payments", body, at(0), None, None),
        ("x3", "k" * 256, "POST /payments", body, at(0), None, None),
        ("x4", "k" * 255, "POST /payments", body, at(0), None, None),
    ]
    df = spark.createDataFrame(rows, REQ_SCHEMA)
    got = {r.request_id: r.outcome for r in requests.idempotent_requests(df).collect()}
    assert got == {"r1": "EXECUTED", "r2": "IN_PROGRESS", "r3": "REPLAYED", "r4": "KEY_REUSED",
                   "r5": "EXECUTED", "r6": "EXECUTED", "f1": "EXECUTED", "f2": "EXECUTED",
                   "x1": "INVALID", "x2": "INVALID", "x3": "INVALID", "x4": "EXECUTED"}


def test_request_dedup_matches_brute_force(spark, sf001):
    table = read_table(spark, sf001, "api_requests")
    got = {r.request_id for r in requests.request_dedup(table).collect()}
    by_key = defaultdict(list)
    for r in table.collect():
        key = r.idem_key
        if key is None or not key.strip() or len(key) > 255:
            continue
        by_key[(key, r.endpoint)].append(r)
    want = set()
    for reqs in by_key.values():
        last = None
        for r in sorted(reqs, key=lambda r: (r.ts, r.request_id)):
            if last is None or last <= r.ts - timedelta(hours=24):
                want.add(r.request_id)
                last = r.ts
    assert got == want


def test_risk_rules_match_brute_force(spark, sf001):
    commands = read_table(spark, sf001, "payment_commands")
    cards = read_table(spark, sf001, "cards")
    limits = dict(ceiling=150_000, velocity_limit=1, daily_limit=200_000)
    got = {r.command_id: tuple(r.rule_ids) for r in
           requests.risk_rules(commands, cards, **limits).collect()}
    card_rows = {c.card_id: c for c in cards.collect()}
    auths = {r.command_id: r for r in commands.filter("command = 'AUTHORIZE'").collect()}

    def last_day(m, y):
        nxt = date(y + (m == 12), m % 12 + 1, 1)
        return nxt - timedelta(days=1)

    def bdate(ts):
        local = ts.astimezone(timezone.utc) + timedelta(hours=9)
        return local.date() + timedelta(days=1 if local.hour >= 22 else 0)

    want = {}
    for cid, a in auths.items():
        fired = []
        if a.amount > limits["ceiling"]:
            fired.append("AMOUNT_CEILING")
        card = card_rows.get(a.card_id)
        if card is None or card.status != "ACTIVE" or bdate(a.ts) > last_day(card.expiry_month, card.expiry_year):
            fired.append("CARD_UNUSABLE")
        same = [b for b in auths.values() if a.card_id is not None and b.card_id == a.card_id]
        day = sum(b.amount for b in same
                  if b.currency == a.currency and a.ts - timedelta(hours=24) < b.ts <= a.ts)
        if same and day > limits["daily_limit"]:
            fired.append("DAILY_LIMIT")
        hour = sum(1 for b in same if a.ts - timedelta(hours=1) < b.ts <= a.ts)
        if hour > limits["velocity_limit"]:
            fired.append("VELOCITY")
        want[cid] = tuple(sorted(fired))
    assert got == want
    assert any("VELOCITY" in v for v in want.values()) and any("DAILY_LIMIT" in v for v in want.values())


def plain_outcomes(rows):
    """Requests of valid keys replayed one after another."""
    holders, out = {}, {}
    for r in sorted(rows, key=lambda r: (r.ts, r.request_id)):
        key = (r.idem_key, r.endpoint)
        h = holders.get(key)
        failed = h is not None and h.succeeded is False and h.finished_at is not None and h.finished_at <= r.ts
        if h is None or failed or r.ts - h.ts >= timedelta(hours=24):
            holders[key], out[r.request_id] = r, "EXECUTED"
        elif json.loads(h.body) != json.loads(r.body):
            out[r.request_id] = "KEY_REUSED"
        else:
            out[r.request_id] = "IN_PROGRESS" if h.finished_at is None or h.finished_at > r.ts else "REPLAYED"
    return out


def test_outcomes_match_a_plain_replay(spark, sf001):
    table = read_table(spark, sf001, "api_requests")
    got = {r.request_id: r.outcome for r in requests.idempotent_requests(table).collect()}
    valid = [r for r in table.collect() if got[r.request_id] != "INVALID"]
    assert len(got) == table.count()
    assert {r.request_id: got[r.request_id] for r in valid} == plain_outcomes(valid)


def test_one_busy_key_matches_a_plain_replay(spark):
    # Made-up retries of one key over three days, several at the same instant. Most fail, which
    # frees the key, so that the chain of holders is long.
    rows = [(f"r{i:05d}", "busy", "POST /payments", '{"a": %d}' % (i % 2), at(seconds=60 * (i // 3)),
             at(seconds=60 * (i // 3) + 30), i % 50 == 49) for i in range(12_000)]
    df = spark.createDataFrame(rows, REQ_SCHEMA)
    got = {r.request_id: r.outcome for r in requests.idempotent_requests(df).collect()}
    assert got == plain_outcomes(df.collect())
    assert set(got.values()) == {"EXECUTED", "REPLAYED", "KEY_REUSED", "IN_PROGRESS"}

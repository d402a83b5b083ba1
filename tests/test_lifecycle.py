"""Payment and card state machines: scenarios, journals, and a brute-force replay."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from random import Random

from pyspark.sql import functions as F

from ledgerloom.operators import lifecycle, parties, settlement
from ledgerloom.sources.tables import read_table

CMD_SCHEMA = ("command_id string, payment_id string, ts timestamp, command string, "
              "amount decimal(18,4), currency string, reason string, card_id string, "
              "merchant_id string, terminal_id string, issuer_approved boolean, "
              "issuer_response_code string, auth_code string")
CARD_SCHEMA = ("card_id string, account_id string, card_token string, pan_masked string, "
               "card_scheme string, expiry_month int, expiry_year int, status string, "
               "issuer_id string")
T = datetime(2026, 9, 14, 1, 0, tzinfo=timezone.utc)


def at(minutes=0, days=0):
    return T + timedelta(minutes=minutes, days=days)


def cmd(cid, pid, ts, command, amount=None, currency=None, card="c1", merchant="m1",
        terminal=None, approved=True):
    is_auth = command == "AUTHORIZE"
    return (cid, pid, ts, command, Decimal(amount) if amount is not None else None, currency,
            None, card if is_auth else None, merchant if is_auth else None,
            terminal if is_auth else None, approved if is_auth else None, None, None)


def parties_frames(spark):
    cards = spark.createDataFrame([
        ("c1", "a1", "tok_1", "411111******1111", "VISA", 12, 2027, "ACTIVE", "ISS-0001"),
        ("c2", "a1", "tok_2", "411111******2222", "VISA", 9, 2026, "ACTIVE", "ISS-0001"),
        ("c3", "a1", "tok_3", "411111******3333", "VISA", 12, 2027, "BLOCKED", "ISS-0001"),
    ], CARD_SCHEMA)
    merchants = spark.createDataFrame([("m1", "ACTIVE"), ("m2", "SUSPENDED")],
                                      "merchant_id string, status string")
    terminals = spark.createDataFrame([("t1", "m1")], "terminal_id string, merchant_id string")
    return cards, merchants, terminals


def replay(spark, rows):
    cards, merchants, terminals = parties_frames(spark)
    commands = spark.createDataFrame(rows, CMD_SCHEMA)
    rep = lifecycle.payment_lifecycle(commands, cards, merchants, terminals)
    verdicts = {r.command_id: r for r in lifecycle.verdict_rows(rep).collect()}
    states = {r.payment_id: r for r in lifecycle.final_states(rep).collect()}
    return verdicts, states, rep


def settled(pid, amount="5000", start=0):
    return [cmd(f"{pid}-1", pid, at(start), "AUTHORIZE", amount, "JPY"),
            cmd(f"{pid}-2", pid, at(start + 1), "CAPTURE"),
            cmd(f"{pid}-3", pid, at(start + 2), "CLEAR"),
            cmd(f"{pid}-4", pid, at(start + 3), "SETTLE")]


def test_refunds_are_a_fold_not_a_running_sum(spark):
    rows = settled("p") + [cmd("p-5", "p", at(10), "REFUND", "3000", "JPY"),
                           cmd("p-6", "p", at(11), "REFUND", "3000", "JPY"),
                           cmd("p-7", "p", at(12), "REFUND", "2000", "JPY")]
    v, s, _ = replay(spark, rows)
    assert [v[c].verdict for c in ("p-5", "p-6", "p-7")] == ["ACCEPTED", "REFUSED", "ACCEPTED"]
    assert v["p-6"].refunded_before == Decimal("3000") and v["p-6"].refunded_after == Decimal("3000")
    assert v["p-7"].status_after == "REFUNDED"
    assert s["p"].status == "REFUNDED" and s["p"].refunded_amount == Decimal("5000")


def test_commands_without_parties_are_spread_over_tasks(spark):
    commands = spark.createDataFrame([cmd(f"p{n}-2", f"p{n}", at(n), "CAPTURE") for n in range(400)], CMD_SCHEMA)
    large_tables = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in large_tables}
    try:
        for key, value in large_tables.items():
            spark.conf.set(key, value)
        facts = lifecycle.authorization_facts(commands, *parties_frames(spark))
        tasks = Counter(r.task for r in facts.withColumn("task", F.spark_partition_id()).collect())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert tasks.total() == 400 and max(tasks.values()) < 200


def test_refunds_must_state_amount_and_currency(spark):
    rows = settled("p") + [cmd("p-5", "p", at(10), "REFUND", None, "JPY"), cmd("p-6", "p", at(11), "REFUND", "10", None)]
    v, s, _ = replay(spark, rows)
    assert [v[c].verdict for c in ("p-5", "p-6")] == ["REFUSED", "REFUSED"]
    assert s["p"].refunded_amount == 0


def test_refund_race_at_same_instant(spark):
    rows = settled("p") + [cmd("p-9", "p", at(10), "REFUND", "3000", "JPY"),
                           cmd("p-8", "p", at(10), "REFUND", "3000", "JPY")]
    v, _, _ = replay(spark, rows)
    assert v["p-8"].verdict == "ACCEPTED" and v["p-9"].verdict == "REFUSED"


def test_capture_rules(spark):
    rows = [cmd("a-1", "a", at(), "AUTHORIZE", "5000", "JPY"),
            cmd("a-2", "a", at(days=7), "CAPTURE", "3000", "JPY"),
            cmd("a-3", "a", at(days=7, minutes=1), "CAPTURE", "1000", "JPY"),
            cmd("b-1", "b", at(), "AUTHORIZE", "5000", "JPY"),
            cmd("b-2", "b", at(days=7, minutes=1), "CAPTURE"),
            cmd("c-1", "c", at(), "AUTHORIZE", "5000", "JPY"),
            cmd("c-2", "c", at(1), "CAPTURE", "6000", "JPY"),
            cmd("c-3", "c", at(2), "CAPTURE", "100", "USD"),
            cmd("c-4", "c", at(3), "CAPTURE", "0", "JPY"),
            cmd("c-5", "c", at(4), "CAPTURE")]
    v, s, _ = replay(spark, rows)
    assert v["a-2"].verdict == "ACCEPTED" and v["a-2"].amount_applied == Decimal("3000")
    assert v["a-3"].verdict == "REFUSED" and v["a-3"].status_before == "CAPTURED"
    assert v["b-2"].reason == "HOLD_EXPIRED"
    assert [v[c].reason for c in ("c-2", "c-3", "c-4")] == [
        "EXCEEDS_AUTHORIZED", "CURRENCY_MISMATCH", "NON_POSITIVE_AMOUNT"]
    assert v["c-5"].amount_applied == Decimal("5000") and s["c"].status == "CAPTURED"


def test_authorization_outcomes(spark):
    rows = [cmd("u-1", "u", at(), "AUTHORIZE", "100", "JPY", card="nope"),
            cmd("u-2", "u", at(1), "AUTHORIZE", "100", "JPY"),
            cmd("t-1", "t", at(), "AUTHORIZE", "100", "JPY", terminal="zz"),
            cmd("m-1", "m", at(), "AUTHORIZE", "100", "JPY", merchant="m2"),
            cmd("i-1", "i", at(), "AUTHORIZE", "100", "JPY", approved=False),
            cmd("b-1", "b", at(), "AUTHORIZE", "100", "JPY", card="c3"),
            # c2 expires end of September; 22:00 Tokyo on the 30th is business date 1 Oct.
            cmd("e-1", "e", datetime(2026, 9, 30, 13, 0, tzinfo=timezone.utc), "AUTHORIZE", "100",
                "JPY", card="c2"),
            cmd("e-2", "e2", datetime(2026, 9, 30, 12, 59, tzinfo=timezone.utc), "AUTHORIZE", "100",
                "JPY", card="c2"),
            cmd("x-1", "x", at(), "CAPTURE")]
    v, s, rep = replay(spark, rows)
    assert (v["u-1"].verdict, v["u-1"].reason, v["u-1"].status_after) == ("REJECTED", "UNKNOWN_CARD", None)
    assert (v["u-2"].verdict, v["u-2"].status_after) == ("ACCEPTED", "AUTHORIZED")
    assert v["t-1"].reason == "UNKNOWN_TERMINAL"
    assert (v["m-1"].status_after, v["m-1"].reason) == ("DECLINED", "MERCHANT_INACTIVE")
    assert v["i-1"].reason == "ISSUER_DECLINED"
    assert v["b-1"].reason == "CARD_NOT_USABLE"
    assert v["e-1"].reason == "CARD_NOT_USABLE" and v["e-2"].status_after == "AUTHORIZED"
    assert (v["x-1"].verdict, v["x-1"].reason) == ("REFUSED", "UNKNOWN_PAYMENT")
    decisions = {r.command_id: r for r in lifecycle.authorize_decisions(
        lifecycle.verdict_rows(rep)).collect()}
    assert decisions["u-1"].decision == "REJECTED" and decisions["m-1"].decision == "DECLINED"
    assert decisions["u-2"].expires_at == at(1, days=7).replace(tzinfo=None) or \
        decisions["u-2"].expires_at.timestamp() == at(1, days=7).timestamp()


def test_reversal_fail_expire_and_copies(spark):
    rows = [cmd("r-1", "r", at(), "AUTHORIZE", "5000", "JPY"),
            cmd("r-2", "r", at(1), "CAPTURE", "4000", "JPY"),
            cmd("r-3", "r", at(2), "REVERSE"),
            cmd("r-3", "r", at(2), "REVERSE"),
            cmd("q-1", "q", at(), "AUTHORIZE", "5000", "JPY"),
            cmd("q-2", "q", at(1), "REVERSE"),
            cmd("q-3", "q", at(2), "FAIL"),
            cmd("z-1", "z", at(), "AUTHORIZE", "5000", "JPY"),
            cmd("z-2", "z", at(1), "EXPIRE"),
            cmd("z-3", "z", at(2), "CAPTURE")]
    v, s, rep = replay(spark, rows)
    assert len(v) == 9
    assert v["r-3"].amount_applied == Decimal("4000") and v["r-3"].had_capture
    assert v["q-2"].amount_applied == Decimal("5000") and not v["q-2"].had_capture
    assert v["q-3"].verdict == "REFUSED"
    assert s["z"].status == "EXPIRED" and v["z-3"].verdict == "REFUSED"
    verdicts = lifecycle.verdict_rows(rep)
    legs = settlement.payment_journals(verdicts).collect()
    by = {(r.command_id, r.account_code): r for r in legs}
    assert len(legs) == 4
    assert by[("r-2", "DUE_FROM_ISSUER")].direction == "DEBIT"
    assert by[("r-3", "DUE_FROM_ISSUER")].direction == "CREDIT"
    assert by[("r-3", "DUE_TO_ACQUIRER")].journal_type == "REVERSAL"
    assert all(r.business_date == date(2026, 9, 14) for r in legs)


def test_card_lifecycle(spark):
    cards, _, _ = parties_frames(spark)
    reqs = spark.createDataFrame([
        ("q1", "BLOCK", "c1", at()), ("q2", "BLOCK", "c1", at(1)), ("q3", "UNBLOCK", "c1", at(2)),
        ("q4", "CANCEL", "c1", at(3)), ("q5", "UNBLOCK", "c1", at(4)), ("q6", "BLOCK", "zz", at()),
        ("q7", "ISSUE", None, at())], "request_id string, command string, card_id string, ts timestamp")
    out = {r.request_id: r for r in parties.card_lifecycle(cards, reqs).collect()}
    assert [out[q].verdict for q in ("q1", "q2", "q3", "q4", "q5")] == [
        "ACCEPTED", "REFUSED", "ACCEPTED", "ACCEPTED", "REFUSED"]
    assert out["q4"].status_after == "CANCELLED" and out["q5"].status_before == "CANCELLED"
    assert out["q6"].status_before is None and out["q6"].verdict == "REFUSED"
    assert "q7" not in out


def _brute_force(commands, cards, merchants, terminals):
    """Plain-Python replay of the payment rules, one payment at a time."""
    from collections import defaultdict

    def last_day(m, y):
        if m is None or y is None or not 1 <= m <= 12:
            return None
        nxt = date(y + (m == 12), m % 12 + 1, 1)
        return nxt - timedelta(days=1)

    def bdate(ts):
        local = ts.astimezone(timezone.utc) + timedelta(hours=9)
        return local.date() + timedelta(days=1 if local.hour >= 22 else 0)

    by_pid = defaultdict(list)
    for c in {c["command_id"]: c for c in commands}.values():
        by_pid[c["payment_id"]].append(c)
    out = {}
    for pid, cs in by_pid.items():
        st = None
        for c in sorted(cs, key=lambda c: (c["ts"], c["command_id"])):
            k, amt, cur = c["command"], c["amount"], c["currency"]
            before, verdict = st and st["status"], "REFUSED"
            if k == "AUTHORIZE" and st is None:
                card = cards.get(c["card_id"])
                if card is None or c["merchant_id"] not in merchants or (
                        c["terminal_id"] is not None and c["terminal_id"] not in terminals):
                    verdict = "REJECTED"
                else:
                    ld = last_day(card["expiry_month"], card["expiry_year"])
                    usable = card["status"] == "ACTIVE" and ld is not None and bdate(c["ts"]) <= ld
                    ok = usable and merchants[c["merchant_id"]] == "ACTIVE" and \
                        c["issuer_approved"] is not False
                    st = dict(status="AUTHORIZED" if ok else "DECLINED", cur=cur, auth=amt,
                              cap=None, ref=Decimal(0), hold=c["ts"] + timedelta(days=7))
                    verdict = "ACCEPTED"
            elif st is not None:
                s = st["status"]
                same = cur is None or cur == st["cur"]
                if k == "CAPTURE":
                    a = amt if amt is not None else st["auth"]
                    if s == "AUTHORIZED" and c["ts"] <= st["hold"] and same and a > 0 and a <= st["auth"]:
                        st.update(status="CAPTURED", cap=a)
                        verdict = "ACCEPTED"
                elif k == "REFUND":
                    if s == "SETTLED" and same and amt > 0 and st["ref"] + amt <= st["cap"]:
                        st["ref"] += amt
                        st["status"] = "REFUNDED" if st["ref"] == st["cap"] else "SETTLED"
                        verdict = "ACCEPTED"
                else:
                    moves = {"REVERSE": (("AUTHORIZED", "CAPTURED"), "REVERSED"),
                             "EXPIRE": (("AUTHORIZED",), "EXPIRED"), "CLEAR": (("CAPTURED",), "CLEARED"),
                             "SETTLE": (("CLEARED",), "SETTLED"),
                             "FAIL": (lifecycle.PRE_SETTLEMENT, "FAILED")}
                    if k in moves and s in moves[k][0]:
                        st["status"] = moves[k][1]
                        verdict = "ACCEPTED"
            out[c["command_id"]] = (before, st and st["status"], verdict)
    return out


def test_fold_matches_brute_force_on_whole_table(spark, sf0001):
    tables = {n: read_table(spark, sf0001, n)
              for n in ("payment_commands", "cards", "merchants", "terminals")}
    rep = lifecycle.payment_lifecycle(*tables.values())
    got = {r.command_id: (r.status_before, r.status_after, r.verdict)
           for r in lifecycle.verdict_rows(rep).collect()}
    cards = {r.card_id: r.asDict() for r in tables["cards"].collect()}
    merchants = {r.merchant_id: r.status for r in tables["merchants"].collect()}
    terminals = {r.terminal_id for r in tables["terminals"].collect()}
    commands = [r.asDict() for r in tables["payment_commands"].collect()]
    want = _brute_force(commands, cards, merchants, terminals)
    assert os.path.basename(sf0001) == "sf0.001"
    assert got == want


def test_long_histories_give_the_same_result_as_short_ones(spark, sf0001, monkeypatch):
    tables = [read_table(spark, sf0001, n) for n in ("payment_commands", "cards", "merchants", "terminals")]
    short = lifecycle.payment_lifecycle(*tables)
    monkeypatch.setattr(lifecycle, "FOLDED", 4)
    long = lifecycle.payment_lifecycle(*tables)
    for a, b in ((short.verdicts, long.verdicts), (short.states, long.states)):
        assert a.schema.simpleString() == b.schema.simpleString()
        assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_many_refunds_of_one_payment(spark):
    # Made-up amounts of all sizes, several at the same instant, far more in all than was captured.
    random = Random(7)
    amounts = [random.choice([0, 1, 7, 450, 12_000, 300_000, 2_500_000]) + random.randrange(50) for _ in range(3000)]
    rows = settled("p", "9000000") + [cmd(f"q{k:05d}", "p", at(10 + k // 40), "REFUND", amount, "USD" if k % 50 == 0 else "JPY")
                                      for k, amount in enumerate(amounts)]
    v, s, _ = replay(spark, rows)
    left = 9_000_000
    for k, amount in enumerate(amounts):
        row = v[f"q{k:05d}"]
        takes = 0 < amount <= left and k % 50 != 0
        assert (row.verdict == "ACCEPTED", row.refunded_before) == (takes, 9_000_000 - left), k
        left -= amount * takes
    assert s["p"].refunded_amount == 9_000_000 - left
    assert s["p"].status == ("REFUNDED" if left == 0 else "SETTLED")


def test_busy_cards_match_a_plain_replay(spark):
    # Made-up requests over several days, with equal times and every starting status.
    names = ["ACTIVE", "BLOCKED", "EXPIRED", "CANCELLED", "LOST", None]
    cards = spark.createDataFrame([(f"c{i}", s) for i, s in enumerate(names)], "card_id string, status string")
    commands = ["BLOCK", "UNBLOCK", "BLOCK", "BLOCK", "UNBLOCK"]
    rows = [(f"q{i:04d}", "CANCEL" if i > 500 and i % 97 == 0 else commands[i * i % 5],
             [*cards_of, "unknown", None][i % (len(cards_of) + 2)], at(minutes=13 * (i // 9)))
            for cards_of in [[f"c{i}" for i in range(len(names))]] for i in range(900)]
    reqs = spark.createDataFrame(rows, "request_id string, command string, card_id string, ts timestamp")
    moves = {("BLOCK", "ACTIVE"): "BLOCKED", ("UNBLOCK", "BLOCKED"): "ACTIVE"} | {
        ("CANCEL", s): "CANCELLED" for s in ("ACTIVE", "BLOCKED", "EXPIRED")}
    status, want = {f"c{i}": s for i, s in enumerate(names)}, {}
    for rid, command, card, _ in sorted(rows, key=lambda r: (r[3], r[0])):
        before = status.get(card)
        after = moves.get((command, before))
        status[card] = after or before
        want[rid] = (before, status[card], "ACCEPTED" if after else "REFUSED")
    got = {r.request_id: (r.status_before, r.status_after, r.verdict) for r in parties.card_lifecycle(cards, reqs).collect()}
    assert got == want

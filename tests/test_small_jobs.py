"""Jobs that follow from a few rows, on rows made up so that each rule decides one of them."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from ledgerloom.operators import lifecycle, marts, parties, settlement
from ledgerloom.sources import landing


def at(day, hour=0):
    return datetime(2026, 10, day, hour, tzinfo=timezone.utc)


def rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_cards_and_holders(spark):
    cards = spark.createDataFrame(
        [("c1", "a1", "ACTIVE", 2, 2028), ("c2", "a1", "ACTIVE", 1, 2028), ("c3", "a2", "BLOCKED", 1, 2028), ("c4", "a9", "ACTIVE", None, 2028)],
        "card_id string, account_id string, status string, expiry_month int, expiry_year int")
    usable = {r.card_id: (r.last_valid_day, r.usable, r.reason) for r in parties.card_usability(cards, date(2028, 2, 29)).collect()}
    assert usable == {"c1": (date(2028, 2, 29), True, None), "c2": (date(2028, 1, 31), False, "EXPIRED"),
                      "c3": (date(2028, 1, 31), False, "NOT_ACTIVE"), "c4": (None, False, "EXPIRED")}
    holders = spark.createDataFrame([("h1",), ("h2",)], "customer_id string")
    accounts = spark.createDataFrame([("a2", "h1"), ("a1", "h1"), ("a9", "gone")], "account_id string, customer_id string")
    full = cards.selectExpr("*", "'tok_1' card_token", "'4***1' pan_masked", "'VISA' card_scheme")
    found = {r.customer_id: r for r in parties.party_portfolio(holders, accounts, full).collect()}
    assert found["h1"].accounts == ["a1", "a2"] and [c.card_id for c in found["h1"].cards] == ["c1", "c2", "c3"]
    assert (found["h2"].account_count, found["h2"].cards) == (0, []) and "tok_1" not in str(found)


def test_merchants_and_terminals(spark):
    merchants = spark.createDataFrame([("m1",), ("m2",), ("m3",)], "merchant_id string")
    terminals = spark.createDataFrame(
        [("t1", "m1", "r", "ACTIVE", at(2)), ("t2", "m1", "r", "INACTIVE", at(1)), ("t3", "m2", "r", "ACTIVE", at(3)),
         ("t4", "mx", "r", "ACTIVE", at(1)), ("t5", "m1", "R", "ACTIVE", at(3))],
        "terminal_id string, merchant_id string, terminal_ref string, status string, created_at timestamp")
    assert rows(parties.merchant_terminals(merchants, terminals), "merchant_id", "terminal_count", "active_terminals", "terminals") == [
        ("m1", 3, 2, ["t1", "t2", "t5"]), ("m2", 1, 1, ["t3"]), ("m3", 0, 0, [])]
    assert dict(rows(parties.onboard_terminals(terminals, merchants), "terminal_id", "verdict")) == {
        "t1": "DUPLICATE_REF", "t2": "ACCEPTED", "t3": "ACCEPTED", "t4": "UNKNOWN_MERCHANT", "t5": "ACCEPTED"}


def test_clearing_coverage(spark):
    payments = spark.createDataFrame([("p1", "SETTLED"), ("p2", "CLEARED"), ("p3", "CAPTURED"), ("p4", "REFUNDED")],
                                     "payment_id string, status string")
    clearing = spark.createDataFrame([("r1", "p1", "PURCHASE"), ("r2", "p4", "REFUND"), ("r3", "p3", "PURCHASE"), ("r4", None, "PURCHASE"),
                                      ("r5", "P1", "PURCHASE")], "clearing_record_id string, payment_id string, transaction_type string")
    found = {(r.problem, r.payment_id, r.clearing_record_id) for r in settlement.clearing_coverage(payments, clearing).collect()}
    assert found == {("PAYMENT_NOT_CLEARED", "p2", None), ("PAYMENT_NOT_CLEARED", "p4", None), ("CLEARING_WITHOUT_PAYMENT", "p3", "r3"),
                     ("CLEARING_WITHOUT_PAYMENT", None, "r4"), ("CLEARING_WITHOUT_PAYMENT", "P1", "r5")}


def test_forbidden_status_changes(spark):
    steps = {"good": ["AUTHORIZED", "CAPTURED", "CAPTURED", "CLEARED"], "skips": ["AUTHORIZED", "CLEARED"], "back": ["SETTLED", "AUTHORIZED"],
             "odd": ["AUTHORIZED", "unknown", "CAPTURED"]}
    feed = spark.createDataFrame([(p, s, at(day), f"f{day}") for p, all_ in steps.items() for day, s in enumerate(all_, 1)],
                                 "payment_id string, status string, ingested_at timestamp, source_file string")
    assert rows(lifecycle.transition_audit(feed), "payment_id", "from_status", "to_status", "source_file") == [
        ("back", "SETTLED", "AUTHORIZED", "f2"), ("skips", "AUTHORIZED", "CLEARED", "f2")]


def test_holds_and_expiry(spark):
    states = spark.createDataFrame(
        [(p, s, cur, Decimal(10), at(day), card) for p, s, cur, day, card in [
            ("p1", "AUTHORIZED", "JPY", 2, "c1"), ("p2", "AUTHORIZED", "JPY", 9, "c1"), ("p3", "CAPTURED", "JPY", 1, "c2"),
            ("p4", "SETTLED", "JPY", 9, "c1"), ("p5", "CAPTURED", "USD", 9, "c1"), ("p6", "AUTHORIZED", "JPY", 5, "c1")]],
        "payment_id string, status string, currency string, authorized_amount decimal(18,4), hold_end timestamp, card_id string")
    cards = spark.createDataFrame([("c1", "a1", "ACTIVE", 9, 2026), ("c2", "a1", "CANCELLED", 9, 2026), ("c3", "a2", "BLOCKED", 10, 2026)],
                                  "card_id string, account_id string, status string, expiry_month int, expiry_year int")
    accounts = spark.createDataFrame([("a1", "JPY", Decimal(100)), ("a2", "JPY", Decimal(-5))],
                                     "account_id string, currency string, balance decimal(18,4)")
    assert rows(lifecycle.available_balance(accounts, cards, states, at(5)), "account_id", "holds", "available") == [("a1", 20, 80), ("a2", 0, -5)]
    swept = lifecycle.expiry_sweep(states, cards, at(5))
    assert rows(swept, "entity", "entity_id", "status_before") == [("CARD", "c1", "ACTIVE"), ("PAYMENT", "p1", "AUTHORIZED")]


def test_largest_revenue_rows_and_what_is_behind_them(spark):
    keys = "merchant_id string, business_date date, currency string, batch_id string"
    day = date(2026, 10, 1)
    clearing = spark.createDataFrame(
        [(m, day, cur, "B1", Decimal(g), Decimal(g), f"r{k}", "PURCHASE", Decimal(0), Decimal(0), Decimal(0), "f1") for k, (m, cur, g) in enumerate(
            [("m2", "JPY", 5), ("m1", "JPY", 5), ("m3", "JPY", 2), ("m3", "JPY", 2), ("m3", None, 9), ("m1", "USD", 1)])],
        f"{keys}, gross_amount decimal(18,4), net_to_merchant decimal(18,4), clearing_record_id string, transaction_type string, "
        "interchange_fee decimal(18,4), scheme_fee decimal(18,4), acquirer_margin decimal(18,4), source_file string")
    revenue = marts.merchant_revenue(clearing)
    assert rows(marts.top_merchants(revenue, 2), "currency", "rank", "merchant_id", "gross_amount") == [
        ("JPY", 1, "m1", 5), ("JPY", 2, "m2", 5), ("USD", 1, "m1", 1)]
    lost = marts.gold_drillthrough(revenue, clearing.where("clearing_record_id <> 'r3'"))
    assert {(r.merchant_id, r.rows_behind) for r in lost.collect() if not r.matches} == {("m3", 1)}


def test_late_files(spark):
    names = ["clearing_2026-10-01_B20261002001_v1.csv", "clearing_2026-10-02_B20261002001_v1.csv", "clearing_2026-13-02_B20261002001_v1.csv"]
    feed = spark.createDataFrame([(n,) for n in names], "source_file string")
    assert rows(landing.late_file_flag({"clearing_feed": feed}), "source_file", "is_late", "assigned_date") == [
        (names[0], True, date(2026, 10, 2)), (names[1], False, date(2026, 10, 2))]

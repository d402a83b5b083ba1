"""Back-office laws on real and hand-built rows, each with a planted fault."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.operators import marts, parties, settlement
from ledgerloom.operators import validation as V
from ledgerloom.sources.tables import read_table

CLEARING_SCHEMA = ("clearing_record_id string, batch_id string, payment_id string, "
                   "acquirer_id string, issuer_id string, merchant_id string, "
                   "gross_amount decimal(18,4), interchange_fee decimal(18,4), "
                   "scheme_fee decimal(18,4), acquirer_margin decimal(18,4), "
                   "net_to_merchant decimal(18,4), currency string, transaction_type string, "
                   "business_date date, source_file string")


def D(x):
    return Decimal(str(x))


def clearing(spark, rows):
    return spark.createDataFrame(rows, CLEARING_SCHEMA)


def test_netting_example_and_conservation(spark):
    day = date(2026, 9, 14)
    rows = [("r1", "B1", "p1", "ACQ-1", "ISS-1", "m1", D(5000), D(100), D(15), D(50), D(4835),
             "JPY", "PURCHASE", day, "f1"),
            ("r2", "B1", "p2", "ACQ-1", "ISS-2", "m1", D(-333), D(-7), D(-1), D(-3), D(-322),
             "JPY", "REFUND", day, "f1")]
    net = {(r.participant_id): r for r in settlement.net_settlement(clearing(spark, rows[:1])).collect()}
    assert net["ISS-1"].net_amount == D(4900)
    assert net["ACQ-1"].net_amount == D(-4885)
    assert net["NET-0001"].net_amount == D(-15)
    both = settlement.net_settlement(clearing(spark, rows))
    assert both.agg(F.sum("net_amount")).first()[0] == 0
    positions = both.withColumn("source_files", F.array(F.lit("f1")))
    assert marts.settlement_conservation(positions).first().conserved
    missing = positions.filter(F.col("participant_type") != "ISSUER")
    assert not marts.settlement_conservation(missing).first().conserved


def test_records_without_a_type_are_settled_too(spark):
    row = ("r1", "B1", "p1", "ACQ-1", "ISS-1", "m1", D(5000), D(100), D(15), D(50), D(4835),
           "JPY", None, date(2026, 9, 14), "f1")
    unpriced = ("r2", *row[1:7], None, *row[8:])
    net = {r.participant_id: (r.net_amount, r.transaction_count)
           for r in settlement.net_settlement(clearing(spark, [row, unpriced])).collect()}
    assert net == {"ISS-1": (4900, 1), "ACQ-1": (-4885, 1), "NET-0001": (-15, 1)}
    assert settlement.clearing_journals(clearing(spark, [row])).count() == 0


def test_clearing_journals_balance_per_record(spark, sf001):
    silver = V.silver_table(read_table(spark, sf001, "clearing_feed"), "clearing")
    legs = settlement.clearing_journals(silver)
    signed = F.when(F.col("direction") == "DEBIT", F.col("amount")).otherwise(-F.col("amount"))
    off = legs.groupBy("clearing_record_id").agg(F.sum(signed).alias("s")).filter("s != 0")
    assert off.count() == 0
    assert legs.filter("amount <= 0").count() == 0
    refund = clearing(spark, [("r9", "B1", "p9", "A", "I", "m", D(-333), D(-7), D(-1), D(-3),
                               D(-322), "JPY", "REFUND", date(2026, 9, 14), "f")])
    got = {r.account_code: (r.direction, r.amount) for r in settlement.clearing_journals(refund).collect()}
    assert got == {"DUE_TO_ACQUIRER": ("CREDIT", D(8)), "DUE_FROM_ISSUER": ("DEBIT", D(7)),
                   "SCHEME_FEE_REVENUE": ("DEBIT", D(1))}


def test_value_dates(spark):
    keys = ["participant_id", "participant_type", "currency", "batch_id"]
    df = spark.createDataFrame([("I", "ISSUER", "JPY", "B", date(2026, 9, 18)),
                                ("I", "ISSUER", "JPY", "B", date(2026, 9, 25)),
                                ("I", "ISSUER", "JPY", "B", date(2026, 10, 9)),
                                ("I", "ISSUER", "JPY", "B", None)],
                               ", ".join(f"{k} string" for k in keys) + ", business_date date")
    got = [r.value_date for r in settlement.settlement_value_date(df).orderBy("business_date").collect()]
    assert got == [date(2026, 9, 24), date(2026, 9, 28), date(2026, 10, 13)]


def test_post_journal_verdicts(spark):
    schema = "journal_id string, account_code string, direction string, amount decimal(18,4), currency string"
    df = spark.createDataFrame([
        ("ok", "DUE_FROM_ISSUER", "DEBIT", D(5), "JPY"), ("ok", "DUE_TO_ACQUIRER", "CREDIT", D(5), "JPY"),
        ("one", "DUE_FROM_ISSUER", "DEBIT", D(5), "JPY"),
        ("zero", "DUE_FROM_ISSUER", "DEBIT", D(0), "JPY"), ("zero", "DUE_TO_ACQUIRER", "CREDIT", D(0), "JPY"),
        ("acct", "CASH", "DEBIT", D(5), "JPY"), ("acct", "DUE_TO_ACQUIRER", "CREDIT", D(5), "JPY"),
        ("fx", "DUE_FROM_ISSUER", "DEBIT", D(5), "JPY"), ("fx", "DUE_TO_ACQUIRER", "CREDIT", D(5), "USD"),
    ], schema)
    got = {r.journal_id: r.verdict for r in settlement.post_journals(df).collect()}
    assert got == {"ok": "ACCEPTED", "one": "TOO_FEW_LEGS", "zero": "NON_POSITIVE_AMOUNT",
                   "acct": "UNKNOWN_ACCOUNT", "fx": "UNBALANCED"}


def test_settlement_exceptions(spark):
    day = date(2026, 9, 14)
    computed = spark.createDataFrame(
        [("I", "ISSUER", day, "JPY", "B", D(10), D(0), D(10), 1),
         ("A", "ACQUIRER", day, "JPY", "B", D(0), D(9), D(-9), 1),
         ("N", "NETWORK", day, "JPY", "B", D(0), D(1), D(-1), 1)],
        "participant_id string, participant_type string, business_date date, currency string, "
        "batch_id string, gross_debits decimal(28,4), gross_credits decimal(28,4), "
        "net_amount decimal(28,4), transaction_count bigint")
    reported = spark.createDataFrame(
        [("s1", "I", "ISSUER", day, "JPY", "B", D(10), D(0), D(10), 2, "EXECUTED"),
         ("s2", "N", "NETWORK", day, "JPY", "B", D(0), D(1), D(-1), 1, "FAILED"),
         ("s3", "X", "ISSUER", day, "JPY", "B", D(1), D(0), D(1), 1, "PENDING")],
        "settlement_id string, participant_id string, participant_type string, business_date date, "
        "currency string, batch_id string, gross_debits decimal(18,4), gross_credits decimal(18,4), "
        "net_amount decimal(18,4), transaction_count int, status string")
    clean = reported.unionByName(reported.filter("settlement_id = 's1'")
                                 .withColumn("settlement_id", F.lit("s1b")))
    got = {(r.participant_id, r.exception) for r in
           settlement.settlement_exceptions(computed, reported, clean).collect()}
    assert got == {("I", "COUNT_MISMATCH"), ("I", "DUPLICATE_LINE"), ("A", "MISSING_LINE"),
                   ("N", "STATUS_FAILED"), ("X", "UNEXPECTED_LINE")}


def test_reconciliation_accounts_for_every_row(spark, sf001):
    for ds, table in (("payments", "payment_feed"), ("clearing", "clearing_feed")):
        parts = V.silver_parts(read_table(spark, sf001, table), ds)
        rec = marts.layer_reconciliation(ds, parts.tagged, parts.silver)
        totals = rec.agg(F.sum("bronze_rows"), F.sum("rows_accounted"), F.sum("rows_unaccounted")).first()
        report = V.silver_report(parts).first()
        assert totals[0] == report.rows_in
        assert totals[2] == report.duplicates_removed
        assert totals[1] == report.silver_rows + report.quarantined


def test_onboarding_and_tokens(spark):
    t = datetime(2026, 9, 1, tzinfo=timezone.utc)
    holders = spark.createDataFrame(
        [("c1", "Ann", "A@x.io", t), ("c2", "Bo", "a@x.io", t.replace(hour=1)),
         ("c3", "Cy", " a@x.io", t), ("c4", "  ", "d@x.io", t), ("c5", "Di", None, t)],
        "customer_id string, full_name string, email string, created_at timestamp")
    got = {r.customer_id: r.verdict for r in parties.onboard_cardholders(holders).collect()}
    assert got == {"c1": "ACCEPTED", "c2": "DUPLICATE_EMAIL", "c3": "ACCEPTED", "c4": "INVALID",
                   "c5": "INVALID"}
    # Card numbers made up for the test.
    reqs = spark.createDataFrame(
        [("q1", "ISSUE", "4111111111111111", t), ("q2", "ISSUE", "4111111111111111", t.replace(hour=2)),
         ("q3", "ISSUE", "4111-1111-1111-1111", t), ("q4", "ISSUE", "5555555555554444", t)],
        "request_id string, command string, pan string, ts timestamp")
    on_file = spark.createDataFrame([(parties.tokenize_cards(reqs.filter("request_id = 'q4'"),
                                                             spark.createDataFrame([], "card_token string"))
                                      .first().card_token,)], "card_token string")
    got = {r.request_id: r for r in parties.tokenize_cards(reqs, on_file).collect()}
    assert [got[q].verdict for q in ("q1", "q2", "q3", "q4")] == [
        "ACCEPTED", "ALREADY_REGISTERED", "INVALID_PAN", "ALREADY_REGISTERED"]
    assert got["q3"].card_token is None and got["q1"].pan_masked == "411111******1111"
    assert all("4111111111111111" not in str(v) for r in got.values() for v in r)

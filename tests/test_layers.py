"""Feeds read from folders, built layer by layer, and checked by a caller's rules.

All feed rows and files here are made up for these tests."""

from __future__ import annotations

import logging
import os
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom import catalog
from ledgerloom.operators import crosschecks, settlement
from ledgerloom.operators import validation as V
from ledgerloom.operators.custom_rules import STRICT, Rule, rejected_by_rules
from ledgerloom.plans import jobs
from ledgerloom.plans.layers import build_layers
from ledgerloom.sources import landing, landing_text
from ledgerloom.streaming.ingest import ingest_folder

PAYMENT = {"payment_id": "p1", "amount": "500", "currency": "JPY", "status": "AUTHORIZED", "pan_masked": "411111******1111"}
LEG = {"entry_id": "e1", "journal_id": "j1", "amount": "5", "currency": "USD", "direction": "DEBIT", "account_code": "A"}
RECORD = {"clearing_record_id": "r1", "gross_amount": "100", "interchange_fee": "2", "scheme_fee": "1", "acquirer_margin": "1",
          "net_to_merchant": "96", "currency": "USD", "transaction_type": "PURCHASE"}
LINE = {"settlement_id": "s1", "participant_id": "ISS-0001", "participant_type": "ISSUER", "net_amount": "3.10",
        "gross_debits": "3.10", "gross_credits": "0", "currency": "USD", "status": "PENDING"}


def feed(spark, dataset, *rows):
    """Landed rows: each a dict, with the hour at which it landed under ``hour``."""
    columns = catalog.FEED_COLUMNS[dataset]
    data = [(*(r.get(c) for c in columns), None, "f.csv", datetime(2026, 9, 15, r.get("hour", 1))) for r in rows]
    text = ", ".join(f"{c} string" for c in (*columns, "_rescued_data", "source_file"))
    return spark.createDataFrame(data, f"{text}, ingested_at timestamp")


def feeds(spark, payments=(), ledger=(), clearing=(), lines=()):
    return dict(zip(catalog.FEED_TABLES.values(), (feed(spark, d, *rows) for d, rows in zip(
        catalog.FEED_TABLES, (payments, ledger, clearing, lines), strict=True)), strict=True))


def test_layers_are_built_from_one_pass_and_an_unbalanced_ledger_is_kept(spark, scratch, caplog):
    landed = feeds(spark, [PAYMENT, PAYMENT, PAYMENT | {"amount": "x", "pan_masked": "4111111111111111"}],
                   [LEG, LEG | {"entry_id": "e2", "direction": "CREDIT"}])
    rows = [("payments", 3, 1, 1, 1, True), ("ledger_entries", 2, 2, 0, 0, True),
            ("clearing", 0, 0, 0, 0, True), ("settlement", 0, 0, 0, 0, True)]
    for _ in range(2):
        assert [tuple(r) for r in build_layers(spark, landed, scratch).collect()] == rows
    rejected = spark.read.parquet(f"{scratch}/quarantine/payments").collect()
    assert [r._quarantine_reason for r in rejected] == ["UNMASKED_PAN"]
    assert "4111111111111111" not in str(rejected)
    landed["ledger_feed"] = feed(spark, "ledger_entries", LEG)
    with caplog.at_level(logging.WARNING):
        report = build_layers(spark, landed, scratch, ["ledger_entries"]).collect()
    assert [tuple(r) for r in report] == [("ledger_entries", 1, 1, 0, 0, False)] and "j1" in caplog.text
    assert spark.read.parquet(f"{scratch}/silver/ledger_entries").count() == 2


def test_rules_of_the_caller(spark):
    landed = feeds(
        spark,
        [PAYMENT, PAYMENT | {"payment_id": "p2", "pan_masked": None, "amount": "0"}, PAYMENT | {"payment_id": "p3", "amount": "0.000"},
         PAYMENT | {"payment_id": "p4", "currency": "USD", "amount": "1.230"},
         PAYMENT | {"payment_id": "p5", "currency": "USD", "amount": "1.2301"},
         PAYMENT | {"payment_id": "p6", "status": "SETTLED"}, PAYMENT | {"payment_id": "p7", "amount": "-1"}],
        [LEG | {"currency": None}, LEG | {"entry_id": "e2", "amount": "0.0"}],
        [RECORD, RECORD | {"clearing_record_id": "r2", "scheme_fee": None}], [LINE, LINE | {"settlement_id": "s2", "currency": None}])
    found = sorted((r.dataset, r.record_id, r.reason) for r in rejected_by_rules(landed).collect())
    assert found == [
        ("clearing", "r2", "MISSING_FEE"), ("ledger_entries", "e1", "MISSING_CURRENCY"), ("ledger_entries", "e2", "ZERO_AMOUNT"),
        ("payments", "p2", "MISSING_PAN"), ("payments", "p3", "ZERO_AMOUNT"), ("payments", "p5", "EXCESS_DECIMALS"),
        ("payments", "p6", "MISSING_CAPTURE_TIME"), ("settlement", "s2", "MISSING_CURRENCY")]
    own = [Rule("payments", 2, "ANY", "true"), ("payments", 1, "LARGE", "CAST(amount AS double) >= 500"), *STRICT[-1:]]
    reasons = {r.record_id: r.reason for r in rejected_by_rules(landed, own).collect()}
    assert (reasons["p1"], reasons["p2"], reasons.get("e1")) == ("LARGE", "ANY", None)


def test_backlog_lists_records_whose_newest_rows_were_rejected(spark):
    bad = {"amount": "x"}
    rows = [PAYMENT | bad | {"hour": 1}, PAYMENT | {"hour": 2}, PAYMENT | bad | {"hour": 3}, PAYMENT | bad | {"hour": 3},
            PAYMENT | {"hour": 3, "currency": "ZZZ"}, PAYMENT | bad | {"payment_id": "p2"},
            PAYMENT | bad | {"payment_id": "p3"}, PAYMENT | {"payment_id": "p3", "hour": 2},
            PAYMENT | {"payment_id": None}, PAYMENT | {"payment_id": None, "hour": 4}]
    tagged = V.tag(feed(spark, "payments", *rows), "payments")
    found = {r.record_id: (r.problem, r.open_rows, r.reasons, r.first_open_at.hour, r.last_open_at.hour)
             for r in crosschecks.quarantine_backlog(tagged, "payments").collect()}
    assert found == {"p1": ("OUTDATED", 3, ["MALFORMED_AMOUNT", "UNKNOWN_CURRENCY"], 3, 3),
                     "p2": ("MISSING", 1, ["MALFORMED_AMOUNT"], 1, 1), None: ("MISSING", 2, ["MALFORMED_ROW"], 1, 4)}


def test_fee_audit(spark):
    def priced(name, gross, *fees):
        return name, "JPY", *(None if x is None else Decimal(x) for x in (gross, *fees))

    shares = ("interchange_fee", "scheme_fee", "acquirer_margin", "net_to_merchant")
    good = [r.asDict() for r in spark.range(1).select(*(c.alias(n) for n, c in settlement.fee_split_columns(
        F.lit(Decimal(5000)), F.lit("JPY")).items())).collect()][0]
    fees = [good[s] for s in shares]
    rows = [priced("ok", 5000, *fees), priced("back", -5000, *(-f for f in fees)),
            priced("moved", 5000, fees[0] + 10, fees[1], fees[2] - 10, fees[3]), priced("none", 5000, None, *fees[1:])]
    table = spark.createDataFrame(rows, "clearing_record_id string, currency string, gross_amount decimal(18,4), "
                                        + ", ".join(f"{s} decimal(18,4)" for s in shares))
    found = {(r.clearing_record_id, r.share): r.difference for r in settlement.fee_audit(table).collect()}
    assert found == {("moved", "interchange_fee"): 10, ("moved", "acquirer_margin"): -10, ("none", "interchange_fee"): -fees[0]}
    assert settlement.fee_audit(table, interchange_rate="0").where("clearing_record_id = 'ok'").count() == 2


def test_settlement_lines_are_posted_once(spark, scratch):
    def line(key, kind, net, status="EXECUTED"):
        return LINE | {"settlement_id": key, "participant_id": key, "participant_type": kind, "net_amount": net, "status": status,
                       "gross_debits": net, "executed_at": "2026-09-15T00:00:00Z", "business_date": "2026-09-14"}

    lines = [line("i", "ISSUER", "4900"), line("a", "ACQUIRER", "-4885"), line("n", "NETWORK", "-15"), line("z", "ISSUER", "0"),
             line("p", "ISSUER", "7", "PENDING")]
    feed(spark, "settlement", *lines).write.parquet(f"{scratch}/settlement_feed.parquet")
    for _ in range(2):
        legs = jobs.settlement_journals(spark, scratch, f"{scratch}/journals").collect()
        assert sorted((r.settlement_id, r.account_code, r.direction, int(r.amount)) for r in legs) == [
            ("a", "DUE_TO_ACQUIRER", "DEBIT", 4885), ("a", "SETTLEMENT_CLEARING", "CREDIT", 4885),
            ("i", "DUE_FROM_ISSUER", "CREDIT", 4900), ("i", "SETTLEMENT_CLEARING", "DEBIT", 4900)]
        assert {r.business_date for r in legs} == {date(2026, 9, 14)}


def settlement_file(folder, name, *rows):
    columns = catalog.FEED_COLUMNS["settlement"]
    text = [",".join(columns), *(",".join((LINE | {"schema_version": "1"} | r).get(c) or "" for c in columns) for r in rows)]
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(text) + "\n")


def test_a_folder_that_grows(spark, scratch):
    folder, raw = f"{scratch}/landing", f"{scratch}/raw"
    os.mkdir(folder)
    assert landing_text.list_folder(spark, folder).count() == 0
    first, second, other = (f"settlement_2026-09-{d}_B202609{d}001_v1.csv" for d in (14, 15, 16))
    settlement_file(folder, first, {"batch_id": "B20260914001"}, {"settlement_id": "s2", "batch_id": "B20260914001"})
    settlement_file(folder, first + ".part", {})
    listed = {r.source_file: (r.dataset, r.well_formed) for r in landing_text.list_folder(spark, folder).collect()}
    assert listed == {first: ("settlement", True), first + ".part": (None, False)}
    assert [(r.source_file, r.rows_written) for r in ingest_folder(spark, folder, raw, f"{scratch}/work").collect()] == [(first, 2)]
    settlement_file(folder, second, {"batch_id": "B20260915001"})
    settlement_file(folder, other, {"batch_id": "B20260915001"})  # its rows name another batch
    streamed = ingest_folder(spark, folder, raw, f"{scratch}/work").collect()
    assert sorted((r.source_file, r.rows_written) for r in streamed) == [(first, 2), (second, 1)]
    batch = landing.bronze_ingest(spark, landing_text.landed_feeds(landing_text.folder_files(spark, folder)), f"{scratch}/batch",
                                  None, f"{scratch}/run")
    assert {r.source_file for r in batch.where("status = 'LOADED'").collect()} == {first, second}
    both = [landing.read_raw_tables(spark, root)["settlement_feed"] for root in (raw, f"{scratch}/batch")]
    assert sorted(map(str, both[0].collect())) == sorted(map(str, both[1].collect()))


def test_jobs_over_several_layers_read_stored_rows(spark, sf0001):
    lazily, once = jobs.Inputs(spark, sf0001), jobs.Inputs(spark, sf0001).validated()
    for dataset in catalog.DATASETS:
        for layer in ("tagged", "silver", "rejected"):
            expected, got = getattr(lazily.parts(dataset), layer), getattr(once.parts(dataset), layer)
            assert got.schema.simpleString() == expected.schema.simpleString()
            assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
            assert all("ledgerloom-" in file for file in got.inputFiles())

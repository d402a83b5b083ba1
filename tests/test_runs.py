"""Jobs that change stored tables: stopped, repeated and refused runs."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from ledgerloom.operators import validation as V
from ledgerloom.operators.settlement import clearing_journals
from ledgerloom.plans.incremental import incremental_merge
from ledgerloom.plans.nightly import run_nightly
from ledgerloom.plans.settlement_run import run_settlement
from ledgerloom.sources.keyed import table_exists
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming.common import table_stream

DAY = datetime(2026, 9, 15, tzinfo=timezone.utc)


def test_clearing_legs_are_posted_for_purchases_and_refunds_only(spark):
    rows = [(str(k), "USD", DAY.date(), Decimal(3), Decimal(1), k) for k in ("PURCHASE", "REFUND", None, "CHARGEBACK")]
    records = spark.createDataFrame(rows, "clearing_record_id string, currency string, business_date date, "
                                          "interchange_fee decimal(18,4), scheme_fee decimal(18,4), transaction_type string")
    legs = clearing_journals(records).collect()
    assert {r.clearing_record_id for r in legs} == {"PURCHASE", "REFUND"} and len(legs) == 6


def test_a_batch_is_settled_once(spark, scratch):
    positions = spark.createDataFrame(
        [(b, DAY.date(), "USD", kind, kind, Decimal(n)) for b in ("B1", "B2", None)
         for kind, n in (("ISSUER", 5), ("ACQUIRER", -4), ("NETWORK", -1))],
        "batch_id string, business_date date, currency string, participant_id string, participant_type string, "
        "net_amount decimal(18,4)")
    reported = spark.createDataFrame([("B2", "FAILED")], "batch_id string, status string")
    runs = [{r.batch_id: r.action for r in run_settlement(spark, positions, reported, scratch, DAY + timedelta(n)).collect()}
            for n in range(2)]
    assert runs == [{"B1": "EXECUTE", "B2": "RETRY", None: "HOLD_UNBALANCED"},
                    {"B1": "SKIP_EXECUTED", "B2": "SKIP_EXECUTED", None: "HOLD_UNBALANCED"}]


def test_streams_read_tables_stored_as_folders(spark, sf0001, scratch):
    table = spark.read.parquet(f"{sf0001}/api_requests.parquet")
    table.repartition(3).write.parquet(f"{scratch}/api_requests.parquet")
    for folder in (sf0001, scratch):
        out = f"{scratch}/out-{os.path.basename(folder)}"
        (table_stream(spark, folder, "api_requests").writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", f"{out}-state").trigger(availableNow=True).start().awaitTermination())
        assert spark.read.parquet(out).count() == table.count()


def test_upserts_equal_a_rebuild_from_any_cut(spark, sf0001, scratch):
    feed = read_table(spark, sf0001, "payment_feed").where("payment_id is null or hash(payment_id) % 4 = 0")
    loads = [r[0] for r in feed.select("ingested_at").distinct().orderBy("ingested_at").collect()]
    feed = feed.where(feed.ingested_at.isin(loads[:4]))
    expected = sorted(map(str, V.silver_table(feed, "payments").collect()))
    before_all = datetime(2020, 1, 1, tzinfo=timezone.utc)
    for n, cut in enumerate((before_all, loads[1].astimezone(timezone.utc))):
        merged = incremental_merge(spark, feed, f"{scratch}/{n}", cut)
        assert sorted(map(str, merged.select(V.silver_columns("payments")).collect())) == expected
    rejected = feed.where("1 = 1").transform(lambda d: V.silver_parts(d, "payments").rejected).count()
    assert spark.read.parquet(f"{scratch}/0/quarantine_payments").count() == rejected


def test_an_unbalanced_ledger_changes_nothing_and_a_balanced_one_gives_four_marts(spark, sf0001, scratch):
    landed = {t: read_table(spark, sf0001, t) for t in ("payment_feed", "ledger_feed", "clearing_feed", "settlement_feed")}
    bad = V.journal_balance_gate(V.silver_table(landed["ledger_feed"], "ledger_entries")).select("journal_id").distinct()
    assert bad.count()
    with pytest.raises(V.UnbalancedLedger, match=bad.orderBy("journal_id").first()[0]):
        run_nightly(spark, landed, f"{scratch}/bad", DAY, raise_on_failure=True)
    assert not any(table_exists(spark, f"{scratch}/bad/{layer}") for layer in ("silver", "quarantine", "gold"))
    landed["ledger_feed"] = landed["ledger_feed"].join(bad, "journal_id", "left_anti").select(landed["ledger_feed"].columns)
    report = run_nightly(spark, landed, f"{scratch}/good", DAY).collect()
    assert {r.run_status for r in report} == {"OK"}
    marts = {m: spark.read.parquet(f"{scratch}/good/gold/{m}").count()
             for m in ("merchant_revenue", "settlement_positions", "ledger_balance", "reconciliation")}
    assert all(marts.values())

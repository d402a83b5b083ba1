"""Streams equal their batch forms across micro-batch boundaries and restarts.

The tests cut a table into several Parquet files in arrival order and feed them to
a stream a few files per micro-batch; half of the files land first, the stream
runs, the rest land, and the stream resumes from its checkpoint."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import lifecycle, marts, requests
from ledgerloom.operators import validation as V
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming.common import folder_stream
from ledgerloom.streaming.dedup import request_dedup_stream
from ledgerloom.streaming.lifecycle import payment_event_stream, payment_events, payment_lifecycle_stream
from ledgerloom.streaming.revenue import merchant_revenue_stream
from ledgerloom.streaming.stateful import kept_state


def _cut(path: str, order: str, pieces: int) -> list:
    table = pq.read_table(path)
    table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    step = max(1, -(-table.num_rows // pieces))
    return [table.slice(i, step) for i in range(0, table.num_rows, step)]


def _land(chunks, folder: str, start: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks, start):
        pq.write_table(chunk, os.path.join(folder, f"part-{i:04d}.parquet"))


def _same(a, b) -> None:
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_revenue_stream_equals_batch_mart(spark, sf0001, scratch):
    src = os.path.join(sf0001, "clearing_feed.parquet")
    chunks = _cut(src, "ingested_at", 6)
    landing, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    like = spark.read.parquet(src)
    _land(chunks[:3], landing, 0)
    merchant_revenue_stream(spark, folder_stream(spark, landing, like, 1), work)
    _land(chunks[3:], landing, 3)
    streamed = merchant_revenue_stream(spark, folder_stream(spark, landing, like, 2), work)
    batch = marts.merchant_revenue(V.silver_table(like, "clearing"))
    flat = F.concat_ws("|", "source_files")
    _same(streamed.withColumn("source_files", flat), batch.withColumn("source_files", flat))


def test_revenue_stream_stopped_between_table_and_mart(spark, scratch, monkeypatch):
    # Two versions of a made-up record; the later one moves it to another merchant.
    from ledgerloom.streaming import revenue

    landing, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    row = {"clearing_record_id": "r1", "gross_amount": "100", "interchange_fee": "2", "scheme_fee": "1",
           "acquirer_margin": "1", "net_to_merchant": "96", "currency": "JPY", "transaction_type": "PURCHASE",
           "business_date": "2026-09-14", "batch_id": "B20260914001", "source_file": "f1"}

    def run(merchant, hour):
        columns = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "clearing_feed.parquet")).schema
        version = row | {"merchant_id": merchant, "ingested_at": datetime(2026, 9, 15, hour)}
        df = spark.createDataFrame([tuple(version.get(c) for c in columns.names)], columns)
        df.coalesce(1).write.mode("append").parquet(landing)
        return resume(df)

    def resume(df):
        return {r.merchant_id: r.transaction_count
                for r in merchant_revenue_stream(spark, folder_stream(spark, landing, df), work).collect()}

    assert run("m1", 1) == {"m1": 1}
    write = revenue.write_epoch
    monkeypatch.setattr(revenue, "write_epoch", lambda *_: 1 / 0)
    with pytest.raises(Exception, match="ZeroDivision"):
        run("m2", 2)
    monkeypatch.setattr(revenue, "write_epoch", write)
    assert resume(spark.read.parquet(landing)) == {"m2": 1}


def test_lifecycle_stream_equals_batch_replay(spark, sf0001, scratch):
    src = os.path.join(sf0001, "payment_commands.parquet")
    chunks = _cut(src, "ts", 4)
    landing, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    like = spark.read.parquet(src)
    tables = [read_table(spark, sf0001, n) for n in ("cards", "merchants", "terminals")]
    batch = lifecycle.verdict_rows(lifecycle.payment_lifecycle(like, *tables)).select(*lifecycle.VERDICT_COLUMNS)

    def run():
        return payment_lifecycle_stream(folder_stream(spark, landing, like, 1), *tables, work)

    def events(verdicts):
        return payment_event_stream(folder_stream(spark, os.path.join(work, "verdicts"), verdicts), work)

    _land(chunks[:2], landing, 0)
    events(run())
    _land(chunks[2:], landing, 2)
    # The first file lands again under a new name: its commands were applied already.
    _land(chunks[:1], landing, 100)
    verdicts = run()
    _same(verdicts, batch)
    _same(events(verdicts), payment_events(batch))


def test_dedup_stream_equals_batch(spark, sf0001, scratch):
    src = os.path.join(sf0001, "api_requests.parquet")
    chunks = _cut(src, "ts", 5)
    chunks[1], chunks[2] = chunks[2], chunks[1]  # arrive late, but within the retention period of one another
    landing, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    like = spark.read.parquet(src)
    _land(chunks[:3], landing, 0)
    request_dedup_stream(folder_stream(spark, landing, like, 1), work, 400)
    _land(chunks[3:], landing, 3)
    streamed = request_dedup_stream(folder_stream(spark, landing, like, 1), work, 400)
    _same(streamed.select("request_id", "idem_key", "endpoint", "ts"), requests.request_dedup(like, 400))


def test_dedup_state_is_gone_after_the_retention_period(spark, scratch):
    # Requests made up for this test.
    landing, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")

    def run(*rows):
        df = spark.createDataFrame([(i, k, "POST /payments", datetime(2026, 9, day, hour)) for i, k, day, hour in rows],
                                   "request_id string, idem_key string, endpoint string, ts timestamp")
        df.coalesce(1).write.mode("append").parquet(landing)
        return {r.request_id for r in request_dedup_stream(folder_stream(spark, landing, df), work).collect()}

    assert run(("a1", "a", 1, 1), ("a2", "a", 1, 2), ("b1", "b", 1, 1)) == {"a1", "b1"}
    assert run(("a3", "a", 2, 0), ("c1", "c", 3, 0), ("a4", "a", 2, 1)) == {"a1", "b1", "c1", "a4"}
    assert run(("c2", "c", 9, 0)) == {"a1", "b1", "c1", "a4", "c2"}
    for variable in ("passed", "waiting"):
        held = kept_state(spark, work, "passed", variable).select("key.idem_key").distinct().collect()
        assert {r.idem_key for r in held} <= {"c"}

"""Landing files: name parsing, whole-file checks, exactly-once loads, export round trip."""

from __future__ import annotations

import csv
import io
import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from ledgerloom import catalog
from ledgerloom.operators import validation as V
from ledgerloom.sources import export, landing, landing_text
from ledgerloom.sources.tables import read_table

RUN1 = datetime(2026, 9, 15, 3, 0, tzinfo=timezone.utc)
RUN2 = datetime(2026, 9, 16, 3, 0, tzinfo=timezone.utc)


def test_file_names(spark):
    names = ["payments_2026-09-14_B20260914001_v1.csv", "payments_2026-09-13_B20260914001_v2.csv",
             "ledger_entries_2026-02-30_B20260230001_v1.csv", "payments_2026-09-14_B20260914001_v1.CSV",
             "refunds_2026-09-14_B20260914001_v1.csv", " payments_2026-09-14_B20260914001_v1.csv",
             "settlement_2026-09-14_B2026091400_v1.csv"]
    df = spark.createDataFrame([(n,) for n in names], "source_file string")
    parts = landing.parse_file_name(F.col("source_file"))
    rows = df.select(*[parts[k].alias(k) for k in parts]).collect()
    assert [r.well_formed for r in rows] == [True, True, False, False, False, False, False]
    assert rows[1].batch_id == "B20260914001" and rows[1].version == 2
    assert rows[1].file_date < rows[1].batch_date
    assert rows[2].dataset is None


def _landed(spark, sf_dir):
    return {t: read_table(spark, sf_dir, t).drop("ingested_at") for t in catalog.FEED_TABLES.values()}


def test_bronze_ingest_loads_once(spark, sf0001, scratch):
    landed = _landed(spark, sf0001)
    raw_root = os.path.join(scratch, "raw")
    first = landing.bronze_ingest(spark, landed, raw_root, RUN1, os.path.join(scratch, "w1"))
    report = {r.source_file: r for r in first.collect()}
    checks = {r.source_file: r.verdict for r in landing.file_contract_check(landed).collect()}
    assert set(report) == set(checks)
    assert all((r.status == "REFUSED") == (checks[f] == "REFUSE") for f, r in report.items())
    raw = landing.read_raw_tables(spark, raw_root)
    loaded_rows = sum(r.rows_written for r in report.values())
    assert sum(df.count() for df in raw.values()) == loaded_rows
    refused = [f for f, r in report.items() if r.status == "REFUSED"]
    for df in raw.values():
        assert df.filter(F.col("source_file").isin(refused)).count() == 0
        assert df.select("ingested_at").distinct().count() <= 1
    second = landing.bronze_ingest(spark, landed, raw_root, RUN2, os.path.join(scratch, "w2"))
    statuses = {r.status for r in second.collect() if report[r.source_file].status == "LOADED"}
    assert statuses == {"SKIPPED"}
    assert sum(df.count() for df in landing.read_raw_tables(spark, raw_root).values()) == loaded_rows
    history = landing.load_history(landing.read_raw_tables(spark, raw_root)).collect()
    assert all(h.loads_of_file == 1 for h in history)


def test_export_round_trip(spark, sf0001, scratch):
    silver = V.silver_table(read_table(spark, sf0001, "payment_feed"), "payments")
    lines = export.payment_lines(silver)
    names = export.write_feed_files(spark, lines, scratch)
    assert names == sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    first = os.path.join(scratch, names[0])
    with open(first, encoding="utf-8") as fh:
        text = fh.read()
    assert text.splitlines()[0] == ",".join(catalog.FEED_COLUMNS["payments"])
    assert "\r" not in text and text.endswith("\n")
    body = text.splitlines()[1:]
    assert body == sorted(body)
    back = landing.read_landing_csv(spark, [os.path.join(scratch, n) for n in names], "payments")
    assert back.filter(F.col("_rescued_data").isNotNull() | F.col("payment_id").isNull()).count() == 0
    again = V.silver_table(back.withColumn("ingested_at", F.lit(RUN1).cast("timestamp")), "payments")
    cols = [c for c in catalog.FEED_COLUMNS["payments"] if c not in ("batch_id",)]
    assert again.count() == silver.count()
    mismatched = (again.select(*cols).exceptAll(silver.select(*cols)).count()
                  + silver.select(*cols).exceptAll(again.select(*cols)).count())
    assert mismatched == 0


def test_quoting_in_export(spark):
    rows = spark.createDataFrame([("p1", 'Café, "Tokyo"\nline', None)], "payment_id string, a string, b string")
    out = rows.select(export.field_text("a", None).alias("a"), export.field_text("b", None).alias("b")).first()
    assert out.a == '"Café, ""Tokyo""\nline"'
    assert out.b == ""


def test_schema_drift(spark):
    cols = catalog.FEED_COLUMNS["clearing"]
    headers = spark.createDataFrame([
        ("clearing_2026-09-14_B20260914001_v1.csv", ",".join(cols)),
        ("clearing_2026-09-15_B20260915001_v1.csv", ",".join(cols) + ",chargeback_ref"),
        ("clearing_2026-09-16_B20260916001_v1.csv", ",".join(reversed(cols))),
        ("clearing_2026-09-17_B20260917001_v1.csv", ",".join(cols[:-1])),
        ("other_2026-09-17_B20260917001_v1.csv", "a,b")], "source_file string, header string")
    got = [r.classification for r in landing.schema_drift(headers).orderBy("source_file").collect()]
    assert got == ["EXACT", "TRAILING_COLUMN_ADDED", "BREAKING", "BREAKING", "UNKNOWN_DATASET"]


def test_records_of_landed_text(spark):
    # Made-up files: quoted fields, a short and a long record, an empty line, no final line end.
    cols = catalog.FEED_COLUMNS["settlement"]
    n = len(cols)
    header = ",".join(cols)
    full = ['"a ""b"", c\nd"', "", '""', *["x"] * (n - 3)]
    text = "\n".join([header, ",".join(full), "", "only,two", ",".join(["y"] * (n + 1)), 'cut,"off, he'])
    name = "settlement_2026-09-14_B20260914{:03}_v1.csv"
    files = spark.createDataFrame(
        [(name.format(1), RUN1, text), (name.format(2), RUN1, header.upper() + "\n1"), (name.format(3) + ".part", RUN1, text),
         (name.format(4), RUN1, header)], "file_name string, landed_at timestamp, content string")
    rows = landing_text.landing_file_records(files).orderBy("record_no").collect()
    assert [(r.source_file, r.record_no) for r in rows] == [(name.format(1), i) for i in (1, 2, 3, 4)]
    assert rows[0].fields == ['a "b", c\nd', None, None, *["x"] * (n - 3)] and rows[0].rescued is None
    assert rows[1].fields == ["only", "two", *[None] * (n - 2)] and rows[1].rescued == "only,two"
    assert rows[2].fields == ["y"] * n and rows[2].rescued == ",".join(["y"] * (n + 1))
    assert rows[3].fields[:2] == ["cut", "off, he"] and rows[3].rescued == 'cut,"off, he'


def test_landed_text_agrees_with_the_csv_module(spark, sf0001):
    files = read_table(spark, sf0001, "landing_files")
    got = {(r.source_file, r.record_no): r.fields for r in landing_text.landing_file_records(files).collect()}
    texts = {r.file_name: r.content for r in files.collect()}
    want = {}
    for name in {f for f, _ in got}:
        n = len(next(v for (f, _), v in got.items() if f == name))
        records = [r for r in csv.reader(io.StringIO(texts[name], newline="")) if r][1:]
        want |= {(name, i): [(r[k] if k < len(r) else "") or None for k in range(n)] for i, r in enumerate(records, 1)}
    assert got == want


def test_landed_text_is_loaded_once_with_its_own_times(spark, sf0001, scratch):
    files = read_table(spark, sf0001, "landing_files")
    feeds = {"settlement_feed": landing_text.landed_feeds(files)["settlement_feed"]}
    runs = [{r.status for r in landing.bronze_ingest(spark, feeds, f"{scratch}/raw", None, f"{scratch}/{n}").collect()}
            for n in range(2)]
    assert "LOADED" in runs[0] and "SKIPPED" in runs[1] and "LOADED" not in runs[1]
    raw = landing.read_raw_tables(spark, f"{scratch}/raw")["settlement_feed"].select("source_file", "ingested_at").distinct()
    landed = {(r.file_name, r.landed_at) for r in files.collect()}
    assert {tuple(r) for r in raw.collect()} <= landed

"""The nightly job: land new files, build validated tables and quarantine, gate the
ledger, build the marts with lineage, and report each feed.

Everything the job publishes goes under one warehouse folder:

    raw/{feed_table}/source_file=...     append-only landed rows (see sources.landing)
    raw/_load_log                        one row per loaded file
    silver/{dataset}                     validated tables, overwritten each run
    quarantine/{dataset}                 rejected rows with reasons, overwritten each run
    gold/{mart}                          the four marts, overwritten each run
    runs/{run_id}/report                 the run's per-feed report

Validated tables and marts are rebuilt whole from the raw store, so a rerun after a
stop mid-run gives identical marts. Each intermediate result is written once and
read back, so no step is recomputed by a later action.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import catalog
from ledgerloom.operators import marts
from ledgerloom.operators import validation as V
from ledgerloom.sources import landing

REPORT_COLUMNS = ["dataset", "files_loaded", "bronze_rows", "silver_rows", "quarantine_rows",
                  "duplicates_removed", "unbalanced_journals", "run_status"]


def _path(root: str, *parts: str) -> str:
    return os.path.join(root, *parts)


def build_marts(silver: dict[str, DataFrame], tagged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four marts from validated tables (and tagged landed rows for reconciliation)."""
    recon = None
    for ds in catalog.DATASETS:
        part = marts.layer_reconciliation(ds, tagged[ds], silver[ds])
        recon = part if recon is None else recon.unionByName(part)
    return {
        "merchant_revenue": marts.merchant_revenue(silver["clearing"]),
        "settlement_positions": marts.settlement_positions(silver["settlement"]),
        "ledger_balance": marts.ledger_balance(silver["ledger_entries"]),
        "reconciliation": recon,
    }


def run_nightly(spark: SparkSession, landed: dict[str, DataFrame], warehouse: str,
                ingested_at: datetime | None, raise_on_failure: bool = False) -> DataFrame:
    """Run the nightly job over ``landed`` files (feed table -> rows) and return the
    per-feed report. Validated tables are rebuilt from the whole raw store, so on a
    first run ``bronze_rows`` = silver + quarantine + duplicates removed. When the ledger gate fires the marts are not rebuilt and every
    feed reports FAILED; with ``raise_on_failure`` the run then raises, naming up to
    five unbalanced journals."""
    run_dir = _path(warehouse, "runs", uuid.uuid4().hex)
    raw_root = _path(warehouse, "raw")
    ingest = landing.bronze_ingest(spark, landed, raw_root, ingested_at, run_dir)
    files = (ingest.filter(F.col("status") == "LOADED").groupBy("dataset")
             .agg(F.count(F.lit(1)).alias("files_loaded")))
    raw = landing.read_raw_tables(spark, raw_root)

    silver: dict[str, DataFrame] = {}
    tagged: dict[str, DataFrame] = {}
    quarantine: dict[str, DataFrame] = {}
    counts = []
    gate_rows = 0
    for ds, table in catalog.FEED_TABLES.items():
        if table not in raw:
            continue
        this_run = raw[table]
        tagged_path = _path(run_dir, "tagged", ds)
        V.tag(this_run, ds).write.mode("overwrite").parquet(tagged_path)
        tagged[ds] = spark.read.parquet(tagged_path)
        clean = V.conform(tagged[ds].filter(F.col(V.REASON).isNull()), ds)
        kept = V.survivors(clean, catalog.FEED_KEYS[ds], V.silver_columns(ds))
        rejected = tagged[ds].filter(F.col(V.REASON).isNotNull()).select(
            *this_run.columns, V.REASON)
        staged = _path(run_dir, "silver", ds)
        kept.write.mode("overwrite").parquet(staged)
        silver[ds] = spark.read.parquet(staged)
        quarantine[ds] = V.quarantine_full(rejected, ds)
        if ds == "ledger_entries":
            gate_path = _path(run_dir, "ledger_gate")
            V.journal_balance_gate(silver[ds]).write.mode("overwrite").parquet(gate_path)
            gate_rows = spark.read.parquet(gate_path).count()
        counts.append(tagged[ds].agg(
            F.lit(ds).alias("dataset"),
            F.count(F.lit(1)).alias("bronze_rows"),
            F.count_if(F.col(V.REASON).isNotNull()).alias("quarantine_rows"),
            F.count_if(F.col(V.REASON).isNull()).alias("_clean"))
            .crossJoin(silver[ds].agg(F.count(F.lit(1)).alias("silver_rows"))))

    failed = gate_rows > 0
    if not failed:
        # Only a run whose journals balance changes the warehouse.
        for layer, tables in (("silver", silver), ("quarantine", quarantine)):
            for ds, df in tables.items():
                df.write.mode("overwrite").parquet(_path(warehouse, layer, ds))
        for name, df in build_marts(silver, tagged).items():
            df.write.mode("overwrite").parquet(_path(warehouse, "gold", name))

    per_feed = counts[0]
    for c in counts[1:]:
        per_feed = per_feed.unionByName(c)
    datasets = spark.createDataFrame([(d,) for d in catalog.DATASETS], "dataset string")
    report = (datasets.join(per_feed, "dataset", "left").join(files, "dataset", "left")
              .select("dataset",
                      F.coalesce("files_loaded", F.lit(0)).cast("bigint").alias("files_loaded"),
                      F.coalesce("bronze_rows", F.lit(0)).cast("bigint").alias("bronze_rows"),
                      F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
                      F.coalesce("quarantine_rows", F.lit(0)).cast("bigint").alias("quarantine_rows"),
                      F.coalesce(F.col("_clean") - F.col("silver_rows"), F.lit(0)).cast("bigint")
                      .alias("duplicates_removed"),
                      F.when(F.col("dataset") == "ledger_entries", F.lit(gate_rows))
                      .otherwise(F.lit(0)).cast("bigint").alias("unbalanced_journals"),
                      F.lit("FAILED" if failed else "OK").alias("run_status")))
    report_path = _path(run_dir, "report")
    report.write.mode("overwrite").parquet(report_path)
    if failed and raise_on_failure:
        V.assert_journals_balance(silver["ledger_entries"])
    return spark.read.parquet(report_path).select(*REPORT_COLUMNS)

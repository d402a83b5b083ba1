"""Building the validated table and the quarantine of single feeds.

Below a warehouse folder, ``silver/{dataset}`` holds a feed's validated rows and
``quarantine/{dataset}`` its rejected ones with reasons. Both are overwritten by every build. A
feed is read and validated once; its rows are counted as they are written.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom import catalog
from ledgerloom.operators import validation as V
from ledgerloom.session import new_work_dir

BUILD_REPORT = ("dataset string, rows_in long, rows_clean long, rows_quarantined long, "
                "duplicates_removed long, written boolean")

log = logging.getLogger(__name__)


def build_layers(spark: SparkSession, feeds: dict[str, DataFrame], warehouse: str,
                 datasets: Sequence[str] = catalog.DATASETS) -> DataFrame:
    """Builds each of ``datasets`` from its raw table in ``feeds`` and reports what became of its rows.

    A ledger with journals that don't balance is counted but not written, and up to five of them
    are named in the log."""
    rows = [_build(feeds[catalog.FEED_TABLES[dataset]], dataset, warehouse) for dataset in datasets]
    return spark.createDataFrame(rows, BUILD_REPORT)


def _build(raw: DataFrame, dataset: str, warehouse: str) -> tuple:
    spark, work = raw.sparkSession, new_work_dir(raw.sparkSession, f"build-{dataset}")
    counted = _write(V.tag(raw, dataset), f"{work}/tagged", rows=F.count(F.lit(1)), rejected=F.count(V.REASON))
    tagged = spark.read.parquet(f"{work}/tagged")
    clean = V.conform(tagged.filter(F.col(V.REASON).isNull()), dataset)
    kept = _write(V.survivors(clean, catalog.FEED_KEYS[dataset], V.silver_columns(dataset)), f"{work}/silver",
                  rows=F.count(F.lit(1)))
    silver = spark.read.parquet(f"{work}/silver")
    balanced = dataset != "ledger_entries" or _balances(silver)
    if balanced:
        silver.write.mode("overwrite").parquet(os.path.join(warehouse, "silver", dataset))
        rejected = tagged.filter(F.col(V.REASON).isNotNull()).select(*raw.columns, V.REASON)
        V.quarantine_full(rejected, dataset).write.mode("overwrite").parquet(os.path.join(warehouse, "quarantine", dataset))
    rows_in, bad, good = counted.get("rows", 0), counted.get("rejected", 0), kept.get("rows", 0)
    return dataset, rows_in, good, bad, rows_in - bad - good, balanced


def _write(table: DataFrame, path: str, **counts: Column) -> dict:
    """Writes ``table`` and gives aggregates of its rows, taken on the way."""
    seen = Observation()
    table.observe(seen, *(count.alias(name) for name, count in counts.items())).write.parquet(path)
    return seen.get


def _balances(ledger: DataFrame) -> bool:
    try:
        V.assert_journals_balance(ledger)
    except V.UnbalancedLedger as e:
        log.warning("the validated ledger is left as it was: %s", e)
        return False
    return True

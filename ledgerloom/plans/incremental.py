"""Upsert newly landed payment files into the validated payments table instead of
rebuilding it.

The table is a keyed table (see ``ledgerloom.sources.keyed``): partitioned by the
day inside each payment id, and updated by rewriting only the partitions a batch
touches. A batch (one load, i.e. one ``ingested_at``) is validated on its own; its
clean rows compete with the stored rows of the same payment ids under the
validated-table survivor order, so the result equals a full rebuild whatever the
batch boundaries, and merging a batch twice changes nothing.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import validation as V
from ledgerloom.sources import keyed

DATASET = "payments"
KEY = "payment_id"
COLUMNS = V.silver_columns(DATASET)


def _keep(rows: DataFrame) -> DataFrame:
    return V.survivors(rows, [KEY], COLUMNS)


def merge_batch(spark: SparkSession, batch: DataFrame, load: int, table_path: str, quarantine_path: str,
                staging_root: str) -> keyed.Upserted:
    """Validate one landed batch, quarantine its rejects and upsert its clean rows. The rejects
    of a ``load`` have a folder of their own, so a batch merged again replaces them."""
    parts = V.silver_parts(batch, DATASET)
    V.quarantine_rows(parts.rejected, DATASET).write.mode("overwrite").parquet(
        os.path.join(quarantine_path, f"load={load}"))
    return keyed.upsert(spark, parts.clean, table_path, KEY, COLUMNS, _keep, staging_root)


def incremental_merge(spark: SparkSession, feed: DataFrame, work_dir: str,
                      cut: datetime | None = None) -> DataFrame:
    """Build the table from rows ingested at or before ``cut`` and merge every later
    load one at a time in ``ingested_at`` order; return the final table.

    With no ``cut``, the table is built from all but the last three loads."""
    # One row per load; the number of loads is the number of landing runs.
    loads = [r.t for r in feed.select(F.unix_micros("ingested_at").alias("t")).distinct()
             .orderBy("t").collect()]
    if cut is None:
        cut_micros = loads[-4] if len(loads) > 3 else loads[0]
    else:
        aware = cut if cut.tzinfo else cut.replace(tzinfo=timezone.utc)
        cut_micros = int(aware.timestamp() * 1_000_000)
    table_path = os.path.join(work_dir, "silver_payments")
    quarantine_path = os.path.join(work_dir, "quarantine_payments")
    staging = os.path.join(work_dir, "staging")
    first = feed.filter(F.unix_micros("ingested_at") <= F.lit(cut_micros))
    merge_batch(spark, first, cut_micros, table_path, quarantine_path, staging)
    for load in loads:
        if load > cut_micros:
            batch = feed.filter(F.unix_micros("ingested_at") == F.lit(load))
            merge_batch(spark, batch, load, table_path, quarantine_path, staging)
    schema = V.silver_parts(feed, DATASET).clean.select(*COLUMNS).schema
    return keyed.read_keyed(spark, table_path, COLUMNS, schema)

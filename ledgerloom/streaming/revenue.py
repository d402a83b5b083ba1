"""The merchant revenue mart kept current as clearing files arrive.

Each micro-batch is validated like the batch job; its clean rows are upserted into
a keyed table of validated clearing records (a later copy of a record replaces the
earlier one under the validated-table survivor order). Mart rows are recomputed
only for the (merchant, date, currency, batch) groups the micro-batch touched,
before or after the upsert, and the rest of the mart is carried over. Because the
survivor order is total, the final mart equals the batch mart whatever the
micro-batch boundaries. A micro-batch that is run again after a stop finds the groups of
its records as they were before the first attempt.

Layout below ``work_dir``: ``clearing`` (keyed table), ``mart/epoch=N`` (the whole
mart after epoch N), ``staging`` and the stream ``checkpoint``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import marts
from ledgerloom.operators import validation as V
from ledgerloom.sources import keyed
from ledgerloom.streaming.common import latest_epoch, run_to_end, write_epoch

DATASET = "clearing"
KEY = "clearing_record_id"
COLUMNS = V.silver_columns(DATASET)
GROUP = marts.REVENUE_KEYS


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_g_{k}") for k in keys])
    cond = None
    for k in keys:
        t = left[k].eqNullSafe(r[f"_g_{k}"])
        cond = t if cond is None else cond & t
    return left.join(r, cond, how)


def _keep(rows: DataFrame) -> DataFrame:
    return V.survivors(rows, [KEY], COLUMNS)


def update_mart(spark: SparkSession, batch: DataFrame, epoch: int, work_dir: str) -> None:
    """Apply one micro-batch of landed clearing rows to the table and the mart."""
    table = os.path.join(work_dir, "clearing")
    mart_root = os.path.join(work_dir, "mart")
    parts = V.silver_parts(batch, DATASET)
    changed = keyed.upsert(spark, parts.clean, table, KEY, COLUMNS, _keep,
                           os.path.join(work_dir, "staging"), run=f"epoch={epoch}")
    groups = changed.before.select(*GROUP).unionByName(changed.after.select(*GROUP)).distinct()
    current = keyed.read_keyed(spark, table, COLUMNS)
    dates = groups.select("business_date").distinct()
    scoped = current.join(dates, current["business_date"].eqNullSafe(dates["business_date"]),
                          "left_semi")
    scoped = _null_safe(scoped, groups, GROUP, "left_semi")
    fresh = marts.merchant_revenue(scoped)
    old = latest_epoch(spark, mart_root, before=epoch)
    mart = fresh if old is None else _null_safe(old, groups, GROUP, "left_anti").unionByName(fresh)
    write_epoch(mart, mart_root, epoch)


def merchant_revenue_stream(spark: SparkSession, landed: DataFrame, work_dir: str) -> DataFrame:
    """Run the stream of landed clearing rows to the end of what is available and
    return the mart it maintains."""
    def each(batch: DataFrame, epoch: int) -> None:
        if not batch.isEmpty():
            update_mart(spark, batch, epoch, work_dir)

    query = (landed.writeStream.foreachBatch(each)
             .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    run_to_end(query)
    mart = latest_epoch(spark, os.path.join(work_dir, "mart"))
    if mart is None:
        return marts.merchant_revenue(V.silver_table(landed.sparkSession.createDataFrame(
            [], landed.schema), DATASET))
    return mart

"""Approve and execute each batch's net settlement once.

A batch's computed positions (netted from its validated clearing records) are
approved only when they conserve money: net amounts sum to zero in every date and
currency of the batch and the network participant is present. The network's
reported settlement lines say what happened to earlier attempts: a batch whose
lines are all EXECUTED has been paid; one with a FAILED line is retried. A run log
of executed batches makes the job idempotent: a batch in the log is never executed
again, whatever the reported lines say.

Output, one row per batch: positions, participants, net total, whether it
conserves, the prior reported status, the action taken (EXECUTE, RETRY,
SKIP_EXECUTED, HOLD_UNBALANCED) and the status after the run.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import SUM_TYPE
from ledgerloom.sources.keyed import table_exists

DECISION_COLUMNS = ["batch_id", "positions", "participants", "net_total", "conserved",
                    "prior_status", "action", "status_after"]


def settlement_decisions(positions: DataFrame, reported: DataFrame,
                         executed_log: DataFrame | None = None) -> DataFrame:
    """Decide each batch's settlement action from computed ``positions``
    (net_settlement), ``reported`` lines (validated settlement) and the batches
    already executed by earlier runs (``executed_log``, column batch_id)."""
    per_day = (positions.groupBy("batch_id", "business_date", "currency")
               .agg(F.sum("net_amount").alias("_net"),
                    F.max(F.col("participant_type") == "NETWORK").alias("_net_ok")))
    per_batch = (per_day.groupBy("batch_id").agg(
        F.sum("_net").cast(SUM_TYPE).alias("net_total"),
        F.bool_and((F.col("_net") == 0) & F.col("_net_ok")).alias("conserved")))
    counts = positions.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.countDistinct("participant_id", "participant_type").alias("participants"))
    prior = reported.groupBy("batch_id").agg(
        F.count_if(F.col("status") == "FAILED").alias("_failed"),
        F.count_if(F.col("status") != "EXECUTED").alias("_open"),
        F.count(F.lit(1)).alias("_lines"))
    prior_status = (F.when(F.col("_lines").isNull(), "NONE")
                    .when(F.col("_failed") > 0, "FAILED")
                    .when(F.col("_open") == 0, "EXECUTED")
                    .otherwise("PENDING"))
    # Positions without a batch form one group, which must show up in the report as well.
    counts, prior = (d.withColumnRenamed("batch_id", name) for d, name in ((counts, "_counted"), (prior, "_prior")))
    out = (per_batch.join(counts, F.col("batch_id").eqNullSafe(F.col("_counted")))
           .join(prior, F.col("batch_id") == F.col("_prior"), "left"))
    if executed_log is not None:
        done = executed_log.select(F.col("batch_id").alias("_done")).distinct()
        out = out.join(done, out["batch_id"] == done["_done"], "left")
        in_log = F.col("_done").isNotNull()
    else:
        in_log = F.lit(False)
    action = (F.when(in_log | (prior_status == "EXECUTED"), "SKIP_EXECUTED")
              .when(F.col("batch_id").isNull() | ~F.coalesce(F.col("conserved"), F.lit(False)), "HOLD_UNBALANCED")
              .when(prior_status == "FAILED", "RETRY")
              .otherwise("EXECUTE"))
    after = F.when(action == "HOLD_UNBALANCED", "HELD").otherwise("EXECUTED")
    return out.select("batch_id", "positions", "participants", "net_total",
                      F.coalesce("conserved", F.lit(False)).alias("conserved"),
                      prior_status.alias("prior_status"), action.alias("action"),
                      after.alias("status_after"))


def run_settlement(spark: SparkSession, positions: DataFrame, reported: DataFrame,
                   work_dir: str, run_at: datetime) -> DataFrame:
    """Decide, then append the batches executed by this run to the run log below
    ``work_dir``. The decisions are written before the log, so a rerun after a stop
    sees the same log and never executes a batch twice."""
    log_path = os.path.join(work_dir, "executed_batches")
    log = spark.read.parquet(log_path) if table_exists(spark, log_path) else None
    decisions_path = os.path.join(work_dir, "decisions", run_at.strftime("%Y%m%dT%H%M%S%f"))
    settlement_decisions(positions, reported, log).write.mode("overwrite").parquet(decisions_path)
    decided = spark.read.parquet(decisions_path)
    (decided.filter(F.col("action").isin("EXECUTE", "RETRY"))
     .select("batch_id", F.lit(run_at).cast("timestamp").alias("executed_at"))
     .write.mode("append").parquet(log_path))
    return decided.select(*DECISION_COLUMNS)

"""Roll a raw table back to its version before a bad load.

Raw tables only ever append, one ``ingested_at`` per load, so the table as of a
version is the rows loaded up to that time: no copy is needed to read an old
version. For the ledger, a load is bad when it brings legs of journals that do
not balance; the restore point is moved back before the earliest such load until
the validated legs balance again, and the report compares the current and the
restored versions (rows per layer, unbalanced journals, whether reconciliation
passes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import validation as V

REPORT_COLUMNS = ["version", "as_of", "loads", "bronze_rows", "silver_rows", "quarantine_rows",
                  "duplicates_removed", "unbalanced_journals", "passes"]


def as_of(raw: DataFrame, micros: int | None) -> DataFrame:
    """The raw table as it was after the last load at or before ``micros`` (Unix
    microseconds); None means empty."""
    if micros is None:
        return raw.limit(0)
    return raw.filter(F.unix_micros("ingested_at") <= F.lit(micros))


def version_report(raw: DataFrame, label: str, dataset: str = "ledger_entries") -> DataFrame:
    parts = V.silver_parts(raw, dataset)
    counts = parts.tagged.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(F.col(V.REASON).isNotNull()).alias("quarantine_rows"),
        F.count_if(F.col(V.REASON).isNull()).alias("_clean"),
        F.max("ingested_at").alias("as_of"),
        F.countDistinct("ingested_at").alias("loads"))
    kept = parts.silver.agg(F.count(F.lit(1)).alias("silver_rows"))
    gate = V.journal_balance_gate(parts.silver).agg(
        F.countDistinct("journal_id").alias("unbalanced_journals"))
    return (counts.crossJoin(kept).crossJoin(gate)
            .select(F.lit(label).alias("version"), "as_of", "loads", "bronze_rows", "silver_rows",
                    "quarantine_rows", (F.col("_clean") - F.col("silver_rows")).alias("duplicates_removed"),
                    "unbalanced_journals",
                    ((F.col("unbalanced_journals") == 0)
                     & (F.col("bronze_rows") == F.col("silver_rows") + F.col("quarantine_rows")
                        + F.col("_clean") - F.col("silver_rows"))).alias("passes")))


def _earliest_bad_load(raw: DataFrame) -> int | None:
    silver = V.silver_table(raw, "ledger_entries")
    bad = V.journal_balance_gate(silver).select(F.col("journal_id").alias("_j")).distinct()
    first = (raw.join(bad, raw["journal_id"] == bad["_j"], "left_semi")
             .agg(F.min(F.unix_micros("ingested_at")).alias("t")).first())
    return first["t"] if first else None


def restore_ledger(raw: DataFrame) -> DataFrame:
    """Current and restored versions of a raw ledger table, restored to the latest
    version whose validated legs balance."""
    loads = [r.t for r in raw.select(F.unix_micros("ingested_at").alias("t")).distinct()
             .orderBy("t").collect()]
    point = loads[-1] if loads else None
    while point is not None:
        bad = _earliest_bad_load(as_of(raw, point))
        if bad is None:
            break
        earlier = [t for t in loads if t < bad]
        point = earlier[-1] if earlier else None
    return version_report(raw, "current").unionByName(
        version_report(as_of(raw, point), "restored")).select(*REPORT_COLUMNS)

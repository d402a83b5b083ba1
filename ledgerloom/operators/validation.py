"""Validated ("silver") tables and quarantine.

One pass over a feed's landed text tags every row with its first failing rule, or
none. Clean rows are cast to their types; rejected rows keep their text and go to
quarantine with a reason. Clean rows are then reduced to one survivor per business
key. Rules run on the raw text, before any cast, so the evidence of why a row is
wrong survives.

The survivor per key is a ``min(struct)`` aggregation: Spark combines it partially
before the shuffle, so a key holding a large share of the rows costs no more than
any other key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import catalog
from ledgerloom.functions.money import has_excess_decimals
from ledgerloom.functions.text import (
    DECIMAL_PATTERN, MASKED_PAN_PATTERN, MONEY_TYPE, REDACTED, SUM_TYPE, parse_as, redact_pan_runs,
)
from ledgerloom.operators import rules

REASON = "_reason"


def reasons_for(dataset: str) -> list[str]:
    return list(rules.ORDER[dataset])


def silver_columns(dataset: str) -> list[str]:
    return list(catalog.FEED_COLUMNS[dataset]) + ["source_file", "ingested_at"]


def tag(raw: DataFrame, dataset: str) -> DataFrame:
    """Landed rows plus ``_reason`` (null for clean rows) and the typed value of
    every typed column as ``_t_{name}``."""
    kinds = catalog.FEED_TYPES[dataset]
    typed = raw.select(*raw.columns, *[parse_as(n, kind).alias(f"_t_{n}") for n, kind in kinds.items()])
    tests = rules.tests(dataset, {n: F.col(f"_t_{n}") for n in kinds})
    # As fields of one generated row, the tests compile to separate methods and run once.
    flags = F.struct(*[F.coalesce(test, F.lit(False)).alias(reason) for reason, test in tests.items()])
    flagged = typed.select(*typed.columns, F.inline(F.array(flags)))
    reason = F.coalesce(*[F.when(F.col(reason), reason) for reason in tests])
    return flagged.select(*typed.columns, reason.alias(REASON))


def conform(tagged: DataFrame, dataset: str) -> DataFrame:
    """Validated schema of tagged rows, in contract column order."""
    types = catalog.FEED_TYPES[dataset]
    return tagged.select(*[(F.col(f"_t_{n}") if n in types else F.col(n)).alias(n)
                           for n in silver_columns(dataset)])


def survivors(typed: DataFrame, keys: tuple[str, ...] | list[str],
              columns: list[str] | None = None) -> DataFrame:
    """One row per key: latest ``ingested_at``, then smallest ``source_file``, then
    smallest remaining values in column order, nulls first.

    ``min(struct(...))`` per key: struct ordering compares fields left to right
    with nulls first, which is exactly this tie-break, and the aggregation is
    combined partially before the shuffle."""
    columns = columns or typed.columns
    rest = [c for c in columns if c not in keys and c not in ("source_file", "ingested_at")]
    fields = ", ".join(["'_newest', -unix_micros(ingested_at)", "'_file', source_file"]
                       + [f"'_v{i}', {c}" for i, c in enumerate(rest)])
    best = typed.groupBy(*keys).agg(F.expr(f"min(named_struct({fields}))").alias("_w"))
    picks = {c: f"_w._v{i}" for i, c in enumerate(rest)}
    picks["source_file"] = "_w._file"
    picks["ingested_at"] = "timestamp_micros(-_w._newest)"
    return best.select(*[(F.col(c) if c in keys else F.expr(picks[c])).alias(c) for c in columns])


@dataclass
class SilverParts:
    """The outputs of one validation pass over a feed."""

    dataset: str
    tagged: DataFrame
    clean: DataFrame
    silver: DataFrame
    rejected: DataFrame


def silver_parts(raw: DataFrame, dataset: str,
                 keep: Callable[[DataFrame, str], DataFrame] = lambda df, label: df) -> SilverParts:
    """``keep`` may store the tagged and the validated rows, given with a label, so that a job that reads
    several parts validates the feed once."""
    tagged = keep(tag(raw, dataset), f"tagged-{dataset}")
    clean = conform(tagged.filter(F.col(REASON).isNull()), dataset)
    silver = keep(survivors(clean, catalog.FEED_KEYS[dataset], silver_columns(dataset)), f"silver-{dataset}")
    rejected = tagged.filter(F.col(REASON).isNotNull()).select(*raw.columns, REASON)
    return SilverParts(dataset, tagged, clean, silver, rejected)


def silver_table(raw: DataFrame, dataset: str) -> DataFrame:
    """Validated, typed, one row per business key."""
    return silver_parts(raw, dataset).silver


QUARANTINE_COLUMNS = ["dataset", "record_key", "source_file", "ingested_at", "reason",
                      "detail", "pan_masked", "rescued_data"]



def _masked_or_redacted() -> Column:
    masked = F.coalesce(F.col("pan_masked").rlike(MASKED_PAN_PATTERN), F.lit(False))
    return F.when(masked, F.col("pan_masked")).otherwise(REDACTED)


def _detail(dataset: str) -> Column:
    return F.concat(F.lit(f"dataset={dataset} source_file="), F.coalesce("source_file", F.lit("?")))


def quarantine_rows(rejected: DataFrame, dataset: str) -> DataFrame:
    """Rejected rows with reason and source; card numbers redacted.

    ``pan_masked`` (payments only) keeps a properly masked value and is redacted
    otherwise, null included. Runs of 13-19 digits are scrubbed from the rescued
    line, which would otherwise carry a raw card number into quarantine."""
    first = catalog.FEED_COLUMNS[dataset][0]
    pan = _masked_or_redacted() if dataset == "payments" else F.lit(None).cast("string")
    return rejected.select(
        F.lit(dataset).alias("dataset"),
        redact_pan_runs(first).alias("record_key"),
        "source_file", "ingested_at",
        F.col(REASON).alias("reason"),
        _detail(dataset).alias("detail"),
        pan.alias("pan_masked"),
        redact_pan_runs("_rescued_data").alias("rescued_data"),
    )


def quarantine_full(rejected: DataFrame, dataset: str) -> DataFrame:
    """Every landed column of rejected rows with card numbers redacted, plus the
    quarantine reason and detail: what the quarantine table stores."""
    types = dict(rejected.dtypes)
    cols = []
    for n in rejected.columns:
        if n == REASON:
            continue
        if n == "pan_masked":
            cols.append(_masked_or_redacted().alias(n))
        elif types[n] == "string":
            cols.append(redact_pan_runs(n).alias(n))
        else:
            cols.append(F.col(n))
    return rejected.select(*cols, F.col(REASON).alias("_quarantine_reason"),
                           _detail(dataset).alias("_quarantine_detail"))


def silver_report(parts: SilverParts) -> DataFrame:
    """Rows in, clean, quarantined and duplicates removed, as one row."""
    counts = parts.tagged.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col(REASON).isNull()).alias("clean"),
        F.count_if(F.col(REASON).isNotNull()).alias("quarantined"),
    )
    kept = parts.silver.agg(F.count(F.lit(1)).alias("silver_rows"))
    return (counts.crossJoin(kept)
            .select(F.lit(parts.dataset).alias("dataset"), "rows_in", "clean", "quarantined",
                    "silver_rows",
                    (F.col("clean") - F.col("silver_rows")).alias("duplicates_removed")))


def journal_balance_gate(silver_ledger: DataFrame) -> DataFrame:
    """Journals whose validated legs do not balance in some currency.

    Empty output means the ledger may be written."""
    amt = F.col("amount")
    d = F.col("direction")
    return (silver_ledger.groupBy("journal_id", "currency")
            .agg(F.sum(F.when(d == "DEBIT", amt)).alias("d"),
                 F.sum(F.when(d == "CREDIT", amt)).alias("c"))
            .select("journal_id", "currency",
                    F.coalesce("d", F.lit(0)).cast(SUM_TYPE).alias("debits"),
                    F.coalesce("c", F.lit(0)).cast(SUM_TYPE).alias("credits"))
            .withColumn("imbalance", (F.col("debits") - F.col("credits")).cast(SUM_TYPE))
            .filter(F.col("imbalance") != 0))


class UnbalancedLedger(RuntimeError):
    """Raised when validated ledger legs do not balance; nothing is written."""


def assert_journals_balance(silver_ledger: DataFrame, sample: int = 5) -> None:
    """Fail the run when any journal is unbalanced, naming up to ``sample`` of them.

    Only the bounded sample reaches the driver."""
    offenders = (journal_balance_gate(silver_ledger).select("journal_id").distinct()
                 .orderBy("journal_id").limit(sample).collect())
    if offenders:
        names = ", ".join(str(r.journal_id) for r in offenders)
        raise UnbalancedLedger(f"unbalanced journals (up to {sample}): {names}")


def money_text_check(text: Column, currency: Column) -> Column:
    """Verdict on money text: UNKNOWN_CURRENCY, NOT_A_NUMBER, OUT_OF_RANGE,
    EXCESS_DECIMALS or OK, first that applies. No trimming."""
    return (F.when(~F.coalesce(currency.isin(*catalog.CURRENCIES), F.lit(False)), "UNKNOWN_CURRENCY")
            .when(~F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False)), "NOT_A_NUMBER")
            .when(text.try_cast(MONEY_TYPE).isNull(), "OUT_OF_RANGE")
            .when(has_excess_decimals(text, currency), "EXCESS_DECIMALS")
            .otherwise("OK"))

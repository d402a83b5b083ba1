"""Gold marts and the checks that tie them back to the layers below.

Every mart is one hash aggregation (partial, then final) over a validated table.
``source_files`` lists the distinct files behind a row; a row's files are those of
one batch, so the list stays small however large the tables grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom import catalog
from ledgerloom.functions.text import MONEY_TYPE, SUM_TYPE, parse_money
from ledgerloom.operators.validation import REASON


def _sum(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(SUM_TYPE)


def _files() -> Column:
    return F.sort_array(F.collect_set("source_file"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null, keeping one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        t = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = t if cond is None else cond & t
    joined = left.join(r, cond, how)
    if how in ("full", "full_outer", "outer", "right", "right_outer"):
        joined = joined.select(
            *[F.coalesce(left[k], r[f"_r_{k}"]).alias(k) if k in keys else left[k]
              for k in left.columns],
            *[r[c] for c in right.columns if c not in keys])
        return joined
    return joined.drop(*[f"_r_{k}" for k in keys])


REVENUE_KEYS = ["merchant_id", "business_date", "currency", "batch_id"]
POSITION_KEYS = ["participant_id", "participant_type", "business_date", "currency", "batch_id"]
LEDGER_KEYS = ["journal_id", "currency", "business_date", "batch_id"]


def merchant_revenue(silver_clearing: DataFrame) -> DataFrame:
    """What each merchant earned and paid in fees per date, currency and batch.

    Refund rows carry negative amounts, so the sums are net of returns."""
    tt = F.col("transaction_type")
    return silver_clearing.groupBy(*REVENUE_KEYS).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(tt == "PURCHASE").alias("purchase_count"),
        F.count_if(tt == "REFUND").alias("refund_count"),
        _sum("gross_amount").alias("gross_amount"),
        _sum("interchange_fee").alias("interchange_fee"),
        _sum("scheme_fee").alias("scheme_fee"),
        _sum("acquirer_margin").alias("acquirer_margin"),
        _sum("net_to_merchant").alias("net_to_merchant"),
        _files().alias("source_files"),
    )


def settlement_positions(silver_settlement: DataFrame) -> DataFrame:
    """What each participant owes (positive) or is owed per date, currency and batch."""
    return silver_settlement.groupBy(*POSITION_KEYS).agg(
        _sum("gross_debits").alias("gross_debits"),
        _sum("gross_credits").alias("gross_credits"),
        _sum("net_amount").alias("net_amount"),
        F.sum("transaction_count").cast("bigint").alias("transaction_count"),
        _files().alias("source_files"),
    )


def ledger_balance(silver_ledger: DataFrame) -> DataFrame:
    """Debits, credits and imbalance per journal, currency, date and batch."""
    d = F.col("direction")
    return (silver_ledger.groupBy(*LEDGER_KEYS).agg(
        F.coalesce(_sum(F.when(d == "DEBIT", F.col("amount"))), F.lit(0)).cast(SUM_TYPE)
        .alias("debits"),
        F.coalesce(_sum(F.when(d == "CREDIT", F.col("amount"))), F.lit(0)).cast(SUM_TYPE)
        .alias("credits"),
        _files().alias("source_files"))
        .select(*LEDGER_KEYS, "debits", "credits",
                (F.col("debits") - F.col("credits")).cast(SUM_TYPE).alias("imbalance"),
                "source_files"))


def layer_reconciliation(dataset: str, tagged: DataFrame, silver: DataFrame) -> DataFrame:
    """Per raw batch id: rows and money landed, validated and quarantined.

    ``tagged`` is the landed rows with their validation reason. Both sides are
    stacked and summed in one aggregation, so no join is needed; a null batch id is
    its own group on both sides."""
    amount = catalog.FEED_AMOUNT[dataset]
    zero_money = F.lit(None).cast(MONEY_TYPE)
    raw_amt = parse_money(amount)
    bad = F.col(REASON).isNotNull()
    landed = tagged.select(
        F.col("batch_id"),
        F.lit(1).alias("b"), raw_amt.alias("ba"),
        F.when(bad, 1).otherwise(0).alias("q"), F.when(bad, raw_amt).alias("qa"),
        F.lit(0).alias("s"), zero_money.alias("sa"))
    kept = silver.select(
        F.col("batch_id"), F.lit(0).alias("b"), zero_money.alias("ba"),
        F.lit(0).alias("q"), zero_money.alias("qa"),
        F.lit(1).alias("s"), F.col(amount).cast(MONEY_TYPE).alias("sa"))

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast(SUM_TYPE)

    out = (landed.unionByName(kept).groupBy("batch_id").agg(
        F.sum("b").cast("bigint").alias("bronze_rows"), total("ba").alias("bronze_amount"),
        F.sum("s").cast("bigint").alias("silver_rows"), total("sa").alias("silver_amount"),
        F.sum("q").cast("bigint").alias("quarantine_rows"),
        total("qa").alias("quarantine_amount")))
    return out.select(
        F.lit(dataset).alias("dataset"), "batch_id", "bronze_rows", "bronze_amount",
        "silver_rows", "silver_amount", "quarantine_rows", "quarantine_amount",
        (F.col("silver_rows") + F.col("quarantine_rows")).alias("rows_accounted"),
        (F.col("bronze_rows") - F.col("silver_rows") - F.col("quarantine_rows"))
        .alias("rows_unaccounted"),
        (F.col("bronze_amount") - F.col("silver_amount") - F.col("quarantine_amount"))
        .cast(SUM_TYPE).alias("amount_dropped"))


def control_totals_layer(dataset: str, layer: str, df: DataFrame, typed: bool) -> DataFrame:
    """Rows and exact sums per currency of one layer of one feed."""
    amount_col = catalog.FEED_AMOUNT[dataset]
    amt = F.col(amount_col).cast(MONEY_TYPE) if typed else parse_money(amount_col)
    aggs = [F.count(F.lit(1)).alias("rows"), _sum(amt).alias("amount")]
    if dataset == "ledger_entries":
        d = F.col("direction")
        aggs += [_sum(F.when(d == "DEBIT", amt)).alias("debits"),
                 _sum(F.when(d == "CREDIT", amt)).alias("credits")]
    else:
        aggs += [F.lit(None).cast(SUM_TYPE).alias("debits"),
                 F.lit(None).cast(SUM_TYPE).alias("credits")]
    return (df.groupBy("currency").agg(*aggs)
            .select(F.lit(dataset).alias("dataset"), F.lit(layer).alias("layer"), "currency",
                    "rows", "amount", "debits", "credits"))


def control_totals_gold(dataset: str, mart: DataFrame) -> DataFrame:
    if dataset == "clearing":
        aggs = [F.sum("transaction_count").cast("bigint").alias("rows"),
                _sum("gross_amount").alias("amount"),
                F.lit(None).cast(SUM_TYPE).alias("debits"),
                F.lit(None).cast(SUM_TYPE).alias("credits")]
    elif dataset == "settlement":
        aggs = [F.sum("transaction_count").cast("bigint").alias("rows"),
                _sum("net_amount").alias("amount"),
                F.lit(None).cast(SUM_TYPE).alias("debits"),
                F.lit(None).cast(SUM_TYPE).alias("credits")]
    else:
        aggs = [F.count(F.lit(1)).alias("rows"), F.lit(None).cast(SUM_TYPE).alias("amount"),
                _sum("debits").alias("debits"), _sum("credits").alias("credits")]
    return (mart.groupBy("currency").agg(*aggs)
            .select(F.lit(dataset).alias("dataset"), F.lit("gold").alias("layer"), "currency",
                    "rows", "amount", "debits", "credits"))


def lineage_audit(marts: dict[str, DataFrame], feed_files: dict[str, DataFrame]) -> DataFrame:
    """Mart rows with no batch, no source file, or a source file never loaded.

    ``marts`` maps mart name to mart; ``feed_files`` maps the same name to the
    distinct ``source_file`` values of the feed the mart is built from."""
    out = None
    for name, mart in marts.items():
        files = feed_files[name].select(F.col("source_file").alias("_known")).distinct()
        exploded = mart.select(F.explode("source_files").alias("source_file"))
        unknown = (exploded.join(files, exploded["source_file"] == files["_known"], "left_anti")
                   .groupBy("source_file").count()
                   .select(F.lit(name).alias("mart"), "source_file",
                           F.lit("UNKNOWN_FILE").alias("problem"), F.col("count").alias("rows")))
        flags = mart.select(
            F.count_if(F.col("batch_id").isNull()).alias("MISSING_BATCH"),
            F.count_if(F.coalesce(F.size("source_files"), F.lit(0)) <= 0).alias("NO_SOURCE_FILE"))
        flagged = (flags.select(F.explode(F.array(
            F.struct(F.lit("MISSING_BATCH").alias("problem"), F.col("MISSING_BATCH").alias("rows")),
            F.struct(F.lit("NO_SOURCE_FILE").alias("problem"),
                     F.col("NO_SOURCE_FILE").alias("rows")))).alias("p"))
            .select(F.lit(name).alias("mart"), F.lit(None).cast("string").alias("source_file"),
                    F.col("p.problem").alias("problem"), F.col("p.rows").alias("rows"))
            .filter(F.col("rows") > 0))
        part = unknown.unionByName(flagged)
        out = part if out is None else out.unionByName(part)
    return out


def gold_drillthrough(revenue: DataFrame, silver_clearing: DataFrame) -> DataFrame:
    """Recheck each revenue row against the validated clearing rows behind it."""
    behind = silver_clearing.groupBy(*REVENUE_KEYS).agg(
        F.count(F.lit(1)).alias("rows_behind"),
        _sum("gross_amount").alias("gross_behind"),
        _sum("net_to_merchant").alias("net_behind"))
    joined = null_safe_join(revenue, behind, REVENUE_KEYS, "left")
    rows_behind = F.coalesce(F.col("rows_behind"), F.lit(0)).cast("bigint")
    matches = ((rows_behind == F.col("transaction_count"))
               & F.col("gross_behind").eqNullSafe(F.col("gross_amount"))
               & F.col("net_behind").eqNullSafe(F.col("net_to_merchant")))
    return joined.select(*REVENUE_KEYS, rows_behind.alias("rows_behind"), "gross_behind",
                         "net_behind", matches.alias("matches"))


def top_merchants(revenue: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest revenue rows by gross amount in each currency.

    ``row_number() <= k`` is planned with a per-partition group limit before the
    shuffle, so a dominant currency does not move all its rows to one task."""
    w = Window.partitionBy("currency").orderBy(
        F.col("gross_amount").desc(), F.col("merchant_id").asc_nulls_last(),
        F.col("business_date").asc_nulls_last(), F.col("batch_id").asc_nulls_last())
    return (revenue.filter(F.col("currency").isNotNull() & F.col("gross_amount").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("currency", F.col("rank").cast("int"), "merchant_id", "business_date",
                    "batch_id", "gross_amount"))


def settlement_conservation(positions: DataFrame) -> DataFrame:
    """Net positions must sum to zero per date, currency and batch, network included."""
    out = positions.groupBy("business_date", "currency", "batch_id").agg(
        _sum("net_amount").alias("net_total"),
        F.count(F.lit(1)).alias("participants"),
        F.coalesce(F.max(F.col("participant_type") == "NETWORK"), F.lit(False))
        .alias("has_network"))
    return out.withColumn(
        "conserved",
        F.coalesce(F.col("net_total") == 0, F.lit(False)) & F.col("has_network"))

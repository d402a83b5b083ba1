"""Checks that hold several records of the same money against each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom import catalog
from ledgerloom.functions.text import SUM_TYPE, parse_timestamp
from ledgerloom.operators.validation import REASON

POSTED_ACTIONS = ("CAPTURE", "REVERSAL", "REFUND")
#: Payments in these states may have captured money that has not cleared.
UNCLEARED_STATUSES = ("CAPTURED", "REVERSED", "FAILED")


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(SUM_TYPE)


def trial_balance(silver_ledger: DataFrame) -> DataFrame:
    """Opening balance, debits, credits and closing balance per account, currency and day.

    Legs are summed per day first, so the running balance only orders daily totals."""
    def side(direction: str) -> Column:
        return _total(F.when(F.col("direction") == direction, F.col("amount")))

    daily = (silver_ledger.groupBy("account_code", "currency", "business_date")
             .agg(side("DEBIT").alias("debits"), side("CREDIT").alias("credits")))
    earlier = (Window.partitionBy("account_code", "currency").orderBy(F.asc_nulls_first("business_date"))
               .rowsBetween(Window.unboundedPreceding, -1))
    change = F.col("debits") - F.col("credits")
    opening = F.coalesce(F.sum(change).over(earlier), F.lit(0)).cast(SUM_TYPE)
    return (daily.withColumn("opening_balance", opening)
            .select("account_code", "currency", "business_date", "opening_balance", "debits", "credits",
                    (F.col("opening_balance") + change).cast(SUM_TYPE).alias("closing_balance")))


def audit_coverage(silver_ledger: DataFrame, audit_events: DataFrame) -> DataFrame:
    """Captures, reversals and refunds whose number of journals and of audit records differ."""
    posted = (silver_ledger.where(F.col("payment_id").isNotNull() & F.col("journal_type").isin(*POSTED_ACTIONS))
              .groupBy("payment_id", F.col("journal_type").alias("action"))
              .agg(F.count_distinct("journal_id").alias("journals")))
    recorded = (audit_events.where((F.col("entity_type") == "PAYMENT") & F.col("action").isin(*POSTED_ACTIONS))
                .groupBy(F.col("entity_id").alias("payment_id"), "action")
                .agg(F.count(F.lit(1)).alias("audit_records")))
    return (posted.join(recorded, ["payment_id", "action"], "full").na.fill(0, ["journals", "audit_records"])
            .where("journals != audit_records")
            .withColumn("finding", F.when(F.col("audit_records") < F.col("journals"), "MISSING_AUDIT")
                        .otherwise("EXTRA_AUDIT")))


def payment_money_match(silver_payments: DataFrame, silver_ledger: DataFrame,
                        silver_clearing: DataFrame) -> DataFrame:
    """Captured and refunded money that payment records, ledger and clearing disagree on.

    The three are stacked and summed once per payment, currency and side. Captured money that
    has not cleared yet is no disagreement."""
    kind = F.col("transaction_type")
    sides = F.inline(F.array(
        F.struct(F.lit("CAPTURE").alias("side"), F.col("captured_amount").alias("paid")),
        F.struct(F.lit("REFUND").alias("side"), F.col("refunded_amount").alias("paid"))))
    stacked = (
        silver_payments.select("payment_id", "currency", "status", sides)
        .unionByName(silver_ledger.where((F.col("direction") == "DEBIT") & F.col("journal_type").isin("CAPTURE", "REFUND"))
                     .select("payment_id", "currency", F.col("journal_type").alias("side"), F.col("amount").alias("posted")),
                     allowMissingColumns=True)
        .unionByName(silver_clearing.where(kind.isin("PURCHASE", "REFUND"))
                     .select("payment_id", "currency", F.when(kind == "REFUND", kind).otherwise("CAPTURE").alias("side"),
                             F.when(kind == "REFUND", -F.col("gross_amount")).otherwise(F.col("gross_amount")).alias("cleared")),
                     allowMissingColumns=True))
    sums = (stacked.where("payment_id is not null").groupBy("payment_id", "currency", "side")
            .agg(_total(F.col("paid")).alias("payment_amount"), _total(F.col("posted")).alias("ledger_amount"),
                 _total(F.col("cleared")).alias("clearing_amount"), F.max("status").alias("status")))
    waiting = F.coalesce((F.col("side") == "CAPTURE") & (F.col("clearing_amount") == 0)
                         & F.col("status").isin(*UNCLEARED_STATUSES), F.lit(False))
    return (sums.where((F.col("payment_amount") != F.col("ledger_amount"))
                       | (~waiting & (F.col("payment_amount") != F.col("clearing_amount"))))
            .drop("status"))


def correlation_trace(payment_feed: DataFrame, ledger_feed: DataFrame, clearing_feed: DataFrame,
                      audit_events: DataFrame, correlation_ids: DataFrame | None = None,
                      card_ids: DataFrame | None = None, cards: DataFrame | None = None) -> DataFrame:
    """Everything recorded under each correlation id, numbered in time order.

    ``correlation_ids(correlation_id)`` narrows it to a set of ids, and ``card_ids(card_id)`` with
    the ``cards`` table to the payments made with these cards. Without either, all ids are traced."""
    if card_ids is not None:
        tokens = cards.join(card_ids, "card_id", "left_semi").select("card_token")
        correlation_ids = payment_feed.join(tokens, "card_token", "left_semi").select("correlation_id")

    def part(source: str, rows: DataFrame, record: str, at: Column, detail: str) -> DataFrame:
        return rows.select("correlation_id", at.alias("at"), F.lit(source).alias("source"),
                           F.col(record).alias("record_id"), F.col(detail).alias("detail"))

    found = (part("payment_feed", payment_feed, "payment_id", F.col("ingested_at"), "status")
             .unionByName(part("ledger_feed", ledger_feed, "entry_id", parse_timestamp("posted_at"), "journal_type"))
             .unionByName(part("clearing_feed", clearing_feed, "clearing_record_id", parse_timestamp("cleared_at"),
                               "transaction_type"))
             .unionByName(part("audit_events", audit_events, "audit_event_id", F.col("occurred_at"), "action"))
             .where("correlation_id is not null"))
    if correlation_ids is not None:
        found = found.join(correlation_ids, "correlation_id", "left_semi")
    order = Window.partitionBy("correlation_id").orderBy(
        *[F.asc_nulls_last(c) for c in ("at", "source", "record_id", "detail")])
    return found.select("correlation_id", F.row_number().over(order).alias("seq"), "at", "source", "record_id", "detail")


def quarantine_backlog(tagged: DataFrame, dataset: str) -> DataFrame:
    """Records of a feed whose newest rows were rejected, so that the validated table lacks them
    (MISSING) or shows an older state (OUTDATED). ``tagged`` has the feed's validated rows with reasons."""
    loads = (tagged.groupBy(F.col(catalog.FEED_COLUMNS[dataset][0]).alias("record_id"), "ingested_at", F.col(REASON).alias("reason"))
             .agg(F.count(F.lit(1)).alias("n")))
    valid = F.max(F.when(F.col("reason").isNull(), F.col("ingested_at"))).over(Window.partitionBy("record_id"))
    return (loads.withColumn("valid", valid)
            .filter(F.col("reason").isNotNull() & (F.col("valid").isNull() | (F.col("ingested_at") > F.col("valid"))))
            .groupBy("record_id").agg(
                F.when(F.max("valid").isNull(), "MISSING").otherwise("OUTDATED").alias("problem"), F.sum("n").alias("open_rows"),
                F.array_sort(F.collect_set("reason")).alias("reasons"), F.min("ingested_at").alias("first_open_at"),
                F.max("ingested_at").alias("last_open_at"))
            .select(F.lit(dataset).alias("dataset"), "*"))

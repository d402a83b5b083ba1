"""Back-office money movement: pricing, clearing records, journals, netting and
settlement checks.

Legs are produced with ``inline(array(struct ...))`` in one projection, and every
total is a partial-then-final hash aggregation. The network participant receives a
leg from every clearing record, which makes it the hottest key by construction;
map-side combining keeps that cheap, so nothing here windows by participant.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import catalog
from ledgerloom.functions.calendar import business_date
from ledgerloom.functions.money import fee_split_columns
from ledgerloom.functions.text import MONEY_TYPE, SUM_TYPE
from ledgerloom.operators.marts import POSITION_KEYS, null_safe_join

CLEARED_STATUSES = ("CLEARED", "SETTLED", "REFUNDED")


def fee_split(silver_payments: DataFrame) -> DataFrame:
    """Price every captured payment: discount, interchange, scheme, margin and net."""
    gross = F.col("captured_amount")
    fees = fee_split_columns(gross, "currency")
    return (silver_payments.filter(gross.isNotNull())
            .select("payment_id", "currency", gross.alias("gross_amount"),
                    *[c.alias(n) for n, c in fees.items()]))


def _unique_lookup(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """``key -> value`` where the key occurs once; null for a repeated key."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("_n"), F.first(value).alias("_v"))
            .select(F.col(key).alias(f"_{alias}_key"),
                    F.when(F.col("_n") == 1, F.col("_v")).alias(alias)))


CLEARING_RECORD_COLUMNS = ["payment_id", "transaction_type", "merchant_id", "issuer_id",
                           "acquirer_id", "currency", "gross_amount", "interchange_fee",
                           "scheme_fee", "acquirer_margin", "net_to_merchant", "business_date"]


def clearing_records(silver_payments: DataFrame, cards: DataFrame,
                     merchants: DataFrame) -> DataFrame:
    """A PURCHASE record per cleared payment and a negated REFUND record when part of
    it was refunded, priced by the fee schedule, with issuer and acquirer."""
    base = silver_payments.filter(F.col("status").isin(*CLEARED_STATUSES)
                                  & F.col("captured_amount").isNotNull())
    issuers = _unique_lookup(cards, "card_token", "issuer_id", "issuer_id")
    acquirers = _unique_lookup(merchants, "merchant_id", "acquirer_id", "acquirer_id")
    base = (base.join(issuers, base["card_token"] == issuers["_issuer_id_key"], "left")
            .join(acquirers, base["merchant_id"] == acquirers["_acquirer_id_key"], "left"))
    purchase = fee_split_columns(F.col("captured_amount"), "currency")
    refund = fee_split_columns(F.col("refunded_amount"), "currency")

    def leg(kind: str, gross: Column, fees: dict[str, Column], sign: int) -> Column:
        def s(c: Column) -> Column:
            return (c * F.lit(sign)).cast(MONEY_TYPE)
        return F.struct(
            F.lit(kind).alias("transaction_type"), s(gross).alias("gross_amount"),
            s(fees["interchange_fee"]).alias("interchange_fee"),
            s(fees["scheme_fee"]).alias("scheme_fee"),
            s(fees["acquirer_margin"]).alias("acquirer_margin"),
            s(fees["net_to_merchant"]).alias("net_to_merchant"))

    legs = F.array(
        leg("PURCHASE", F.col("captured_amount"), purchase, 1),
        F.when(F.col("refunded_amount") > 0,
               leg("REFUND", F.col("refunded_amount"), refund, -1)))
    return (base.select("payment_id", "merchant_id", "issuer_id", "acquirer_id", "currency",
                        "business_date", F.explode(F.filter(legs, lambda x: x.isNotNull()))
                        .alias("r"))
            .select("payment_id", "r.transaction_type", "merchant_id", "issuer_id",
                    "acquirer_id", "currency", "r.gross_amount", "r.interchange_fee",
                    "r.scheme_fee", "r.acquirer_margin", "r.net_to_merchant", "business_date"))


def _leg(account: str, direction: Column | str, amount: Column) -> Column:
    d = F.lit(direction) if isinstance(direction, str) else direction
    return F.struct(F.lit(account).alias("account_code"), d.alias("direction"),
                    amount.cast(MONEY_TYPE).alias("amount"))


def clearing_journals(silver_clearing: DataFrame) -> DataFrame:
    """Legs that take each record's gross positions down to net and book the scheme
    fee. A refund posts the same legs with absolute amounts and sides swapped; legs
    of zero are not posted, and neither is anything for a record of no known type."""
    i, s = F.col("interchange_fee"), F.col("scheme_fee")
    refund = F.col("transaction_type") == "REFUND"
    dr = F.when(refund, "CREDIT").otherwise("DEBIT")
    cr = F.when(refund, "DEBIT").otherwise("CREDIT")

    def amt(c: Column) -> Column:
        return F.when(refund, F.abs(c)).otherwise(c)

    legs = F.array(_leg("DUE_TO_ACQUIRER", dr, amt(i + s)),
                   _leg("DUE_FROM_ISSUER", cr, amt(i)),
                   _leg("SCHEME_FEE_REVENUE", cr, amt(s)))
    return (silver_clearing.filter(F.col("transaction_type").isin("PURCHASE", "REFUND") & i.isNotNull() & s.isNotNull())
            .select("clearing_record_id", "currency", "business_date",
                    F.explode(legs).alias("l"))
            .filter(F.col("l.amount") != 0)
            .select("clearing_record_id", "l.account_code", "l.direction", "l.amount",
                    "currency", F.lit("CLEARING").alias("journal_type"), "business_date"))


def payment_journals(verdicts: DataFrame) -> DataFrame:
    """Two balanced legs per accepted capture, refund, and reversal of a capture.

    ``verdicts`` are lifecycle verdict rows; each carries its payment's currency and
    the time of the AUTHORIZE that created it, whose business date the legs take."""
    acc = verdicts.filter(F.col("verdict") == "ACCEPTED")
    cmd = F.col("command")
    posting = (acc.filter((cmd == "CAPTURE") | (cmd == "REFUND")
                          | ((cmd == "REVERSE") & F.col("had_capture")))
               .withColumn("journal_type", F.when(cmd == "REVERSE", "REVERSAL").otherwise(cmd)))
    amount = F.col("amount_applied")
    capture = cmd == "CAPTURE"
    legs = F.array(
        _leg("DUE_FROM_ISSUER", F.when(capture, "DEBIT").otherwise("CREDIT"), amount),
        _leg("DUE_TO_ACQUIRER", F.when(capture, "CREDIT").otherwise("DEBIT"), amount))
    # Legs post in the payment's currency (a capture of the full amount names none).
    return (posting.select("command_id", "payment_id", "journal_type",
                           F.coalesce("payment_currency", "currency").alias("currency"),
                           business_date("auth_ts").alias("business_date"),
                           F.explode(legs).alias("l"))
            .select("command_id", "payment_id", "journal_type", "l.account_code",
                    "l.direction", "l.amount", "currency", "business_date"))


def settlement_legs(silver_clearing: DataFrame,
                    network_id: str = catalog.NETWORK_PARTICIPANT_ID) -> DataFrame:
    """Three signed legs per priced clearing record, whatever its type; positive means the
    participant pays."""
    g, i, s = F.col("gross_amount"), F.col("interchange_fee"), F.col("scheme_fee")

    def leg(pid: Column, ptype: str, amount: Column) -> Column:
        return F.struct(pid.alias("participant_id"), F.lit(ptype).alias("participant_type"),
                        amount.cast(MONEY_TYPE).alias("leg"))

    legs = F.array(leg(F.col("issuer_id"), "ISSUER", g - i),
                   leg(F.col("acquirer_id"), "ACQUIRER", -(g - i - s)),
                   leg(F.lit(network_id), "NETWORK", -s))
    return (silver_clearing.filter(i.isNotNull() & s.isNotNull())
            .select("business_date", "currency", "batch_id", F.explode(legs).alias("l"))
            .select("l.participant_id", "l.participant_type", "business_date", "currency",
                    "batch_id", "l.leg"))


def net_settlement(silver_clearing: DataFrame,
                   network_id: str = catalog.NETWORK_PARTICIPANT_ID) -> DataFrame:
    """Each participant's gross debits, gross credits and net per date, currency and
    batch. Net amounts sum to zero in every (date, currency, batch)."""
    leg = F.col("leg")
    out = settlement_legs(silver_clearing, network_id).groupBy(*POSITION_KEYS).agg(
        F.coalesce(F.sum(F.when(leg >= 0, leg)), F.lit(0)).cast(SUM_TYPE).alias("gross_debits"),
        F.coalesce(F.sum(F.when(leg < 0, -leg)), F.lit(0)).cast(SUM_TYPE).alias("gross_credits"),
        F.count(F.lit(1)).alias("transaction_count"))
    return out.select(*POSITION_KEYS, "gross_debits", "gross_credits",
                      (F.col("gross_debits") - F.col("gross_credits")).cast(SUM_TYPE)
                      .alias("net_amount"), "transaction_count")


def settlement_exceptions(computed: DataFrame, reported: DataFrame,
                          clean_reported_lines: DataFrame) -> DataFrame:
    """Differences between computed net positions and reported settlement lines.

    ``clean_reported_lines`` are the landed lines that passed validation, before
    deduplication; a key carrying more than one distinct settlement id there is a
    duplicate line."""
    c = computed.select(*POSITION_KEYS,
                        F.col("gross_debits").alias("c_debits"),
                        F.col("gross_credits").alias("c_credits"),
                        F.col("net_amount").alias("computed_net"),
                        F.col("transaction_count").alias("c_count"),
                        F.lit(True).alias("_c"))
    r = reported.select(*POSITION_KEYS,
                        F.col("gross_debits").cast(SUM_TYPE).alias("r_debits"),
                        F.col("gross_credits").cast(SUM_TYPE).alias("r_credits"),
                        F.col("net_amount").cast(SUM_TYPE).alias("reported_net"),
                        F.col("transaction_count").cast("bigint").alias("r_count"),
                        F.col("status").alias("r_status"),
                        F.lit(True).alias("_r"))
    dup = (clean_reported_lines.groupBy(*POSITION_KEYS)
           .agg(F.countDistinct("settlement_id").alias("_ids"))
           .filter(F.col("_ids") > 1).select(*POSITION_KEYS, F.lit(True).alias("_dup")))
    both = null_safe_join(c, r, POSITION_KEYS, "full")
    both = null_safe_join(both, dup, POSITION_KEYS, "left")
    has_c = F.coalesce(F.col("_c"), F.lit(False))
    has_r = F.coalesce(F.col("_r"), F.lit(False))
    differs = (~F.col("c_debits").eqNullSafe(F.col("r_debits"))
               | ~F.col("c_credits").eqNullSafe(F.col("r_credits"))
               | ~F.col("computed_net").eqNullSafe(F.col("reported_net")))
    checks = F.array(
        F.when(has_c & ~has_r, F.lit("MISSING_LINE")),
        F.when(has_r & ~has_c, F.lit("UNEXPECTED_LINE")),
        F.when(F.coalesce(F.col("_dup"), F.lit(False)), F.lit("DUPLICATE_LINE")),
        F.when(has_c & has_r & differs, F.lit("AMOUNT_MISMATCH")),
        F.when(has_c & has_r & ~F.col("c_count").eqNullSafe(F.col("r_count")),
               F.lit("COUNT_MISMATCH")),
        F.when(has_r & (F.col("r_status") == "FAILED"), F.lit("STATUS_FAILED")))
    return (both.select(*POSITION_KEYS, F.explode(F.filter(checks, lambda x: x.isNotNull()))
                        .alias("exception"), "computed_net", "reported_net"))


def clearing_coverage(silver_payments: DataFrame, silver_clearing: DataFrame) -> DataFrame:
    """Clearing records with no cleared payment, and cleared payments with no
    purchase record. Matching is exact text."""
    cleared = (silver_payments.filter(F.col("status").isin(*CLEARED_STATUSES))
               .select("payment_id"))
    cleared_ids = cleared.select(F.col("payment_id").alias("_pid")).distinct()
    orphan_records = (silver_clearing
                      .join(cleared_ids, silver_clearing["payment_id"] == cleared_ids["_pid"],
                            "left_anti")
                      .select(F.lit("CLEARING_WITHOUT_PAYMENT").alias("problem"), "payment_id",
                              "clearing_record_id"))
    purchased = (silver_clearing.filter(F.col("transaction_type") == "PURCHASE")
                 .select(F.col("payment_id").alias("_pid")).distinct())
    unclear = (cleared.join(purchased, cleared["payment_id"] == purchased["_pid"], "left_anti")
               .select(F.lit("PAYMENT_NOT_CLEARED").alias("problem"), "payment_id",
                       F.lit(None).cast("string").alias("clearing_record_id")))
    return orphan_records.unionByName(unclear)


DEFAULT_HOLIDAYS = ("2026-09-21", "2026-09-22", "2026-09-23", "2026-10-12", "2026-11-03",
                    "2026-11-23")


def settlement_value_date(positions: DataFrame,
                          holidays: Iterable[str | date] = DEFAULT_HOLIDAYS) -> DataFrame:
    """The first Monday-to-Friday, non-holiday date strictly after the business date.

    The holiday calendar is a short literal list. The search horizon is long enough
    for any run of weekends and holidays that list can form, so the answer is exact."""
    hol = [str(h) for h in holidays]
    horizon = 9 + math.ceil(7 * (len(hol) + 1) / 5)
    hol_arr = F.array(*[F.lit(h).cast("date") for h in hol]) if hol else \
        F.array().cast("array<date>")
    bd = F.col("business_date")
    candidates = F.sequence(F.date_add(bd, 1), F.date_add(bd, horizon))
    ok = F.filter(candidates, lambda d: (F.dayofweek(d).between(2, 6))
                  & ~F.array_contains(hol_arr, d))
    return (positions.filter(bd.isNotNull())
            .select(*POSITION_KEYS, F.element_at(ok, 1).alias("value_date")))


def post_journals(silver_ledger: DataFrame) -> DataFrame:
    """Verdict per journal: TOO_FEW_LEGS, NON_POSITIVE_AMOUNT, UNKNOWN_ACCOUNT,
    UNBALANCED or ACCEPTED, first that applies.

    Validated legs carry a known currency or none, so balance per currency is one
    signed sum per currency in a single aggregation."""
    amt = F.col("amount")
    signed = F.when(F.col("direction") == "DEBIT", amt).when(F.col("direction") == "CREDIT", -amt)
    cur = F.col("currency")
    per_currency = [F.coalesce(F.sum(F.when(cur == code, signed)), F.lit(0)) != 0
                    for code in catalog.CURRENCIES]
    per_currency.append(F.coalesce(F.sum(F.when(cur.isNull(), signed)), F.lit(0)) != 0)
    unbalanced = per_currency[0]
    for p in per_currency[1:]:
        unbalanced = unbalanced | p
    known = F.coalesce(F.col("account_code").isin(*catalog.LEDGER_ACCOUNTS), F.lit(False))
    out = silver_ledger.groupBy("journal_id").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if(amt <= 0).alias("_nonpos"),
        F.count_if(~known).alias("_unknown"),
        unbalanced.alias("_unbalanced"))
    verdict = (F.when(F.col("legs") < 2, "TOO_FEW_LEGS")
               .when(F.col("_nonpos") > 0, "NON_POSITIVE_AMOUNT")
               .when(F.col("_unknown") > 0, "UNKNOWN_ACCOUNT")
               .when(F.col("_unbalanced"), "UNBALANCED")
               .otherwise("ACCEPTED"))
    return out.select("journal_id", "legs", verdict.alias("verdict"))


SHARES = ("interchange_fee", "scheme_fee", "acquirer_margin", "net_to_merchant")


def fee_audit(silver_clearing: DataFrame, **rates: str) -> DataFrame:
    """Every share of a clearing record that differs from the fee schedule, or is missing. ``rates``
    replace those of the schedule (see ``fee_split_columns``)."""
    gross = F.col("gross_amount")
    expected = fee_split_columns(F.abs(gross), "currency", **rates)
    shares = F.array(*(F.struct(F.lit(name).alias("share"), F.col(name).alias("charged"),
                                F.when(gross < 0, -expected[name]).otherwise(expected[name]).cast(MONEY_TYPE).alias("expected"))
                       for name in SHARES))
    zero = F.lit(0).cast(MONEY_TYPE)
    return (silver_clearing.filter(gross.isNotNull() & F.col("currency").isNotNull())
            .select("clearing_record_id", "currency", F.inline(shares))
            .filter(~F.col("charged").eqNullSafe(F.col("expected")))
            .select("clearing_record_id", "share", "currency", "charged", "expected",
                    (F.coalesce("charged", zero) - F.col("expected")).cast(MONEY_TYPE).alias("difference")))


def settlement_journals(silver_settlement: DataFrame) -> DataFrame:
    """Two balanced legs for each executed line of an issuer or acquirer: what it paid or was paid
    discharges its account. The network's fee stays in the clearing account."""
    net = F.col("net_amount")
    own = F.when(F.col("participant_type") == "ISSUER", "DUE_FROM_ISSUER").otherwise("DUE_TO_ACQUIRER")
    legs = F.array(*(F.struct(account.alias("account_code"), F.when(net > 0, paid).otherwise(received).alias("direction"))
                     for account, paid, received in ((F.lit("SETTLEMENT_CLEARING"), "DEBIT", "CREDIT"), (own, "CREDIT", "DEBIT"))))
    return (silver_settlement.filter((F.col("status") == "EXECUTED") & F.col("participant_type").isin("ISSUER", "ACQUIRER") & (net != 0))
            .select("settlement_id", "participant_id", "business_date", "currency", "batch_id", F.inline(legs),
                    F.abs(net).cast(MONEY_TYPE).alias("amount")))

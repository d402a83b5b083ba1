"""Customers, accounts, cards, merchants and terminals: bulk onboarding, card
tokenization and state, and per-party views.

"First accepted request wins" rules are computed as a partial aggregation of the
earliest request per key joined back to the requests, not as a window: a key that
many requests share is combined map-side instead of being sorted in one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.frames import one_per_key
from ledgerloom.operators.marts import null_safe_join
from ledgerloom import catalog
from ledgerloom.functions.cards import PAN_PATTERN, card_token, last_valid_day, mask_pan

DEFAULT_TOKEN_SECRET = "synthetic-token-secret-01"
DEFAULT_ON_DATE = date(2026, 10, 1)


def _blank(c: Column) -> Column:
    return c.isNull() | c.rlike(r"^\s*\z")


def first_per_key(df: DataFrame, keys: list[str], order: list[str], eligible: Column,
                  flag: str = "_first") -> DataFrame:
    """Add ``flag``: true on the earliest eligible row of each key by ``order``.

    ``order`` must identify a row uniquely within a key."""
    rank = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)])
    firsts = (df.filter(eligible).groupBy(*keys).agg(F.min(rank).alias("_best"))
              .select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_best"))
    cond = None
    for k in keys:
        t = df[k] == firsts[f"_k_{k}"]
        cond = t if cond is None else cond & t
    joined = df.join(firsts, cond, "left")
    is_first = eligible & F.coalesce(rank == F.col("_best"), F.lit(False))
    return joined.select(*df.columns, is_first.alias(flag))


def onboard_cardholders(cardholders: DataFrame) -> DataFrame:
    """INVALID without email or name; DUPLICATE_EMAIL when an earlier accepted
    sign-up has the same lower-cased email (spaces kept); else ACCEPTED."""
    email = F.lower(F.col("email"))
    invalid = _blank(F.col("email")) | _blank(F.col("full_name"))
    df = cardholders.select("customer_id", "created_at", email.alias("email_normalized"),
                            invalid.alias("_invalid"))
    df = first_per_key(df, ["email_normalized"], ["created_at", "customer_id"],
                       ~F.col("_invalid"))
    verdict = (F.when(F.col("_invalid"), "INVALID")
               .when(~F.col("_first"), "DUPLICATE_EMAIL").otherwise("ACCEPTED"))
    return df.select("customer_id", "email_normalized", verdict.alias("verdict"),
                     F.when(verdict == "ACCEPTED", F.lit("ACTIVE")).alias("status_after"))


def onboard_accounts(accounts: DataFrame, cardholders: DataFrame) -> DataFrame:
    known = cardholders.select(F.col("customer_id").alias("_cid")).distinct()
    df = accounts.join(known, accounts["customer_id"] == known["_cid"], "left")
    verdict = (F.when(F.col("_cid").isNull(), "UNKNOWN_CUSTOMER")
               .when(F.col("balance") < 0, "NEGATIVE_BALANCE").otherwise("ACCEPTED"))
    return df.select("account_id", verdict.alias("verdict"),
                     F.when(verdict == "ACCEPTED", F.lit("ACTIVE")).alias("status_after"))


def onboard_terminals(terminals: DataFrame, merchants: DataFrame) -> DataFrame:
    known = merchants.select(F.col("merchant_id").alias("_mid")).distinct()
    df = terminals.join(known, terminals["merchant_id"] == known["_mid"], "left") \
        .withColumn("_known", F.col("_mid").isNotNull()).drop("_mid")
    df = first_per_key(df, ["merchant_id", "terminal_ref"], ["created_at", "terminal_id"],
                       F.col("_known"))
    verdict = (F.when(~F.col("_known"), "UNKNOWN_MERCHANT")
               .when(~F.col("_first"), "DUPLICATE_REF").otherwise("ACCEPTED"))
    return df.select("terminal_id", verdict.alias("verdict"),
                     F.when(verdict == "ACCEPTED", F.lit("ACTIVE")).alias("status_after"))


def onboard_merchants(merchants: DataFrame) -> DataFrame:
    country = F.upper(F.col("country"))
    verdict = (F.when(~F.coalesce(F.col("mcc").rlike(r"^[0-9]{4}\z"), F.lit(False)), "INVALID_MCC")
               .when(~F.coalesce(country.rlike(r"^[A-Z]{2}\z"), F.lit(False)), "INVALID_COUNTRY")
               .when(~F.coalesce(F.col("settlement_currency").isin(*catalog.CURRENCIES),
                                 F.lit(False)), "UNKNOWN_CURRENCY")
               .otherwise("ACCEPTED"))
    return merchants.select("merchant_id", country.alias("country_normalized"),
                            verdict.alias("verdict"))


def tokenize_cards(card_requests: DataFrame, cards: DataFrame,
                   secret: str = DEFAULT_TOKEN_SECRET) -> DataFrame:
    """Token and mask per ISSUE request; the card number never leaves this job.

    ALREADY_REGISTERED when the token is on file or an earlier accepted request in
    (ts, request_id) order produced it."""
    valid = F.coalesce(F.col("pan").rlike(PAN_PATTERN), F.lit(False))
    issues = card_requests.filter(F.col("command") == "ISSUE").select(
        "request_id", "ts", valid.alias("_valid"),
        F.when(valid, card_token("pan", secret)).alias("card_token"),
        F.when(valid, mask_pan("pan")).alias("pan_masked"))
    on_file = cards.select(F.col("card_token").alias("_tok")).distinct()
    issues = issues.join(on_file, issues["card_token"] == on_file["_tok"], "left") \
        .withColumn("_on_file", F.col("_tok").isNotNull()).drop("_tok")
    issues = first_per_key(issues, ["card_token"], ["ts", "request_id"],
                           F.col("_valid") & ~F.col("_on_file"))
    verdict = (F.when(~F.col("_valid"), "INVALID_PAN")
               .when(~F.col("_first"), "ALREADY_REGISTERED").otherwise("ACCEPTED"))
    return issues.select("request_id", "card_token", "pan_masked", verdict.alias("verdict"))


def card_usability(cards: DataFrame, on_date: date = DEFAULT_ON_DATE) -> DataFrame:
    day = last_valid_day("expiry_month", "expiry_year")
    active = F.col("status") == "ACTIVE"
    in_date = F.coalesce(F.lit(on_date) <= day, F.lit(False))
    usable = active & in_date
    reason = F.when(usable, None).when(~active, "NOT_ACTIVE").otherwise("EXPIRED")
    return cards.select("card_id", day.alias("last_valid_day"), usable.alias("usable"),
                        reason.alias("reason"))


CARD_VIEW = "struct<card_id:string,account_id:string,pan_masked:string,card_scheme:string,status:string>"


def party_portfolio(cardholders: DataFrame, accounts: DataFrame, cards: DataFrame) -> DataFrame:
    """Each customer with sorted account ids and card summaries (never the token)."""
    acct = accounts.select("account_id", "customer_id")
    acct_lists = acct.groupBy(F.col("customer_id").alias("_c1")).agg(
        F.sort_array(F.collect_list("account_id")).alias("accounts"))
    owned = cards.join(acct.select(F.col("account_id").alias("_a"), F.col("customer_id").alias("_c2")),
                       cards["account_id"] == F.col("_a"))
    card_lists = owned.groupBy("_c2").agg(F.array_sort(F.collect_list(F.struct(
        "card_id", "account_id", "pan_masked", "card_scheme", "status"))).alias("cards"))
    out = (cardholders.select("customer_id")
           .join(acct_lists, F.col("customer_id") == F.col("_c1"), "left")
           .join(card_lists, F.col("customer_id") == F.col("_c2"), "left"))
    accounts_col = F.coalesce("accounts", F.array().cast("array<string>"))
    cards_col = F.coalesce("cards", F.array().cast(f"array<{CARD_VIEW}>"))
    return out.select("customer_id", F.size(accounts_col).cast("bigint").alias("account_count"),
                      F.size(cards_col).cast("bigint").alias("card_count"),
                      accounts_col.alias("accounts"), cards_col.alias("cards"))


def merchant_terminals(merchants: DataFrame, terminals: DataFrame) -> DataFrame:
    per = terminals.groupBy(F.col("merchant_id").alias("_m")).agg(
        F.sort_array(F.collect_list("terminal_id")).alias("terminals"),
        F.count_if(F.col("status") == "ACTIVE").alias("active_terminals"))
    out = merchants.select("merchant_id").join(per, F.col("merchant_id") == F.col("_m"), "left")
    t = F.coalesce("terminals", F.array().cast("array<string>"))
    return out.select("merchant_id", F.size(t).cast("bigint").alias("terminal_count"),
                      F.coalesce("active_terminals", F.lit(0)).cast("bigint").alias("active_terminals"),
                      t.alias("terminals"))


_CARD_MOVES = {
    "BLOCK": (("ACTIVE",), "BLOCKED"),
    "UNBLOCK": (("BLOCKED",), "ACTIVE"),
    "CANCEL": (("ACTIVE", "BLOCKED", "EXPIRED"), "CANCELLED"),
}

_DAY_MICROS = 86_400_000_000


def card_lifecycle(cards: DataFrame, card_requests: DataFrame) -> DataFrame:
    """Replay BLOCK, UNBLOCK and CANCEL per card in (ts, request_id) order; illegal
    moves and unknown cards are REFUSED and change nothing; CANCELLED is final.

    Two facts about the requests before one give the card's status: whether any was a
    CANCEL, and which of BLOCK and UNBLOCK came last. Both are running maxima, taken
    within each day of a card and carried over from its earlier days, so a busy card is
    spread over its days."""
    command = F.col("command")
    facts = {"_cancelled": command == "CANCEL",
             "_last": F.when(command != "CANCEL", F.struct("ts", "request_id", "command"))}
    reqs = (card_requests.filter(command.isin(*_CARD_MOVES)).select("request_id", "card_id", "command", "ts")
            .withColumn("_day", F.floor(F.unix_micros("ts") / F.lit(_DAY_MICROS))))
    before = Window.partitionBy("card_id", "_day").orderBy("ts", "request_id").rowsBetween(Window.unboundedPreceding, -1)
    days_before = Window.partitionBy("card_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = reqs.groupBy("card_id", "_day").agg(*[F.max(c).alias(n) for n, c in facts.items()])
    carried = days.select("card_id", "_day", *[F.max(n).over(days_before).alias(f"_earlier{n}") for n in facts])
    rows = null_safe_join(reqs.select("*", *[F.max(c).over(before).alias(n) for n, c in facts.items()]),
                          carried, ["card_id", "_day"])
    start = one_per_key(cards.select(F.col("card_id").alias("_cid"), F.col("status").alias("_start")), ["_cid"])
    cancelled = F.coalesce("_cancelled", F.lit(False)) | F.coalesce("_earlier_cancelled", F.lit(False))
    last = F.coalesce("_last.command", "_earlier_last.command")
    status = (F.when(cancelled & F.col("_start").isin(*_CARD_MOVES["CANCEL"][0]), "CANCELLED")
              .when(F.col("_start").isin("ACTIVE", "BLOCKED") & (last == "BLOCK"), "BLOCKED")
              .when(F.col("_start").isin("ACTIVE", "BLOCKED") & (last == "UNBLOCK"), "ACTIVE")
              .otherwise(F.col("_start")))
    rows = rows.join(start, F.col("card_id") == F.col("_cid"), "left").withColumn("status_before", status)
    target = F.coalesce(*[F.when((command == name) & F.col("status_before").isin(*sources), to)
                          for name, (sources, to) in _CARD_MOVES.items()])
    return rows.select("request_id", "card_id", "command", "status_before",
                       F.coalesce(target, "status_before").alias("status_after"),
                       F.when(target.isNotNull(), "ACCEPTED").otherwise("REFUSED").alias("verdict"))

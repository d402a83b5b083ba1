"""The payment state machine, replayed in bulk.

Commands are shuffled by payment id; each payment's commands are sorted (ts, then
command id) and folded with Spark's ``aggregate`` higher-order function, which
runs in the JVM. The fold carries the payment's state and appends one verdict per
command, so a refused command changes nothing and a refund is accepted only while
the accepted total stays within the captured amount (a running sum over all
requests would be wrong).

Per-command facts that do not depend on the payment's state (is the card known
and usable, is the merchant active, did the issuer approve) are joined in before
the fold, so the fold itself only reads its own row.

Payments with more than ``FOLDED`` commands are replayed in phases instead, which
spread one payment's history over many tasks (see ``busy_payments``).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import catalog
from ledgerloom.functions.calendar import business_date, local_date
from ledgerloom.functions.cards import last_valid_day
from ledgerloom.functions.text import MONEY_TYPE, SUM_TYPE
from ledgerloom.operators.busy_payments import replay_busy_payments
from ledgerloom.operators.frames import one_per_key

PRE_SETTLEMENT = ("RECEIVED", "VALIDATED", "RISK_CHECK", "AUTHORIZED", "CAPTURED", "CLEARED")

VERDICT_COLUMNS = ["command_id", "payment_id", "command", "ts", "status_before",
                   "status_after", "verdict", "reason"]

DEFAULT_AS_OF = datetime(2026, 11, 1, tzinfo=timezone.utc)


def distinct_commands(commands: DataFrame) -> DataFrame:
    """One row per command id (repeated ids are copies of one command)."""
    return one_per_key(commands, ["command_id"])


def with_party(commands: DataFrame, parties: DataFrame, column: str) -> DataFrame:
    """Commands with the columns of the party that ``column`` names, whose key in ``parties`` is ``_{column}``.

    Spark sends small party tables to every task and deals both sides out by key otherwise. Only
    AUTHORIZE commands name parties. The many others match nothing, so their own ids spread them
    over the tasks; by their empty party id, one task would get them all."""
    key = F.coalesce(column, "command_id")
    return commands.join(parties, F.col(column).isNotNull() & (key == F.col(f"_{column}")), "left")


def authorization_facts(commands: DataFrame, cards: DataFrame, merchants: DataFrame,
                        terminals: DataFrame) -> DataFrame:
    """Commands with the party checks an AUTHORIZE needs: a rejection reason for an
    unknown card, merchant or given terminal, else the first decline cause."""
    is_auth = F.col("command") == "AUTHORIZE"
    card = cards.select(F.col("card_id").alias("_card_id"), F.col("status").alias("_card_status"),
                        last_valid_day("expiry_month", "expiry_year").alias("_card_last_day"))
    merch = merchants.select(F.col("merchant_id").alias("_merchant_id"),
                             F.col("status").alias("_merchant_status"))
    term = terminals.select(F.col("terminal_id").alias("_terminal_id")).distinct()
    joined = commands
    for parties, column in ((one_per_key(card, ["_card_id"]), "card_id"),
                            (one_per_key(merch, ["_merchant_id"]), "merchant_id"), (term, "terminal_id")):
        joined = with_party(joined, parties, column)
    bd = business_date("ts")
    usable = ((F.col("_card_status") == "ACTIVE")
              & F.coalesce(bd <= F.col("_card_last_day"), F.lit(False)))
    reject = (F.when(F.col("_card_id").isNull(), "UNKNOWN_CARD")
              .when(F.col("_merchant_id").isNull(), "UNKNOWN_MERCHANT")
              .when(F.col("terminal_id").isNotNull() & F.col("_terminal_id").isNull(),
                    "UNKNOWN_TERMINAL"))
    decline = (F.when(~F.coalesce(usable, F.lit(False)), "CARD_NOT_USABLE")
               .when(F.coalesce(F.col("_merchant_status") != "ACTIVE", F.lit(True)),
                     "MERCHANT_INACTIVE")
               .when(F.col("issuer_approved") == F.lit(False), "ISSUER_DECLINED"))
    return joined.select(*commands.columns, F.when(is_auth, reject).alias("reject_reason"),
                         F.when(is_auth & reject.isNull(), decline).alias("decline_cause"))


_STATE_TYPE = (
    "struct<status:string,currency:string,authorized:decimal(18,4),"
    "captured:decimal(18,4),refunded:decimal(18,4),hold_end:timestamp,auth_ts:timestamp,"
    "card_id:string,"
    "out:array<struct<command_id:string,command:string,ts:timestamp,amount:decimal(18,4),"
    "currency:string,status_before:string,status_after:string,verdict:string,reason:string,"
    "amount_applied:decimal(18,4),had_capture:boolean,refunded_before:decimal(18,4),"
    "refunded_after:decimal(18,4),decline_cause:string,expires_at:timestamp>>>"
)
_OUT_TYPE = _STATE_TYPE.split(",out:")[1][:-1]


def _step(hold_days: int):
    def step(acc: Column, x: Column) -> Column:
        st = acc["status"]
        cmd = x["command"]
        exists = st.isNotNull()
        amt_in = x["amount"]
        cur_ok = x["currency"].isNull() | x["currency"].eqNullSafe(acc["currency"])

        # Capture: amount defaults to the authorized amount.
        cap_amt = F.coalesce(amt_in, acc["authorized"])
        cap_reason = (F.when(st != "AUTHORIZED", "ILLEGAL_TRANSITION")
                      .when(x["ts"] > acc["hold_end"], "HOLD_EXPIRED")
                      .when(~cur_ok, "CURRENCY_MISMATCH")
                      .when(F.coalesce(cap_amt <= 0, F.lit(True)), "NON_POSITIVE_AMOUNT")
                      .when(cap_amt > acc["authorized"], "EXCEEDS_AUTHORIZED"))
        # Refund: a stated amount in the payment's currency, within what is left of the captured amount.
        ref_amt = amt_in
        ref_total = (acc["refunded"] + ref_amt).cast(MONEY_TYPE)
        ref_reason = (F.when(st != "SETTLED", "ILLEGAL_TRANSITION")
                      .when(~x["currency"].eqNullSafe(acc["currency"]), "CURRENCY_MISMATCH")
                      .when(F.coalesce(ref_amt <= 0, F.lit(True)), "NON_POSITIVE_AMOUNT")
                      .when(F.coalesce(ref_total > acc["captured"], F.lit(True)),
                            "EXCEEDS_CAPTURED"))

        def simple(allowed: tuple[str, ...]) -> Column:
            return F.when(~st.isin(*allowed), "ILLEGAL_TRANSITION")

        # Refusal reason for a command on an existing payment (null = accepted).
        refusal = (F.when(cmd == "AUTHORIZE", "PAYMENT_EXISTS")
                   .when(cmd == "CAPTURE", cap_reason)
                   .when(cmd == "REVERSE", simple(("AUTHORIZED", "CAPTURED")))
                   .when(cmd == "EXPIRE", simple(("AUTHORIZED",)))
                   .when(cmd == "CLEAR", simple(("CAPTURED",)))
                   .when(cmd == "SETTLE", simple(("CLEARED",)))
                   .when(cmd == "FAIL", simple(PRE_SETTLEMENT))
                   .when(cmd == "REFUND", ref_reason)
                   .otherwise("UNKNOWN_COMMAND"))
        is_new_auth = ~exists & (cmd == "AUTHORIZE")
        rejected = is_new_auth & x["reject_reason"].isNotNull()
        declined = is_new_auth & x["reject_reason"].isNull() & x["decline_cause"].isNotNull()
        authorized = is_new_auth & x["reject_reason"].isNull() & x["decline_cause"].isNull()
        accepted_existing = exists & refusal.isNull()

        verdict = (F.when(rejected, "REJECTED")
                   .when(declined | authorized | accepted_existing, "ACCEPTED")
                   .otherwise("REFUSED"))
        reason = (F.when(rejected, x["reject_reason"])
                  .when(declined, x["decline_cause"])
                  .when(~exists, F.when(cmd != "AUTHORIZE", F.lit("UNKNOWN_PAYMENT")))
                  .otherwise(refusal))
        new_status_existing = (F.when(cmd == "CAPTURE", "CAPTURED")
                               .when(cmd == "REVERSE", "REVERSED")
                               .when(cmd == "EXPIRE", "EXPIRED")
                               .when(cmd == "CLEAR", "CLEARED")
                               .when(cmd == "SETTLE", "SETTLED")
                               .when(cmd == "FAIL", "FAILED")
                               .when(cmd == "REFUND",
                                     F.when(ref_total == acc["captured"], "REFUNDED")
                                     .otherwise("SETTLED")))
        status_after = (F.when(declined, F.lit("DECLINED"))
                        .when(authorized, F.lit("AUTHORIZED"))
                        .when(accepted_existing, new_status_existing)
                        .otherwise(st))
        reversed_amount = F.when(st == "CAPTURED", acc["captured"]).otherwise(acc["authorized"])
        applied = (F.when(authorized, amt_in)
                   .when(accepted_existing & (cmd == "CAPTURE"), cap_amt)
                   .when(accepted_existing & (cmd == "REFUND"), ref_amt)
                   .when(accepted_existing & (cmd == "REVERSE"), reversed_amount)
                   ).cast(MONEY_TYPE)
        had_capture = accepted_existing & (cmd == "REVERSE") & (st == "CAPTURED")
        refunded_before = F.coalesce(acc["refunded"], F.lit(0).cast(MONEY_TYPE))
        refunded_after = F.when(accepted_existing & (cmd == "REFUND"), ref_total) \
            .otherwise(refunded_before)
        hold_end = x["ts"] + F.expr(f"INTERVAL {hold_days} DAYS")
        created = declined | authorized
        out_row = F.struct(
            x["command_id"].alias("command_id"), cmd.alias("command"), x["ts"].alias("ts"),
            amt_in.alias("amount"), x["currency"].alias("currency"),
            st.alias("status_before"), status_after.alias("status_after"),
            verdict.alias("verdict"), reason.alias("reason"),
            applied.alias("amount_applied"), F.coalesce(had_capture, F.lit(False)).alias("had_capture"),
            refunded_before.cast(MONEY_TYPE).alias("refunded_before"),
            refunded_after.cast(MONEY_TYPE).alias("refunded_after"),
            F.when(declined, x["decline_cause"]).alias("decline_cause"),
            F.when(authorized, hold_end).alias("expires_at"))
        return F.struct(
            status_after.alias("status"),
            F.when(created, x["currency"]).otherwise(acc["currency"]).alias("currency"),
            F.when(authorized, amt_in).otherwise(acc["authorized"]).cast(MONEY_TYPE)
            .alias("authorized"),
            F.when(accepted_existing & (cmd == "CAPTURE"), cap_amt).otherwise(acc["captured"])
            .cast(MONEY_TYPE).alias("captured"),
            F.when(created, F.lit(0).cast(MONEY_TYPE))
            .when(accepted_existing & (cmd == "REFUND"), ref_total)
            .otherwise(acc["refunded"]).cast(MONEY_TYPE).alias("refunded"),
            F.when(authorized, hold_end).otherwise(acc["hold_end"]).alias("hold_end"),
            F.when(created, x["ts"]).otherwise(acc["auth_ts"]).alias("auth_ts"),
            F.when(created, x["card_id"]).otherwise(acc["card_id"]).alias("card_id"),
            F.concat(acc["out"], F.array(out_row)).alias("out"))
    return step


STATE_FIELDS = ["status", "currency", "authorized", "captured", "refunded", "hold_end",
                "auth_ts", "card_id"]

#: Commands of one payment that are folded by one task.
FOLDED = 1000


@dataclass
class Replay:
    """What became of every command (``verdicts``) and of every payment that exists (``states``)."""

    verdicts: DataFrame
    states: DataFrame


def payment_lifecycle(commands: DataFrame, cards: DataFrame, merchants: DataFrame,
                      terminals: DataFrame, hold_days: int = catalog.AUTHORIZATION_HOLD_DAYS) -> Replay:
    """Replays raw command rows; copies of a command count once."""
    distinct = distinct_commands(commands)
    busy = (commands.groupBy("payment_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > FOLDED)
            .select("payment_id").checkpoint())
    start, step = F.from_json(F.lit("{}"), _STATE_TYPE).withField("out", F.array().cast(_OUT_TYPE)), _step(hold_days)
    if busy.isEmpty():
        return _folded(authorization_facts(distinct, cards, merchants, terminals), start, step)
    few = _folded(authorization_facts(distinct.join(busy, "payment_id", "left_anti"), cards, merchants, terminals), start, step)
    outcomes, final = replay_busy_payments(
        authorization_facts(distinct.join(busy, "payment_id", "left_semi"), cards, merchants, terminals), start, step)
    return Replay(few.verdicts.unionByName(_verdicts(outcomes)), few.states.unionByName(_states(final)))


def _folded(facts: DataFrame, start: Column, step) -> Replay:
    item = F.struct("ts", "command_id", "command", "amount", "currency", "card_id", "reject_reason", "decline_cause")
    folded = (facts.groupBy("payment_id").agg(F.array_sort(F.collect_list(item)).alias("cmds"))
              .select("payment_id", F.aggregate("cmds", start, step).alias("state")))
    return Replay(_verdicts(folded.withColumn("outcome", F.explode("state.out"))), _states(folded))


def _verdicts(outcomes: DataFrame) -> DataFrame:
    """One row per command with its verdict and the facts derived jobs need."""
    return outcomes.select(
        "outcome.command_id", "payment_id",
        *(f"outcome.{c}" for c in ("command", "ts", "status_before", "status_after", "verdict", "reason", "amount",
                                   "currency", "amount_applied", "had_capture", "refunded_before", "refunded_after",
                                   "decline_cause", "expires_at")),
        F.col("state.currency").alias("payment_currency"), "state.auth_ts")


def _states(replayed: DataFrame) -> DataFrame:
    """Final state per payment that exists (rejected-only payment ids are left out)."""
    names = {"authorized": "authorized_amount", "captured": "captured_amount", "refunded": "refunded_amount",
             "auth_ts": "authorized_ts"}
    return (replayed.filter(F.col("state.status").isNotNull())
            .select("payment_id", *(F.col(f"state.{f}").alias(names.get(f, f)) for f in STATE_FIELDS)))


def verdict_rows(replay: Replay) -> DataFrame:
    """One row per command with its verdict and the facts derived jobs need."""
    return replay.verdicts


def final_states(replay: Replay) -> DataFrame:
    """Final state per payment that exists."""
    return replay.states


def authorize_decisions(verdicts: DataFrame) -> DataFrame:
    """Decision per AUTHORIZE: REJECTED, DECLINED (with cause), AUTHORIZED or REFUSED."""
    a = verdicts.filter(F.col("command") == "AUTHORIZE")
    decision = (F.when(F.col("verdict") == "REJECTED", "REJECTED")
                .when(F.col("verdict") == "REFUSED", "REFUSED")
                .when(F.col("status_after") == "DECLINED", "DECLINED")
                .otherwise("AUTHORIZED"))
    authorized = decision == "AUTHORIZED"
    return a.select("command_id", "payment_id", decision.alias("decision"),
                    F.col("decline_cause"),
                    F.when(authorized, F.col("amount")).alias("authorized_amount"),
                    "currency", F.when(authorized, F.col("expires_at")).alias("expires_at"))


def capture_results(verdicts: DataFrame) -> DataFrame:
    acc = F.col("verdict") == "ACCEPTED"
    return (verdicts.filter(F.col("command") == "CAPTURE")
            .select("command_id", "payment_id", acc.alias("accepted"),
                    F.when(acc, F.col("amount_applied")).alias("captured_amount"),
                    F.coalesce("currency", "payment_currency").alias("currency")))


def reversal_results(verdicts: DataFrame) -> DataFrame:
    acc = F.col("verdict") == "ACCEPTED"
    return (verdicts.filter(F.col("command") == "REVERSE")
            .select("command_id", "payment_id", acc.alias("accepted"),
                    F.when(acc, F.col("amount_applied")).alias("reversed_amount"),
                    (acc & F.col("had_capture")).alias("had_capture")))


def refund_results(verdicts: DataFrame) -> DataFrame:
    acc = F.col("verdict") == "ACCEPTED"
    return (verdicts.filter(F.col("command") == "REFUND")
            .select("command_id", "payment_id", "amount", acc.alias("accepted"),
                    "refunded_before", "refunded_after", "status_after"))


def expiry_sweep(states: DataFrame, cards: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Payments whose hold has ended and cards past their expiry month, as of an instant."""
    at = F.lit(as_of).cast("timestamp")
    pays = (states.filter((F.col("status") == "AUTHORIZED") & (at > F.col("hold_end")))
            .select(F.lit("PAYMENT").alias("entity"), F.col("payment_id").alias("entity_id"),
                    F.col("status").alias("status_before"), F.lit("EXPIRED").alias("status_after")))
    lapsed = (cards.filter(F.col("status").isin("ACTIVE", "BLOCKED")
                           & (last_valid_day("expiry_month", "expiry_year") < local_date(at)))
              .select(F.lit("CARD").alias("entity"), F.col("card_id").alias("entity_id"),
                      F.col("status").alias("status_before"), F.lit("EXPIRED").alias("status_after")))
    return pays.unionByName(lapsed)


def available_balance(accounts: DataFrame, cards: DataFrame, states: DataFrame,
                      as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Balance minus holds: authorized amounts of captured payments and of unexpired
    authorizations, on the account's cards, in the account's currency."""
    at = F.lit(as_of).cast("timestamp")
    held = states.filter((F.col("status") == "CAPTURED")
                         | ((F.col("status") == "AUTHORIZED") & (F.col("hold_end") > at)))
    card_acct = one_per_key(cards.select("card_id", F.col("account_id").alias("_acct")), ["card_id"])
    holds = (held.join(card_acct, "card_id")
             .groupBy("_acct", "currency")
             .agg(F.sum("authorized_amount").alias("_held")))
    joined = accounts.join(holds, (accounts["account_id"] == holds["_acct"])
                           & (accounts["currency"] == holds["currency"]), "left")
    h = F.coalesce(F.col("_held"), F.lit(0)).cast(SUM_TYPE)
    return joined.select("account_id", accounts["currency"], "balance", h.alias("holds"),
                         (F.col("balance") - h).cast(SUM_TYPE).alias("available"))


def transition_audit(payment_feed: DataFrame) -> DataFrame:
    """Recorded status changes that the payment state machine forbids.

    Snapshots are ordered per payment by ingested_at, then source_file; repeated
    statuses at the same position collapse, and a skipped status is forbidden."""
    from pyspark.sql import Window
    rows = (payment_feed.filter(F.col("payment_id").isNotNull()
                                & F.col("status").isin(*catalog.PAYMENT_STATUSES))
            .select("payment_id", "ingested_at", "source_file", "status").distinct())
    w = Window.partitionBy("payment_id").orderBy("ingested_at", "source_file", "status")
    prev = rows.withColumn("from_status", F.lag("status").over(w))
    pairs = [F.struct(F.lit(a).alias("f"), F.lit(b).alias("t"))
             for a, targets in catalog.PAYMENT_TRANSITIONS.items() for b in targets]
    legal = F.array(*pairs)
    changed = prev.filter(F.col("from_status").isNotNull()
                          & (F.col("from_status") != F.col("status")))
    allowed = F.array_contains(
        legal, F.struct(F.col("from_status").alias("f"), F.col("status").alias("t")))
    return (changed.filter(~allowed)
            .select("payment_id", "from_status", F.col("status").alias("to_status"),
                    "source_file"))

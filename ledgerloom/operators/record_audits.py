"""Payments and operations that contradict themselves.

What holds for a payment follows from how it moves: money shrinks on its way from the request to a
refund, times only go forward, and a status says which of both must be known by then. Each audit
reads a table once and lists a row for everything that is wrong with a record.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import catalog
from ledgerloom.functions.money import has_excess_scale
from ledgerloom.operators.requests import invalid_key

MONEY = ("amount", "authorized_amount", "captured_amount", "refunded_amount")
TIMES = ("created_at", "authorized_at", "captured_at")

#: Steps after the request that a payment of each status has behind it.
STEPS = {"AUTHORIZED": 1, "CAPTURED": 2, "CLEARED": 2, "SETTLED": 2, "REFUNDED": 3}

#: What a filled column may hold.
FORMS = {
    "mcc": "^[0-9]{4}$",
    "currency": "^[A-Z]{3}$",
    "status": f"^({'|'.join(catalog.PAYMENT_STATUSES)})$",
    "risk_decision": "^(APPROVE|REVIEW|DECLINE)$",
    "risk_score": "^([0-9]{1,2}|100)$",
}
ACTORS = ("CUSTOMER", "MERCHANT", "OPERATOR", "SYSTEM")


def faults(records: DataFrame, record_id: str, wrong: dict[str, tuple[Column, Column]]) -> DataFrame:
    """``(check, row_id, value)`` for each entry of ``wrong`` (a condition and the value to show) that is
    true for a record. A condition that is null finds nothing."""
    found = F.array(*(F.when(condition, F.struct(F.lit(name).alias("check"), F.col(record_id).cast("string").alias("row_id"),
                                                 value.cast("string").alias("value")))
                      for name, (condition, value) in wrong.items()))
    return records.select(F.inline(F.array_compact(found)))


def _amount_faults(column: str, currency: Column, zero_allowed: bool = False) -> dict[str, tuple[Column, Column]]:
    amount = F.col(column)
    return {f"{column} is {'negative' if zero_allowed else 'not positive'}": (amount < 0 if zero_allowed else amount <= 0, amount),
            f"{column} is no whole number of minor units": (has_excess_scale(amount, currency), amount)}


def payment_audit(payments: DataFrame) -> DataFrame:
    """Faults of validated payments."""
    status, wrong = F.col("status"), {}
    for column in MONEY:
        wrong |= _amount_faults(column, F.col("currency"), zero_allowed=column == MONEY[-1])
    for before, column in pairwise(MONEY):
        wrong[f"{column} exceeds {before}"] = F.col(column) > F.coalesce(before, F.lit(0)), F.col(column)
    for before, column in pairwise(TIMES):
        late = F.col(before).isNull() | (F.col(column) < F.col(before))
        wrong[f"{column} without an earlier {before}"] = F.col(column).isNotNull() & late, F.col(column)
    for columns in (MONEY, TIMES):
        for step, column in enumerate(columns[1:], 1):
            due = [name for name, steps in STEPS.items() if steps >= step]
            wrong[f"{column} is missing"] = status.isin(due) & F.col(column).isNull(), status
    wrong["decline_reason is missing"] = (status == "DECLINED") & F.col("decline_reason").isNull(), status
    for column, form in FORMS.items():
        wrong[f"{column} is malformed"] = ~F.col(column).cast("string").rlike(form), F.col(column)
    return faults(payments, "payment_id", wrong)


def operation_audit(verdicts: DataFrame, ledger: DataFrame, events: DataFrame, requests: DataFrame) -> DataFrame:
    """Faults of accepted payment commands, validated ledger legs, audit records and API requests."""
    own_currency = F.coalesce("currency", "payment_currency")
    moved = verdicts.where("verdict = 'ACCEPTED'").withColumn("moved amount", F.coalesce("amount_applied", "amount"))
    command = F.col("command")
    commands = _amount_faults("moved amount", own_currency) | {
        "money moved without a currency": (F.col("moved amount").isNotNull() & ~F.coalesce(own_currency.rlike(FORMS["currency"]), F.lit(False)),
                                           own_currency),
        "authorization ends before it begins": ((command == "AUTHORIZE") & (F.col("expires_at") <= F.col("ts")), F.col("expires_at"))}
    accounts = F.create_map(*(F.lit(x) for account in catalog.LEDGER_ACCOUNTS.items() for x in account))
    kind = accounts[F.col("account_code")]
    legs = _amount_faults("amount", F.col("currency")) | {
        "unknown account": (F.col("account_code").isNotNull() & kind.isNull(), F.col("account_code")),
        "account of another type": (F.col("account_type") != kind, F.col("account_type")),
        "neither debit nor credit": (~F.col("direction").isin(*catalog.DIRECTIONS), F.col("direction"))}
    actor, reason = F.col("actor_type"), F.trim(F.coalesce("reason", F.lit("")))
    actions = {"unknown actor type": (~actor.isin(*ACTORS), actor),
               "system action without a reason": ((actor == "SYSTEM") & (reason == ""), F.col("action"))}
    finished = F.col("finished_at")
    calls = {"unusable idempotency key": (invalid_key(F.col("idem_key")), F.col("idem_key")),
             "request finished before it began": (finished < F.col("ts"), finished),
             "request with half an outcome": (finished.isNull() != F.col("succeeded").isNull(), F.col("succeeded"))}
    return reduce(DataFrame.unionByName, (
        faults(moved, "command_id", commands), faults(ledger, "entry_id", legs),
        faults(events, "audit_event_id", actions), faults(requests, "request_id", calls)))

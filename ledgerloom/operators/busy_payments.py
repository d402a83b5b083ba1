"""The payment replay for payments with long histories, spread over many tasks.

A payment's status only moves forward. Its next status is set by the first later command that
its current state accepts, which a grouped minimum finds, so four rounds give every state but
the refunds. Whether a state accepts a command is decided by the same step as in the replay of
short histories.

Refunds are accepted in order while they fit into what is left of the captured amount. A round
looks at running totals of the refunds of at most half of what is left. All of them are accepted
until their total passes that half, or until a larger refund fits beside them. Either event
leaves less than half, so the rounds are few however many refunds there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import MONEY_TYPE, SUM_TYPE

#: Rows of a payment in the same minute are summed by one task.
SLICE_SECONDS = 60


def place() -> Column:
    """Where a command stands in its payment's history."""
    return F.struct("ts", "command_id")


def earlier_total(rows: DataFrame, amount: Column, name: str) -> DataFrame:
    """``rows`` with the total of ``amount`` over all earlier commands of the payment. Totals of small
    slices of time are added up first, so that no task sees a payment's whole history."""
    rows = rows.withColumns({"_slice": F.floor(F.unix_seconds("ts") / SLICE_SECONDS), "_amount": amount.cast(SUM_TYPE)})
    before = Window.partitionBy("payment_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (rows.groupBy("payment_id", "_slice").agg(F.sum("_amount").alias("_total"))
              .select("payment_id", "_slice", F.sum("_total").over(before).alias("_before")))
    inside = Window.partitionBy("payment_id", "_slice").orderBy("ts", "command_id").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    return (rows.withColumn("_inside", F.sum("_amount").over(inside)).join(slices, ["payment_id", "_slice"])
            .withColumn(name, (F.coalesce("_before", zero) + F.coalesce("_inside", zero)).cast(SUM_TYPE))
            .drop("_slice", "_amount", "_before", "_inside"))


def states_of(facts: DataFrame, start: Column, step) -> DataFrame:
    """``(payment_id, states)``: each payment's states in order, each with the command that led to it
    (``at``); refunds are left out. The first state is that of a payment that doesn't exist yet."""
    states = facts.select("payment_id").distinct().withColumn(
        "states", F.array(F.struct(F.lit(None).cast("struct<ts:timestamp,command_id:string>").alias("at"), start.alias("state"))))
    moves = facts.where("command <> 'REFUND'")
    while True:
        last = F.element_at("states", -1)
        tried = (moves.join(states.select("payment_id", last.alias("last")), "payment_id")
                 .where(F.col("last.at").isNull() | (place() > F.col("last.at")))
                 .withColumn("next", step(F.col("last.state"), F.struct(*facts.columns))))
        first = (tried.where(F.element_at("next.out", 1)["verdict"] == "ACCEPTED").groupBy("payment_id")
                 .agg(F.min_by(F.struct(place().alias("at"), F.col("next").withField("out", F.col("last.state.out")).alias("state")), place())
                      .alias("found")).checkpoint())
        if first.isEmpty():
            return states
        states = states.join(first, "payment_id", "left").select(
            "payment_id", F.when(F.col("found").isNull(), F.col("states"))
            .otherwise(F.concat("states", F.array("found"))).alias("states")).checkpoint()


def accepted_refunds(refunds: DataFrame) -> DataFrame:
    """Of ``refunds(payment_id, ts, command_id, amount, room)``, those that are accepted one after another
    within ``room``, the captured amount of the payment."""
    refunds = refunds.select("payment_id", "ts", "command_id", F.col("amount").cast(SUM_TYPE), F.col("room").cast(SUM_TYPE)).checkpoint()
    accepted = []
    while True:
        half = F.col("amount") * 2 <= F.col("room")
        tried = earlier_total(refunds.where("amount <= room"), F.when(half, F.col("amount")).otherwise(0), "taken").checkpoint()
        total = F.col("taken") + F.col("amount")
        passes = F.when(half, total * 2 > F.col("room")).otherwise(total <= F.col("room"))
        events = (tried.where(passes).groupBy("payment_id")
                  .agg(F.min(F.struct(place().alias("at"), (F.col("room") - total).cast(SUM_TYPE).alias("left"))).alias("event")))
        tried = tried.join(events, "payment_id", "left").checkpoint()
        at = F.col("event.at")
        accepted.append(tried.where((half & (at.isNull() | (place() <= at))) | place().eqNullSafe(at)).select("payment_id", "command_id"))
        refunds = tried.where(place() > at).select("payment_id", "ts", "command_id", "amount", F.col("event.left").alias("room"))
        if refunds.isEmpty():
            return reduce(DataFrame.union, accepted)


def replay_busy_payments(facts: DataFrame, start: Column, step) -> tuple[DataFrame, DataFrame]:
    """Every command with the ``outcome`` that ``step`` gives it and the payment's last ``state``, and the
    last state of every payment. ``facts`` are commands with their party checks, one row each."""
    facts = facts.checkpoint()
    states = states_of(facts, start, step)
    rows = facts.join(states, "payment_id").withColumn(
        "state", F.element_at(F.filter("states", lambda s: s["at"].isNull() | (s["at"] < place())), -1)["state"])
    tried = rows.where("command = 'REFUND'").withColumn("next", step(F.col("state"), F.struct(*facts.columns)))
    refunds = accepted_refunds(tried.where(F.element_at("next.out", 1)["verdict"] == "ACCEPTED")
                               .select("payment_id", "ts", "command_id", "amount", F.col("state.captured").alias("room")))
    refunds = refunds.withColumn("taken", F.lit(True)).checkpoint()
    rows = earlier_total(rows.join(refunds, ["payment_id", "command_id"], "left"),
                         F.when(F.col("taken"), F.col("amount")).otherwise(0), "refunded")
    last = refunds.join(facts, ["payment_id", "command_id"]).groupBy("payment_id").agg(F.sum("amount").alias("refunded"))
    final = (states.join(last, "payment_id", "left")
             .select("payment_id", _refunded(F.element_at("states", -1)["state"], F.coalesce("refunded", F.lit(0))).alias("state"))
             .checkpoint())
    outcomes = (rows.withColumn("state", _refunded(F.col("state"), F.col("refunded")))
                .select("payment_id", F.element_at(step(F.col("state"), F.struct(*facts.columns))["out"], 1).alias("outcome"))
                .join(final, "payment_id"))
    return outcomes, final


def _refunded(state: Column, total: Column) -> Column:
    """A state after refunds of ``total``."""
    settled = state["status"] == "SETTLED"
    total = total.cast(MONEY_TYPE)
    return F.when(settled, state.withField("refunded", total).withField(
        "status", F.when(total == state["captured"], "REFUNDED").otherwise("SETTLED"))).otherwise(state)

"""Payment commands applied as they arrive, and the events of accepted state changes.

Spark's state store holds the state of every payment and the ids of the commands it has seen, so
a command that arrives again is applied once. Commands must arrive in ts order, as they do from
the command log; those of one micro-batch are put in order here.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ledgerloom import catalog
from ledgerloom.operators import lifecycle
from ledgerloom.streaming.stateful import append_to_end

EVENT_COLUMNS = ["command_id", "payment_id", "event_type", "status", "occurred_at"]

_EVENT_TYPES = {"CAPTURE": "PaymentCaptured", "REVERSE": "PaymentReversed",
                "REFUND": "PaymentRefunded"}

#: Statuses in which a command that needs no amount is accepted, and the status it leads to.
_MOVES = {
    "REVERSE": (("AUTHORIZED", "CAPTURED"), "REVERSED"),
    "EXPIRE": (("AUTHORIZED",), "EXPIRED"),
    "CLEAR": (("CAPTURED",), "CLEARED"),
    "SETTLE": (("CLEARED",), "SETTLED"),
    "FAIL": (lifecycle.PRE_SETTLEMENT, "FAILED"),
}

_STATE = ("status string, currency string, authorized decimal(18,4), captured decimal(18,4), "
          "refunded decimal(18,4), hold_end long")
_VERDICTS = ("command_id string, payment_id string, command string, micros long, status_before string, "
             "status_after string, verdict string, reason string")


def payment_events(verdicts: DataFrame) -> DataFrame:
    """One event per accepted command (a declined authorization included)."""
    cmd = F.col("command")
    kind = F.when((cmd == "AUTHORIZE") & (F.col("status_after") == "DECLINED"), "PaymentDeclined") \
        .when(cmd == "AUTHORIZE", "PaymentAuthorized")
    for name, event in _EVENT_TYPES.items():
        kind = kind.when(cmd == name, event)
    kind = kind.otherwise("PaymentStatusChanged")
    return (verdicts.filter(F.col("verdict") == "ACCEPTED")
            .select("command_id", "payment_id", kind.alias("event_type"),
                    F.col("status_after").alias("status"), F.col("ts").alias("occurred_at")))


class PaymentReplay(StatefulProcessor):
    """Applies the commands of one payment to the state that earlier ones left."""

    def __init__(self, hold_days: int) -> None:
        self.hold = timedelta(days=hold_days) // timedelta(microseconds=1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("state", _STATE)
        self.seen = handle.getMapState("seen", "command_id string", "at long")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        state = Row(*_NAMES)(*self.state.get()) if self.state.exists() else None
        for command in sorted(rows, key=lambda c: (c.micros, c.command_id)):
            if self.seen.containsKey((command.command_id,)):
                continue
            self.seen.updateValue((command.command_id,), (command.micros,))
            before = state and state.status
            state, verdict, reason = self.applied(state, command)
            yield Row(command_id=command.command_id, payment_id=key[0], command=command.command, micros=command.micros,
                      status_before=before, status_after=state and state.status, verdict=verdict, reason=reason)
        if state:
            self.state.update(tuple(state))

    def applied(self, state: Row | None, c: Row) -> tuple[Row | None, str, str | None]:
        """The state after a command, the verdict on it and the reason of a refusal."""
        if state is None:
            if c.command != "AUTHORIZE":
                return None, "REFUSED", "UNKNOWN_PAYMENT"
            if c.reject_reason:
                return None, "REJECTED", c.reject_reason
            born = dict.fromkeys(_NAMES) | {"currency": c.currency, "refunded": Decimal(0), "status": "DECLINED"}
            if not c.decline_cause:
                born |= {"status": "AUTHORIZED", "authorized": c.amount, "hold_end": c.micros + self.hold}
            return Row(**born), "ACCEPTED", c.decline_cause
        reason, changes = self.outcome(state, c)
        return (state, "REFUSED", reason) if reason else (Row(**state.asDict() | changes), "ACCEPTED", None)

    @staticmethod
    def outcome(state: Row, c: Row) -> tuple[str | None, dict]:
        """Why an existing payment refuses a command, or else what the command changes."""
        if c.command == "AUTHORIZE":
            return "PAYMENT_EXISTS", {}
        if c.command in _MOVES:
            allowed, status = _MOVES[c.command]
            return (None, {"status": status}) if state.status in allowed else ("ILLEGAL_TRANSITION", {})
        if c.command not in ("CAPTURE", "REFUND"):
            return "UNKNOWN_COMMAND", {}
        capture = c.command == "CAPTURE"
        amount = state.authorized if capture and c.amount is None else c.amount
        if state.status != ("AUTHORIZED" if capture else "SETTLED"):
            return "ILLEGAL_TRANSITION", {}
        if capture and c.micros > state.hold_end:
            return "HOLD_EXPIRED", {}
        if c.currency != state.currency and not (capture and c.currency is None):
            return "CURRENCY_MISMATCH", {}
        if amount is None or amount <= 0:
            return "NON_POSITIVE_AMOUNT", {}
        if capture:
            over = state.authorized is not None and amount > state.authorized
            return ("EXCEEDS_AUTHORIZED", {}) if over else (None, {"status": "CAPTURED", "captured": amount})
        total = state.refunded + amount
        if total > state.captured:
            return "EXCEEDS_CAPTURED", {}
        return None, {"refunded": total, "status": "REFUNDED" if total == state.captured else "SETTLED"}


_NAMES = [field.split()[0] for field in _STATE.replace("(18,4)", "").split(", ")]


def payment_lifecycle_stream(commands: DataFrame, cards: DataFrame, merchants: DataFrame, terminals: DataFrame,
                             work_dir: str, hold_days: int = catalog.AUTHORIZATION_HOLD_DAYS) -> DataFrame:
    """Runs a stream of commands to the end of what is available; returns all verdicts so far."""
    facts = lifecycle.authorization_facts(commands, cards, merchants, terminals)
    verdicts = (facts.select("payment_id", "command_id", "command", F.unix_micros("ts").alias("micros"), "amount",
                             "currency", "reject_reason", "decline_cause")
                .groupBy("payment_id").transformWithState(PaymentReplay(hold_days), _VERDICTS, "append", "none"))
    return append_to_end(verdicts.withColumn("ts", F.timestamp_micros("micros")).select(*lifecycle.VERDICT_COLUMNS),
                         work_dir, "verdicts")


def payment_event_stream(verdicts: DataFrame, work_dir: str) -> DataFrame:
    """Appends the event of every accepted command in a stream of verdicts; returns all events so far."""
    return append_to_end(payment_events(verdicts), work_dir, "events")

"""What makes a landed row unfit, derived from what the catalog says about its feed.

The catalog names each feed's key, its types and its control amount; this module adds the
fields that must be filled, the values a column may take, and how amounts depend on each
other. ``ORDER`` lists the reasons a feed can give. A row gets the first that applies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom import catalog
from ledgerloom.functions.text import (
    DATE_PATTERN, MASKED_PAN_PATTERN, TIMESTAMP_PATTERN, blank, is_decimal_text,
)

#: Wide enough to hold any amount of a feed exactly, whatever its decimals.
EXACT = "decimal(38,12)"

REQUIRED = {
    "payments": ("amount", "currency", "status"),
    "ledger_entries": ("journal_id", "amount", "direction"),
}
ALLOWED = {
    "currency": catalog.CURRENCIES,
    "direction": catalog.DIRECTIONS,
    "transaction_type": catalog.TRANSACTION_TYPES,
    "participant_type": catalog.PARTICIPANT_TYPES,
}
STATUSES = {"payments": catalog.PAYMENT_STATUSES, "settlement": catalog.SETTLEMENT_STATUSES}

#: Reasons in the order in which they count.
ORDER = {
    "payments": (
        "MALFORMED_ROW", "MISSING_REQUIRED_FIELD", "UNMASKED_PAN", "UNKNOWN_CURRENCY", "MALFORMED_AMOUNT",
        "NEGATIVE_AMOUNT", "INVALID_MINOR_UNITS", "UNKNOWN_STATUS", "MISSING_DECLINE_REASON",
        "AUTHORIZED_EXCEEDS_REQUESTED", "CAPTURED_EXCEEDS_AUTHORIZED", "REFUNDED_EXCEEDS_CAPTURED",
        "MALFORMED_TIMESTAMP", "MALFORMED_BUSINESS_DATE", "UNCASTABLE_VALUE"),
    "ledger_entries": (
        "MALFORMED_ROW", "MISSING_REQUIRED_FIELD", "UNKNOWN_CURRENCY", "MALFORMED_AMOUNT", "NEGATIVE_AMOUNT",
        "INVALID_MINOR_UNITS", "UNKNOWN_DIRECTION", "UNCASTABLE_VALUE"),
    "clearing": (
        "MALFORMED_ROW", "UNKNOWN_CURRENCY", "MALFORMED_AMOUNT", "UNKNOWN_TRANSACTION_TYPE",
        "FEE_RECONCILIATION_FAILED", "UNCASTABLE_VALUE"),
    "settlement": (
        "MALFORMED_ROW", "UNKNOWN_CURRENCY", "MALFORMED_AMOUNT", "UNKNOWN_PARTICIPANT_TYPE", "UNKNOWN_STATUS",
        "NET_DOES_NOT_RECONCILE", "EXECUTED_WITHOUT_TIMESTAMP", "UNCASTABLE_VALUE"),
}


def exact(name: str) -> Column:
    """The amount that a text states, unrounded; null if it states none."""
    return F.when(is_decimal_text(name), F.col(name).try_cast(EXACT))


def _any(tests: list[Column]) -> Column:
    return reduce(Column.__or__, tests)


def tests(dataset: str, typed: dict[str, Column]) -> dict[str, Column]:
    """Each reason of a feed with its test, in order. ``typed`` has the parsed columns. A test that
    is null does not apply."""
    columns, amount = catalog.FEED_COLUMNS[dataset], catalog.FEED_AMOUNT[dataset]
    found = {
        "MALFORMED_ROW": F.col("_rescued_data").isNotNull() | F.col(columns[0]).isNull(),
        "MALFORMED_AMOUNT": ~is_decimal_text(amount),
        "NEGATIVE_AMOUNT": exact(amount) < 0,
        "INVALID_MINOR_UNITS": _any([(F.col("currency") == currency) & (exact(amount) % 1 != 0)
                                     for currency, digits in catalog.CURRENCY_MINOR_UNITS.items() if digits == 0]),
        "UNCASTABLE_VALUE": _any([F.col(name).isNotNull() & value.isNull() for name, value in typed.items()]),
    }
    if dataset in REQUIRED:
        found["MISSING_REQUIRED_FIELD"] = _any([F.col(name).isNull() for name in REQUIRED[dataset]])
    for name, allowed in {**ALLOWED, "status": STATUSES.get(dataset)}.items():
        if allowed and name in columns:
            found[f"UNKNOWN_{name.upper()}"] = ~F.col(name).isin(*allowed)
    found |= {"payments": _payment_tests, "clearing": _clearing_tests,
              "settlement": _settlement_tests}.get(dataset, dict)()
    return {reason: found[reason] for reason in ORDER[dataset]}


def _payment_tests() -> dict[str, Column]:
    # Money only shrinks on its way from the request to a refund.
    steps = [("REQUESTED", "amount"), ("AUTHORIZED", "authorized_amount"), ("CAPTURED", "captured_amount"),
             ("REFUNDED", "refunded_amount")]
    shrinking = {f"{name}_EXCEEDS_{before}": exact(column) > exact(limit)
                 for (before, limit), (name, column) in zip(steps, steps[1:])}
    return shrinking | {
        "UNMASKED_PAN": ~F.col("pan_masked").rlike(MASKED_PAN_PATTERN),
        "MISSING_DECLINE_REASON": (F.col("status") == "DECLINED") & blank("decline_reason"),
        "MALFORMED_TIMESTAMP": ~F.col("created_at").rlike(TIMESTAMP_PATTERN),
        "MALFORMED_BUSINESS_DATE": ~F.col("business_date").rlike(DATE_PATTERN),
    }


def _clearing_tests() -> dict[str, Column]:
    parts = ("interchange_fee", "scheme_fee", "acquirer_margin", "net_to_merchant")
    return {"FEE_RECONCILIATION_FAILED": reduce(Column.__add__, map(exact, parts)) != exact("gross_amount")}


def _settlement_tests() -> dict[str, Column]:
    return {
        "NET_DOES_NOT_RECONCILE": exact("gross_debits") - exact("gross_credits") != exact("net_amount"),
        "EXECUTED_WITHOUT_TIMESTAMP": (F.col("status") == "EXECUTED") & blank("executed_at"),
    }

"""Rules of the caller's own, applied to landed rows that pass the standard ones.

A rule is data: the dataset it is for, its place in the order, the reason it gives and a SQL
condition on the landed text. The first rule whose condition holds rejects a row; one that
is null does not.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import catalog
from ledgerloom.operators import validation as V


class Rule(NamedTuple):
    dataset: str
    order: int
    reason: str
    condition: str


def _excess_decimals(amount: str) -> str:
    """A digit other than 0 beyond the smallest unit of the currency."""
    units = " ".join(f"WHEN '{code}' THEN {digits}" for code, digits in catalog.CURRENCY_MINOR_UNITS.items())
    return rf"{amount} RLIKE concat('[.][0-9]{{', CASE currency {units} ELSE 2 END, '}}[0-9]*[1-9]')"


_MISSING_CURRENCY = ("MISSING_CURRENCY", "currency IS NULL")
_ZERO_AMOUNT = ("ZERO_AMOUNT", "NOT amount RLIKE '[1-9]'")

#: A stricter set than the standard rules, for feeds whose sender has agreed to fill these fields.
STRICT = [Rule(dataset, order, *rule) for dataset, rules in {
    "payments": [
        ("MISSING_PAN", "pan_masked IS NULL"), _ZERO_AMOUNT, ("EXCESS_DECIMALS", _excess_decimals("amount")),
        ("MISSING_CAPTURE_TIME", "status IN ('CAPTURED', 'CLEARED', 'SETTLED') AND captured_at IS NULL")],
    "ledger_entries": [_MISSING_CURRENCY, _ZERO_AMOUNT, ("EXCESS_DECIMALS", _excess_decimals("amount"))],
    "clearing": [
        _MISSING_CURRENCY,
        ("MISSING_FEE", "interchange_fee IS NULL OR scheme_fee IS NULL OR acquirer_margin IS NULL OR net_to_merchant IS NULL"),
        ("EXCESS_DECIMALS", _excess_decimals("gross_amount"))],
    "settlement": [_MISSING_CURRENCY, ("EXCESS_DECIMALS", _excess_decimals("net_amount"))],
}.items() for order, rule in enumerate(rules, 1)]


def rejected_by_rules(feeds: dict[str, DataFrame], rules: Iterable[Rule] = STRICT) -> DataFrame:
    """``(dataset, record_id, source_file, ingested_at, reason)`` of every landed row that passes the
    standard rules and is rejected by one of ``rules``. Repeated rows are listed each time."""
    rules = sorted(map(Rule._make, rules), key=lambda r: r.order)
    return reduce(DataFrame.unionByName, (
        _rejected(V.tag(feeds[table], dataset).filter(F.col(V.REASON).isNull()), dataset,
                  [r for r in rules if r.dataset == dataset]) for dataset, table in catalog.FEED_TABLES.items()))


def _rejected(passed: DataFrame, dataset: str, rules: list[Rule]) -> DataFrame:
    reason = F.coalesce(F.lit(None).cast("string"), *(F.when(F.expr(r.condition), r.reason) for r in rules))
    return (passed.select(F.lit(dataset).alias("dataset"), F.col(catalog.FEED_COLUMNS[dataset][0]).alias("record_id"),
                          "source_file", "ingested_at", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))

"""Fixed reference values of the payment network: enumerations, accounts, state
machines, fee rates and the column layout of the four feeds.

These are small, bounded lists; jobs turn them into literal ``isin`` tests or tiny
broadcast tables, never into anything that grows with the data.
"""

from __future__ import annotations

# Currencies the network settles in, with their minor units (decimal places).
CURRENCY_MINOR_UNITS = {"JPY": 0, "USD": 2, "EUR": 2, "INR": 2}
CURRENCIES = tuple(CURRENCY_MINOR_UNITS)

# The twelve payment statuses.
PAYMENT_STATUSES = (
    "RECEIVED", "VALIDATED", "RISK_CHECK", "AUTHORIZED", "CAPTURED", "CLEARED",
    "SETTLED", "DECLINED", "REVERSED", "EXPIRED", "REFUNDED", "FAILED",
)

# Legal payment status changes (from -> allowed targets).
PAYMENT_TRANSITIONS = {
    "RECEIVED": ("VALIDATED", "FAILED"),
    "VALIDATED": ("RISK_CHECK", "DECLINED", "FAILED"),
    "RISK_CHECK": ("AUTHORIZED", "DECLINED", "FAILED"),
    "AUTHORIZED": ("CAPTURED", "REVERSED", "EXPIRED", "FAILED"),
    "CAPTURED": ("CLEARED", "REVERSED", "FAILED"),
    "CLEARED": ("SETTLED", "FAILED"),
    "SETTLED": ("REFUNDED",),
}

CARD_STATUSES = ("ACTIVE", "BLOCKED", "EXPIRED", "CANCELLED")
CARD_SCHEMES = ("VISA", "MASTERCARD", "JCB", "AMEX")
CUSTOMER_STATUSES = ("ACTIVE", "SUSPENDED", "CLOSED")
ACCOUNT_TYPES = ("CURRENT", "SAVINGS", "CREDIT")
ACCOUNT_STATUSES = ("ACTIVE", "FROZEN", "CLOSED")
MERCHANT_STATUSES = ("ACTIVE", "SUSPENDED", "TERMINATED")
TERMINAL_STATUSES = ("ACTIVE", "INACTIVE")

TRANSACTION_TYPES = ("PURCHASE", "REFUND")
DIRECTIONS = ("DEBIT", "CREDIT")
PARTICIPANT_TYPES = ("ACQUIRER", "ISSUER", "NETWORK")
SETTLEMENT_STATUSES = ("PENDING", "APPROVED", "EXECUTED", "FAILED")

# Chart of accounts: account code -> account type.
LEDGER_ACCOUNTS = {
    "DUE_FROM_ISSUER": "ASSET",
    "SETTLEMENT_CLEARING": "ASSET",
    "DUE_TO_ACQUIRER": "LIABILITY",
    "INTERCHANGE_PAYABLE": "LIABILITY",
    "SCHEME_FEE_REVENUE": "REVENUE",
}

# Default fee schedule, as fractions of the gross amount.
MERCHANT_DISCOUNT_RATE = "0.033"
INTERCHANGE_RATE = "0.02"
SCHEME_FEE_RATE = "0.003"

# The network's own settlement participant.
NETWORK_PARTICIPANT_ID = "NET-0001"

# Business calendar: Asia/Tokyo (UTC+9, no daylight saving), day rolls at 22:00 local.
BUSINESS_UTC_OFFSET_HOURS = 9
BUSINESS_CUTOFF_HOUR = 22

# An authorization holds funds this long.
AUTHORIZATION_HOLD_DAYS = 7

# Feed datasets and the column layout of their files, in file order.
FEED_COLUMNS = {
    "payments": (
        "payment_id", "correlation_id", "merchant_id", "terminal_id", "card_token",
        "pan_masked", "card_scheme", "amount", "currency", "authorized_amount",
        "captured_amount", "refunded_amount", "status", "mcc", "auth_code",
        "risk_decision", "risk_score", "decline_reason", "created_at", "authorized_at",
        "captured_at", "business_date", "batch_id", "schema_version",
    ),
    "ledger_entries": (
        "entry_id", "journal_id", "correlation_id", "payment_id", "account_code",
        "account_type", "direction", "amount", "currency", "journal_type", "posted_at",
        "business_date", "batch_id", "schema_version",
    ),
    "clearing": (
        "clearing_record_id", "batch_id", "correlation_id", "payment_id", "acquirer_id",
        "issuer_id", "merchant_id", "gross_amount", "interchange_fee", "scheme_fee",
        "acquirer_margin", "net_to_merchant", "currency", "transaction_type",
        "business_date", "cleared_at", "schema_version",
    ),
    "settlement": (
        "settlement_id", "batch_id", "participant_id", "participant_type", "business_date",
        "gross_debits", "gross_credits", "net_amount", "currency", "transaction_count",
        "status", "executed_at", "schema_version",
    ),
}

# Typed columns of each feed once validated (all others stay strings).
FEED_TYPES = {
    "payments": {
        "amount": "money", "authorized_amount": "money", "captured_amount": "money",
        "refunded_amount": "money", "risk_score": "int", "created_at": "timestamp",
        "authorized_at": "timestamp", "captured_at": "timestamp", "business_date": "date",
        "schema_version": "int",
    },
    "ledger_entries": {
        "amount": "money", "posted_at": "timestamp", "business_date": "date",
        "schema_version": "int",
    },
    "clearing": {
        "gross_amount": "money", "interchange_fee": "money", "scheme_fee": "money",
        "acquirer_margin": "money", "net_to_merchant": "money", "business_date": "date",
        "cleared_at": "timestamp", "schema_version": "int",
    },
    "settlement": {
        "business_date": "date", "gross_debits": "money", "gross_credits": "money",
        "net_amount": "money", "transaction_count": "int", "executed_at": "timestamp",
        "schema_version": "int",
    },
}

# Business key of each feed's validated table.
FEED_KEYS = {
    "payments": ("payment_id",),
    "ledger_entries": ("entry_id",),
    "clearing": ("clearing_record_id",),
    "settlement": ("participant_id", "participant_type", "business_date", "currency", "batch_id"),
}

# Control amount column reconciled across layers.
FEED_AMOUNT = {
    "payments": "amount",
    "ledger_entries": "amount",
    "clearing": "gross_amount",
    "settlement": "net_amount",
}

# Table name of each feed's landed rows.
FEED_TABLES = {
    "payments": "payment_feed",
    "ledger_entries": "ledger_feed",
    "clearing": "clearing_feed",
    "settlement": "settlement_feed",
}

DATASETS = tuple(FEED_COLUMNS)

# Columns every landed row carries next to the feed's own.
LINEAGE_COLUMNS = ("_rescued_data", "source_file", "ingested_at")

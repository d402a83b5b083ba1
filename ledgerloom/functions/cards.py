"""Card numbers, tokens and expiry.

The token is ``tok_`` + the first 40 hex characters of HMAC-SHA256(secret, PAN).
Spark has no HMAC built-in, so it is built from two nested ``sha2`` calls on binary
input (RFC 2104). The padded key becomes a literal in the query plan; sessions that
log plans should set ``spark.sql.redaction.string.regex`` to hide it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import col_of

PAN_PATTERN = r"^[0-9]{14,19}\z"
_BLOCK = 64


def _pads(secret: str) -> tuple[str, str]:
    key = secret.encode("utf-8")
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\x00")
    inner = bytes(b ^ 0x36 for b in key).hex()
    outer = bytes(b ^ 0x5C for b in key).hex()
    return inner, outer


def hmac_sha256_hex(message: str | Column, secret: str) -> Column:
    """Lower-case hex HMAC-SHA256 of UTF-8 text under ``secret``."""
    inner, outer = _pads(secret)
    msg = col_of(message).cast("binary")
    inner_digest = F.unhex(F.sha2(F.concat(F.unhex(F.lit(inner)), msg), 256))
    return F.sha2(F.concat(F.unhex(F.lit(outer)), inner_digest), 256)


def card_token(pan: str | Column, secret: str) -> Column:
    return F.concat(F.lit("tok_"), F.substring(hmac_sha256_hex(pan, secret), 1, 40))


def mask_pan(pan: str | Column) -> Column:
    """First six and last four digits with ``*`` between."""
    p = col_of(pan)
    return F.concat(F.substring(p, 1, 6), F.repeat(F.lit("*"), F.length(p) - 10),
                    F.substring(p, -4, 4))


def last_valid_day(expiry_month: str | Column, expiry_year: str | Column) -> Column:
    """Last day of the expiry month; null for an impossible month or year."""
    m, y = col_of(expiry_month), col_of(expiry_year)
    ok = m.between(1, 12) & y.between(1, 9999)
    return F.when(ok, F.last_day(F.make_date(y, m, F.lit(1))))

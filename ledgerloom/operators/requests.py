"""API request rules: idempotency keys and authorization risk scoring.

Idempotency is order-dependent (a request only holds a key if it executed). The holders
of a key form a chain (``ledgerloom.operators.chains``), which is followed without
collecting any key's history, however many requests the key has. Risk
rules are counts and sums over each card's latest authorizations
(``ledgerloom.operators.trailing``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import chains
from ledgerloom.operators.frames import one_per_key
from ledgerloom.operators.trailing import TrailingSum, with_trailing_sums
from ledgerloom.functions.calendar import business_date
from ledgerloom.functions.cards import last_valid_day

MAX_KEY_LENGTH = 255
RETENTION_HOURS = 24


def invalid_key(key: Column) -> Column:
    """Null, empty, white space only, or longer than 255 characters."""
    return key.isNull() | key.rlike(r"^\s*\z") | (F.length(key) > MAX_KEY_LENGTH)


def body_fingerprint(body: Column) -> Column:
    """Hash of the body's JSON value (field order and spacing ignored); text that is
    not JSON is compared as it is."""
    canonical = F.coalesce(F.to_json(F.try_parse_json(body)), F.concat(F.lit("raw:"), body))
    return F.sha2(canonical, 256)


KEYS = ["idem_key", "endpoint"]


def _idempotency_chains(valid: DataFrame, retention_hours: int) -> DataFrame:
    """Outcomes of valid requests, found from the chain of each key's holders.

    A holder frees its key at min(ts + retention, finished_at when it failed); the
    next holder is the first later request at or after that time."""
    t = F.unix_micros("ts")
    free = F.least(t + F.lit(retention_hours * 3_600_000_000),
                   F.when(F.col("succeeded") == F.lit(False), F.unix_micros("finished_at")))
    base = valid.select(*KEYS, "request_id", "fp", "finished_at", "ts", t.alias("t"),
                        free.alias("_free"))
    points = base.select(*KEYS, "t", F.col("request_id").alias("id"))
    queries = base.select(*KEYS, F.col("request_id").alias("q_id"),
                          F.greatest("_free", "t").alias("q_t"),
                          F.when(F.col("_free") > F.col("t"), F.lit("")).otherwise(F.col("request_id"))
                          .alias("q_id_after"))
    links = chains.successor(points, queries, KEYS).select(F.col("q_id").alias("id"), "next_id")
    heads = (points.groupBy(*KEYS).agg(F.min(F.struct("t", "id")).alias("_h"))
             .select(F.col("_h.id").alias("id")))
    holders = chains.chain_members(heads, links)
    flagged = base.join(holders.select(F.col("id").alias("request_id"), F.lit(True).alias("_holds")),
                        "request_id", "left")
    held = flagged.filter(F.col("_holds").isNull())
    prev = chains.predecessor(
        flagged.filter(F.col("_holds")).select(*KEYS, "t", F.col("request_id").alias("id")),
        held.select(*KEYS, F.col("request_id").alias("q_id"), F.col("t").alias("q_t"),
                    F.col("request_id").alias("q_id_at")), KEYS)
    holder = base.select(F.col("request_id").alias("prev_id"), F.col("fp").alias("_h_fp"),
                         F.col("finished_at").alias("_h_finished"))
    judged = (held.join(prev.withColumnRenamed("q_id", "request_id"), "request_id")
              .join(holder, "prev_id", "left"))
    outcome = (F.when(F.col("_h_fp") != F.col("fp"), "KEY_REUSED")
               .when(F.col("_h_finished").isNull() | (F.col("_h_finished") > F.col("ts")), "IN_PROGRESS")
               .otherwise("REPLAYED"))
    executed = flagged.filter(F.col("_holds")).select("request_id", *KEYS,
                                                      F.lit("EXECUTED").alias("outcome"))
    return executed.unionByName(judged.select("request_id", *KEYS, outcome.alias("outcome")))


def idempotent_requests(requests: DataFrame, retention_hours: int = RETENTION_HOURS) -> DataFrame:
    """EXECUTED, REPLAYED, KEY_REUSED, IN_PROGRESS or INVALID per request.

    A request executes and holds the key when there is no holder, the holder failed
    and finished by this request's time, or the holder is at least the retention
    period older. Otherwise a different body reuses the key, and the same body is in
    progress until the holder finishes, then replayed."""
    bad = invalid_key(F.col("idem_key"))
    invalid = requests.filter(bad).select("request_id", *KEYS, F.lit("INVALID").alias("outcome"))
    valid = requests.filter(~bad).withColumn("fp", body_fingerprint(F.col("body")))
    return _idempotency_chains(valid, retention_hours).unionByName(invalid)


def _dedup_chains(ok: DataFrame, retention_hours: int) -> DataFrame:
    """Passed requests: the chain in which each passed request is
    followed by the first request at least the retention period later."""
    t = F.unix_micros("ts")
    base = ok.select(*KEYS, "request_id", "ts", t.alias("t"))
    points = base.select(*KEYS, "t", F.col("request_id").alias("id"))
    queries = base.select(*KEYS, F.col("request_id").alias("q_id"),
                          (F.col("t") + F.lit(retention_hours * 3_600_000_000)).alias("q_t"),
                          F.lit("").alias("q_id_after"))
    links = chains.successor(points, queries, KEYS).select(F.col("q_id").alias("id"), "next_id")
    heads = (points.groupBy(*KEYS).agg(F.min(F.struct("t", "id")).alias("_h"))
             .select(F.col("_h.id").alias("id")))
    passed = chains.chain_members(heads, links)
    return base.join(passed.select(F.col("id").alias("request_id")), "request_id", "left_semi") \
        .select("request_id", *KEYS, "ts")


def request_dedup(requests: DataFrame, retention_hours: int = RETENTION_HOURS) -> DataFrame:
    """Requests that pass: no earlier passed request of the same (key, endpoint) in
    the retention period before them (ts, then request_id order). Batch form of the
    streaming de-duplication."""
    return _dedup_chains(requests.filter(~invalid_key(F.col("idem_key"))), retention_hours)


RISK_RULES = ("AMOUNT_CEILING", "CARD_UNUSABLE", "DAILY_LIMIT", "VELOCITY")


def risk_rules(commands: DataFrame, cards: DataFrame, ceiling: int = 1_000_000,
               velocity_limit: int = 10, daily_limit: int = 2_000_000) -> DataFrame:
    """Fired rules per AUTHORIZE command: amount ceiling, more than ``velocity_limit``
    authorizations of the card in the hour up to it, daily spend per card and
    currency above ``daily_limit`` in the 24 hours up to it, and card unusable on
    the business date. Equal timestamps fall inside the window."""
    auth = one_per_key(commands.filter(F.col("command") == "AUTHORIZE"), ["command_id"]) \
        .select("command_id", "card_id", "amount", "currency", "ts")
    scored = with_trailing_sums(auth, [
        TrailingSum("_n_hour", ("card_id",), 60, F.lit(1)),
        TrailingSum("_sum_day", ("card_id", "currency"), 24 * 60, F.col("amount"))])
    card = one_per_key(cards.select(F.col("card_id").alias("_cid"), F.col("status").alias("_st"),
                                    last_valid_day("expiry_month", "expiry_year").alias("_last")),
                       ["_cid"])
    scored = scored.join(card, scored["card_id"] == card["_cid"], "left")
    usable = ((F.col("_st") == "ACTIVE")
              & F.coalesce(business_date("ts") <= F.col("_last"), F.lit(False)))
    fired = F.array(
        F.when(F.col("amount") > ceiling, F.lit("AMOUNT_CEILING")),
        F.when(~F.coalesce(usable, F.lit(False)), F.lit("CARD_UNUSABLE")),
        F.when(F.col("_sum_day") > daily_limit, F.lit("DAILY_LIMIT")),
        F.when(F.col("_n_hour") > velocity_limit, F.lit("VELOCITY")))
    rule_ids = F.array_sort(F.filter(fired, lambda r: r.isNotNull()))
    out = scored.select("command_id", "card_id", rule_ids.alias("rule_ids"))
    n = F.size("rule_ids")
    hard = F.arrays_overlap("rule_ids", F.array(F.lit("AMOUNT_CEILING"), F.lit("CARD_UNUSABLE")))
    return out.select(
        "command_id", "card_id", "rule_ids", (n == 0).alias("approved"),
        F.when(n == 0, "APPROVE").when(hard, "DECLINE").otherwise("REVIEW").alias("decision"),
        F.least(n * 40, F.lit(100)).cast("int").alias("score"))

"""Runnable jobs: each takes a Spark session and the folder holding the network's
tables, and returns the job's result as a DataFrame (nothing is collected).

Jobs that persist their results (raw loads, validated tables, marts, streams) do so
below the session's shared checkpoint folder; see ``ledgerloom.session``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import catalog
from ledgerloom.functions.calendar import before_cutoff, business_date, day_bounds
from ledgerloom.functions.text import SUM_TYPE
from ledgerloom.operators import audits, crosschecks, lifecycle, marts, parties, record_audits, requests, settlement
from ledgerloom.operators import validation as V
from ledgerloom.operators.custom_rules import STRICT, Rule, rejected_by_rules
from ledgerloom.sources import landing, landing_text
from ledgerloom.sources.export import payment_lines, write_feed_files
from ledgerloom.sources.tables import read_table, stored


class Inputs:
    """Lazily read tables and validation passes of one job run."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._tables: dict[str, DataFrame] = {}
        self._parts: dict[str, V.SilverParts] = {}
        self._replayed: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    def feed(self, dataset: str) -> DataFrame:
        return self.table(catalog.FEED_TABLES[dataset])

    def feeds(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in catalog.FEED_TABLES.values()}

    def parts(self, dataset: str) -> V.SilverParts:
        if dataset not in self._parts:
            self._parts[dataset] = V.silver_parts(self.feed(dataset), dataset)
        return self._parts[dataset]

    def validated(self) -> Inputs:
        """With all feeds validated once, side by side, and their rows stored: for jobs that read several layers."""
        with ThreadPoolExecutor() as pool:
            parts = pool.map(lambda ds: V.silver_parts(self.feed(ds), ds, stored), catalog.DATASETS)
            self._parts = dict(zip(catalog.DATASETS, parts, strict=True))
        return self

    def silver(self, dataset: str) -> DataFrame:
        return self.parts(dataset).silver

    def quarantine(self, dataset: str) -> DataFrame:
        return V.quarantine_rows(self.parts(dataset).rejected, dataset)

    def replayed(self) -> DataFrame:
        if self._replayed is None:
            self._replayed = lifecycle.payment_lifecycle(
                self.table("payment_commands"), self.table("cards"), self.table("merchants"),
                self.table("terminals"))
        return self._replayed

    def verdicts(self) -> DataFrame:
        return lifecycle.verdict_rows(self.replayed())

    def states(self) -> DataFrame:
        return lifecycle.final_states(self.replayed())


# --- validated tables and quarantine -------------------------------------------------

def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated payments: one current row per payment id."""
    return Inputs(spark, data_dir).silver("payments")


def silver_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated ledger legs (the rows written when the balance gate passes)."""
    return Inputs(spark, data_dir).silver("ledger_entries")


def silver_clearing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated clearing records; fees must rebuild the gross exactly."""
    return Inputs(spark, data_dir).silver("clearing")


def silver_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated settlement lines, one per participant, type, date, currency, batch."""
    return Inputs(spark, data_dir).silver("settlement")


def quarantine_of(i: Inputs) -> DataFrame:
    return reduce(DataFrame.unionByName, map(i.quarantine, catalog.DATASETS))


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected feed row with reason and source, card numbers removed."""
    return quarantine_of(Inputs(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per feed and reason."""
    return (quarantine_records(spark, data_dir).groupBy("dataset", "reason")
            .agg(F.count(F.lit(1)).alias("rows")))


def silver_build(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                 datasets: Sequence[str] = catalog.DATASETS) -> DataFrame:
    """Writes the validated table and the quarantine of some or all feeds below ``warehouse`` (or a
    new folder) and reports what became of every row."""
    from ledgerloom.plans.layers import build_layers
    from ledgerloom.session import new_work_dir

    return build_layers(spark, Inputs(spark, data_dir).feeds(), warehouse or new_work_dir(spark, "warehouse"), datasets)


def custom_rule_validation(spark: SparkSession, data_dir: str, rules: Iterable[Rule] = STRICT) -> DataFrame:
    """Rows that pass the standard rules and fail the caller's, by default a stricter set."""
    return rejected_by_rules(Inputs(spark, data_dir).feeds(), rules)


def quarantine_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose latest news sits in quarantine."""
    i = Inputs(spark, data_dir)
    return reduce(DataFrame.unionByName, (crosschecks.quarantine_backlog(i.parts(ds).tagged, ds) for ds in catalog.DATASETS))


def journal_balance_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journals whose validated legs do not balance; empty means the ledger may load."""
    return V.journal_balance_gate(Inputs(spark, data_dir).silver("ledger_entries"))


# --- marts --------------------------------------------------------------------------

def merchant_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.merchant_revenue(Inputs(spark, data_dir).silver("clearing"))


def settlement_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.settlement_positions(Inputs(spark, data_dir).silver("settlement"))


def ledger_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.ledger_balance(Inputs(spark, data_dir).silver("ledger_entries"))


def reconciliation_of(i: Inputs) -> DataFrame:
    out = None
    for ds in catalog.DATASETS:
        p = i.parts(ds)
        part = marts.layer_reconciliation(ds, p.tagged, p.silver)
        out = part if out is None else out.unionByName(part)
    return out


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and money per feed and batch across landed, validated and quarantined."""
    return reconciliation_of(Inputs(spark, data_dir))


def feed_marts(i: Inputs) -> dict[str, DataFrame]:
    """The marts built from a single feed each, by the feed's name."""
    return {
        "clearing": marts.merchant_revenue(i.silver("clearing")),
        "settlement": marts.settlement_positions(i.silver("settlement")),
        "ledger_entries": marts.ledger_balance(i.silver("ledger_entries")),
    }


MART_NAMES = {"clearing": "merchant_revenue", "settlement": "settlement_positions", "ledger_entries": "ledger_balance"}


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each of the four marts built in one run."""
    i = Inputs(spark, data_dir).validated()
    built = {MART_NAMES[ds]: mart for ds, mart in feed_marts(i).items()} | {"reconciliation": reconciliation_of(i)}
    out = None
    for name, df in built.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("mart"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and exact sums per feed, layer and currency, with ledger debits and
    credits in every layer."""
    i = Inputs(spark, data_dir).validated()
    gold = feed_marts(i)
    out = None
    for ds in catalog.DATASETS:
        p = i.parts(ds)
        parts = [marts.control_totals_layer(ds, "bronze", p.tagged, typed=False),
                 marts.control_totals_layer(ds, "silver", p.silver, typed=True),
                 marts.control_totals_layer(ds, "quarantine", p.rejected, typed=False)]
        if ds in gold:
            parts.append(marts.control_totals_gold(ds, gold[ds]))
        for part in parts:
            out = part if out is None else out.unionByName(part)
    return out


def lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the feed marts that don't lead back to a loaded file."""
    i = Inputs(spark, data_dir)
    built = {MART_NAMES[ds]: mart for ds, mart in feed_marts(i).items()}
    return marts.lineage_audit(built, {MART_NAMES[ds]: i.feed(ds).select("source_file") for ds in MART_NAMES})


def gold_drillthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each revenue row against the validated clearing rows behind it."""
    clearing = Inputs(spark, data_dir).silver("clearing")
    return marts.gold_drillthrough(marts.merchant_revenue(clearing), clearing)


def top_merchants(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return marts.top_merchants(merchant_revenue(spark, data_dir), k)


def settlement_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.settlement_conservation(settlement_positions(spark, data_dir))


# --- back office --------------------------------------------------------------------

def fee_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlement.fee_split(Inputs(spark, data_dir).silver("payments"))


def clearing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return settlement.clearing_records(i.silver("payments"), i.table("cards"), i.table("merchants"))


def clearing_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlement.clearing_journals(Inputs(spark, data_dir).silver("clearing"))


def fee_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of clearing records that were charged otherwise than the fee schedule says."""
    return settlement.fee_audit(Inputs(spark, data_dir).silver("clearing"))


def settlement_journals(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Journals of the executed settlement lines, appended to those in ``ledger_dir`` (or a new
    folder). A line that was posted by an earlier run is not posted again."""
    from ledgerloom.session import new_work_dir
    from ledgerloom.sources.keyed import table_exists

    ledger_dir = ledger_dir or new_work_dir(spark, "settlement-journals")
    legs = settlement.settlement_journals(Inputs(spark, data_dir).silver("settlement"))
    new = legs
    if table_exists(spark, ledger_dir):
        new = legs.join(spark.read.schema(legs.schema).parquet(ledger_dir).select("settlement_id").distinct(), "settlement_id", "left_anti")
    new.select(legs.columns).write.mode("append").parquet(ledger_dir)
    return spark.read.schema(legs.schema).parquet(ledger_dir)


def net_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlement.net_settlement(Inputs(spark, data_dir).silver("clearing"))


def settlement_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    clean_lines = V.conform(i.parts("settlement").tagged.filter(F.col(V.REASON).isNull()),
                            "settlement")
    return settlement.settlement_exceptions(settlement.net_settlement(i.silver("clearing")),
                                            i.silver("settlement"), clean_lines)


def clearing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return settlement.clearing_coverage(i.silver("payments"), i.silver("clearing"))


def settlement_value_date(spark: SparkSession, data_dir: str,
                          holidays: tuple[str, ...] = settlement.DEFAULT_HOLIDAYS) -> DataFrame:
    return settlement.settlement_value_date(settlement_positions(spark, data_dir), holidays)


def post_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlement.post_journals(Inputs(spark, data_dir).silver("ledger_entries"))


def payment_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlement.payment_journals(Inputs(spark, data_dir).verdicts())


def normalize_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict and exact value of every payment row's amount text."""
    feed = Inputs(spark, data_dir).feed("payments")
    verdict = V.money_text_check(F.col("amount"), F.col("currency"))
    return feed.select("payment_id", "source_file", F.col("amount").alias("amount_text"),
                       "currency",
                       F.when(verdict == "OK", F.col("amount").try_cast("decimal(18,4)"))
                       .alias("money"), verdict.alias("verdict"))


def assign_business_date(spark: SparkSession, data_dir: str) -> DataFrame:
    cmds = lifecycle.distinct_commands(Inputs(spark, data_dir).table("payment_commands"))
    bd = business_date("ts")
    start, end = day_bounds(bd)
    return cmds.select("command_id", "ts", bd.alias("business_date"),
                       before_cutoff("ts").alias("before_cutoff"), start.alias("day_start"),
                       end.alias("day_end"))


# --- lifecycle ----------------------------------------------------------------------

def payment_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).verdicts().select(*lifecycle.VERDICT_COLUMNS)


def payment_final_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).states()


def authorize_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.authorize_decisions(Inputs(spark, data_dir).verdicts())


def apply_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.capture_results(Inputs(spark, data_dir).verdicts())


def apply_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.reversal_results(Inputs(spark, data_dir).verdicts())


def apply_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.refund_results(Inputs(spark, data_dir).verdicts())


def expiry_sweep(spark: SparkSession, data_dir: str,
                 as_of: datetime = lifecycle.DEFAULT_AS_OF) -> DataFrame:
    i = Inputs(spark, data_dir)
    return lifecycle.expiry_sweep(i.states(), i.table("cards"), as_of)


def available_balance(spark: SparkSession, data_dir: str,
                      as_of: datetime = lifecycle.DEFAULT_AS_OF) -> DataFrame:
    i = Inputs(spark, data_dir)
    return lifecycle.available_balance(i.table("accounts"), i.table("cards"), i.states(), as_of)


def card_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return parties.card_lifecycle(i.table("cards"), i.table("card_requests"))


def transition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.transition_audit(Inputs(spark, data_dir).feed("payments"))


# --- parties ------------------------------------------------------------------------

def onboard_cardholders(spark: SparkSession, data_dir: str) -> DataFrame:
    return parties.onboard_cardholders(Inputs(spark, data_dir).table("cardholders"))


def onboard_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return parties.onboard_accounts(i.table("accounts"), i.table("cardholders"))


def onboard_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return parties.onboard_terminals(i.table("terminals"), i.table("merchants"))


def onboard_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return parties.onboard_merchants(Inputs(spark, data_dir).table("merchants"))


def tokenize_cards(spark: SparkSession, data_dir: str,
                   secret: str = parties.DEFAULT_TOKEN_SECRET) -> DataFrame:
    i = Inputs(spark, data_dir)
    return parties.tokenize_cards(i.table("card_requests"), i.table("cards"), secret)


def card_usability(spark: SparkSession, data_dir: str,
                   on_date: date = parties.DEFAULT_ON_DATE) -> DataFrame:
    return parties.card_usability(Inputs(spark, data_dir).table("cards"), on_date)


def party_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return parties.party_portfolio(i.table("cardholders"), i.table("accounts"), i.table("cards"))


def merchant_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return parties.merchant_terminals(i.table("merchants"), i.table("terminals"))


# --- requests -----------------------------------------------------------------------

def idempotent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.idempotent_requests(Inputs(spark, data_dir).table("api_requests"))


def request_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.request_dedup(Inputs(spark, data_dir).table("api_requests"))


def risk_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return requests.risk_rules(i.table("payment_commands"), i.table("cards"))


# --- audits -------------------------------------------------------------------------

def party_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return audits.party_constraint_audit(i.table("cardholders"), i.table("accounts"),
                                         i.table("cards"), i.table("merchants"),
                                         i.table("terminals"))


def payment_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated payments that contradict themselves."""
    return record_audits.payment_audit(Inputs(spark, data_dir).silver("payments"))


def operation_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return record_audits.operation_audit(i.verdicts(), i.silver("ledger_entries"), i.table("audit_events"), i.table("api_requests"))


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    names = {t for rel in audits.ORPHAN_RELATIONS for t in (rel[0], rel[2])}
    return audits.orphan_audit({n: i.table(n) for n in names})


def uniqueness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return audits.uniqueness_audit(i.table("cardholders"), i.table("cards"), i.table("terminals"),
                                   i.table("payment_commands"), i.table("api_requests"))


def pan_leak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card numbers in validated tables and quarantine, counted by column."""
    i = Inputs(spark, data_dir).validated()
    outputs = {f"silver_{n}": i.silver(ds) for n, ds in
               (("payments", "payments"), ("ledger", "ledger_entries"), ("clearing", "clearing"),
                ("settlement", "settlement"))}
    outputs["quarantine_records"] = quarantine_of(i)
    return audits.pan_leak_scan(outputs)


def id_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.id_time_audit(Inputs(spark, data_dir).feed("payments"))


def append_only_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.append_only_audit(Inputs(spark, data_dir).feed("ledger_entries"))


def payment_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return audits.payment_trace(i.feed("payments"), i.table("payment_commands"),
                                i.feed("ledger_entries"), i.feed("clearing"))


def correlation_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return crosschecks.correlation_trace(i.feed("payments"), i.feed("ledger_entries"), i.feed("clearing"),
                                         i.table("audit_events"))


def audit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return crosschecks.audit_coverage(i.silver("ledger_entries"), i.table("audit_events"))


def payment_money_match(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return crosschecks.payment_money_match(i.silver("payments"), i.silver("ledger_entries"), i.silver("clearing"))


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return crosschecks.trial_balance(Inputs(spark, data_dir).silver("ledger_entries"))


# --- files --------------------------------------------------------------------------

def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landing_manifest(Inputs(spark, data_dir).feeds())


def file_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.file_contract_check(Inputs(spark, data_dir).feeds())


def late_file_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.late_file_flag(Inputs(spark, data_dir).feeds())


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.load_history(Inputs(spark, data_dir).feeds())


def contract_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the validated payments as contract CSV files into ``out_dir`` (or a new folder), and
    returns the line and file name of every payment."""
    from ledgerloom.session import new_work_dir

    work = new_work_dir(spark, "export")
    payment_lines(Inputs(spark, data_dir).silver("payments")).write.parquet(f"{work}/lines")
    lines = spark.read.parquet(f"{work}/lines")
    write_feed_files(spark, lines, out_dir or f"{work}/files")
    return lines


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header of every landed file against its dataset's columns."""
    return landing_text.header_drift(Inputs(spark, data_dir).table("landing_files"))


def landing_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the readable landed files as text fields."""
    return landing_text.landing_file_records(Inputs(spark, data_dir).table("landing_files")).drop("landed_at")


def landing_folder_run(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The nightly job over a folder of landed files; returns the reconciliation mart. Files that
    are already in ``warehouse`` are not loaded again; without one, a new folder is used. Raises,
    naming journals, when the ledger does not balance."""
    from ledgerloom.plans.nightly import run_nightly
    from ledgerloom.session import new_work_dir

    warehouse = warehouse or new_work_dir(spark, "landing-folder")
    feeds = landing_text.landed_feeds(Inputs(spark, data_dir).table("landing_files"))
    run_nightly(spark, feeds, warehouse, None, raise_on_failure=True)
    return spark.read.parquet(f"{warehouse}/gold/reconciliation")


# --- reporting ----------------------------------------------------------------------

def operations_dashboard_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily payments, approvals, declines, money moved and rejected rows per
    business date and currency."""
    i = Inputs(spark, data_dir)
    s = i.silver("payments")
    st = F.col("status")
    daily = s.groupBy("business_date", "currency").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("authorized_amount").isNotNull() & (st != "DECLINED")).alias("approved"),
        F.count_if(st == "DECLINED").alias("declined"),
        F.coalesce(F.sum("captured_amount"), F.lit(0)).cast(SUM_TYPE).alias("captured"),
        F.coalesce(F.sum("refunded_amount"), F.lit(0)).cast(SUM_TYPE).alias("refunded"))
    rejected = (i.parts("payments").rejected
                .groupBy(F.col("business_date").alias("_bd"), F.col("currency").alias("_cur"))
                .agg(F.count(F.lit(1)).alias("_q")))
    joined = daily.join(rejected, (F.date_format("business_date", "yyyy-MM-dd") == F.col("_bd"))
                        & (F.col("currency") == F.col("_cur")), "left")
    denom = F.col("approved") + F.col("declined")
    return joined.select(
        "business_date", "currency", "payments", "approved", "declined", "captured", "refunded",
        F.coalesce(F.col("_q"), F.lit(0)).cast("bigint").alias("quarantined"),
        F.when(denom > 0, F.col("approved").cast("double") / denom).alias("approval_rate"))


def analyst_payment_view(spark: SparkSession, data_dir: str,
                         merchant_ids: DataFrame | None = None) -> DataFrame:
    """Validated payments of the analyst's merchants only, masked, without tokens.

    ``merchant_ids`` (column merchant_id) is the analyst's entitlement; None means
    every merchant."""
    s = Inputs(spark, data_dir).silver("payments")
    if merchant_ids is not None:
        allowed = merchant_ids.select(F.col("merchant_id").alias("_m")).distinct()
        s = s.join(allowed, s["merchant_id"] == allowed["_m"], "left_semi")
    return s.select("payment_id", "merchant_id", "pan_masked", "card_scheme", "amount",
                    "currency", "status", "business_date")


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed feed files into a fresh raw store and report every file.

    Each feed table's distinct source_file is one landed file; nothing is loaded
    before, so every well-named file is LOADED or REFUSED. The store is written
    below the session's checkpoint folder."""
    from datetime import timezone

    from ledgerloom.session import new_work_dir
    import os

    work = new_work_dir(spark, "bronze")
    landed = {t: df.drop("ingested_at") for t, df in Inputs(spark, data_dir).feeds().items()}
    return landing.bronze_ingest(spark, landed, os.path.join(work, "raw"),
                                 datetime.now(timezone.utc), work)


def nightly_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole nightly job over the landed feed files, into a fresh warehouse below
    the session's checkpoint folder; returns the per-feed report."""
    from datetime import timezone

    from ledgerloom.plans.nightly import run_nightly
    from ledgerloom.session import new_work_dir

    landed = {t: df.drop("ingested_at") for t, df in Inputs(spark, data_dir).feeds().items()}
    return run_nightly(spark, landed, new_work_dir(spark, "nightly"), datetime.now(timezone.utc))


def silver_incremental_merge(spark: SparkSession, data_dir: str,
                             cut: datetime | None = None) -> DataFrame:
    """Validated payments built from the loads up to ``cut`` and then upserted one
    later load at a time; equal to the full rebuild."""
    from ledgerloom.plans.incremental import incremental_merge
    from ledgerloom.session import new_work_dir

    return incremental_merge(spark, Inputs(spark, data_dir).feed("payments"),
                             new_work_dir(spark, "incremental"), cut)


# --- streams ------------------------------------------------------------------------

def merchant_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue mart maintained by streaming the landed clearing rows."""
    from ledgerloom.session import new_work_dir
    from ledgerloom.streaming.common import table_stream
    from ledgerloom.streaming.revenue import merchant_revenue_stream as run

    return run(spark, table_stream(spark, data_dir, "clearing_feed"),
               new_work_dir(spark, "revenue-stream"))


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files loaded by streaming the four feeds into a fresh raw store."""
    import os

    from ledgerloom.session import new_work_dir
    from ledgerloom.streaming.common import table_stream
    from ledgerloom.streaming.ingest import ingest_stream as run

    work = new_work_dir(spark, "ingest-stream")
    landed = {t: table_stream(spark, data_dir, t) for t in catalog.FEED_TABLES.values()}
    return run(spark, landed, os.path.join(work, "raw"), work)


def payment_lifecycle_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Verdicts of the payment commands applied as a stream. Payments keep their state below
    ``work_dir``, where a later run goes on; without one, the run starts anew."""
    from ledgerloom.session import new_work_dir
    from ledgerloom.streaming.common import table_stream
    from ledgerloom.streaming.lifecycle import payment_lifecycle_stream as run

    i = Inputs(spark, data_dir)
    return run(table_stream(spark, data_dir, "payment_commands"), i.table("cards"), i.table("merchants"),
               i.table("terminals"), work_dir or new_work_dir(spark, "lifecycle-stream"))


def payment_event_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Domain events of the accepted state changes, appended as the streamed verdicts arrive."""
    from ledgerloom.session import new_work_dir
    from ledgerloom.streaming.common import folder_stream
    from ledgerloom.streaming.lifecycle import payment_event_stream as run

    work_dir = work_dir or new_work_dir(spark, "event-stream")
    verdicts = payment_lifecycle_stream(spark, data_dir, work_dir)
    return run(folder_stream(spark, f"{work_dir}/verdicts", verdicts), work_dir)


def request_dedup_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Requests passed by the streaming de-duplication (24-hour retention)."""
    from ledgerloom.session import new_work_dir
    from ledgerloom.streaming.common import table_stream
    from ledgerloom.streaming.dedup import request_dedup_stream as run

    return run(table_stream(spark, data_dir, "api_requests"), work_dir or new_work_dir(spark, "dedup-stream"))


def settlement_run(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Settlement decisions per batch from computed positions and reported lines. The batches in
    the run log in ``log_dir`` are not executed again; without one, a new log is begun."""
    from datetime import timezone

    from ledgerloom.plans.settlement_run import run_settlement
    from ledgerloom.session import new_work_dir

    i = Inputs(spark, data_dir)
    positions = settlement.net_settlement(i.silver("clearing"))
    return run_settlement(spark, positions, i.silver("settlement"),
                          log_dir or new_work_dir(spark, "settlement-run"), datetime.now(timezone.utc))


def bad_load_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger raw table now and as restored before its earliest load that
    leaves journals unbalanced."""
    from ledgerloom.plans.restore import restore_ledger

    return restore_ledger(Inputs(spark, data_dir).feed("ledger_entries"))

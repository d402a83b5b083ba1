"""ledgerloom: batch and streaming Spark jobs for a card-payment network's back office.

The package lands feed files, validates them into typed tables with a quarantine of
rejected rows, builds revenue, settlement and ledger marts with file lineage, and
replays the network's payment, card and idempotency rules as bulk DataFrame jobs.
Every job is a Spark plan over whole tables; money is always ``decimal(18,4)``.
"""

__all__ = ["catalog"]

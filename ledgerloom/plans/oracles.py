"""DuckDB SQL that states what some queries return, kept as ``sql/{query}.sql``
beside the jobs. Tests run each over the same tables (registered as views under
their names) and compare with the Spark job."""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def oracle_queries() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out

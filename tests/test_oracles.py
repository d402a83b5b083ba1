"""Each job with stated SQL equals DuckDB running that SQL over the same tables."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pytest

from ledgerloom.plans import jobs
from ledgerloom.plans.oracles import oracle_queries

ORACLES = oracle_queries()


def _norm(v):
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def _rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(sf001, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, sf001, duck, name):
    df = getattr(jobs, name)(spark, sf001)
    got = _rows(df.collect())
    cur = duck.execute(ORACLES[name])
    cols = [d[0] for d in cur.description]
    want = _rows(cur.fetchall())
    assert cols == df.columns
    assert len(got) == len(want)
    assert got == want

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, source string, kept string, size int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text) pairs, with two columns whose names the operators use themselves."""
    def make(*rows, source="s"):
        return spark.createDataFrame([(i, t, source, "x", 1) for i, t in rows], SCHEMA)
    return make

"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.session import new_work_dir


def stage(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet below the session's shared checkpoint folder and read back.
    Later steps then start from files that every executor can read, not from lineage."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Table access by name under a data directory, and table writes.

Tables are Parquet, one directory or file per table named ``{name}.parquet``.
Reads are lazy: Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import new_work_dir


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: tuple[str, ...] = ()) -> None:
    """Write a table as Parquet. Partitioned overwrites replace only the partitions
    present in ``df`` when the session uses dynamic partition overwrite."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once below the shared work folder and read back, for jobs that read it several times."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

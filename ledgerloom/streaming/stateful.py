"""Running streams whose state Spark keeps for each key."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def append_to_end(rows: DataFrame, work_dir: str, name: str) -> DataFrame:
    """Appends what a stream gives, up to the end of what is available, to a table below ``work_dir``
    and returns the whole table. Progress and state are kept there too, so a later run goes on from
    this one, and one that was stopped adds nothing twice."""
    spark = rows.sparkSession
    table = os.path.join(work_dir, name)
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKS_DB)
    try:
        query = (rows.writeStream.format("parquet").outputMode("append").option("path", table)
                 .option("checkpointLocation", checkpoint(work_dir, name)).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(PROVIDER, before)
    return spark.read.schema(rows.schema).parquet(table)


def checkpoint(work_dir: str, name: str) -> str:
    return os.path.join(work_dir, f"{name}-progress")


def kept_state(spark: SparkSession, work_dir: str, name: str, variable: str) -> DataFrame:
    """The keys and values of one state variable after the last run."""
    return (spark.read.format("statestore").option("path", checkpoint(work_dir, name))
            .option("stateVarName", variable).load())

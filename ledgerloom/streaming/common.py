"""Shared pieces of the streaming jobs.

Streaming jobs write each micro-batch's results into a folder named after its epoch
(``{table}/epoch=N``), overwriting it. A micro-batch replayed after a restart
therefore replaces its own output instead of adding to it, and readers of a table
see each epoch once. State carried between micro-batches is read from epochs before
the current one only, so a replay sees exactly what the first attempt saw.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of table ``name`` in ``data_dir``, which is one Parquet file or a folder of them."""
    path = os.path.join(data_dir, f"{name}.parquet")
    reader: DataStreamReader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table, fs = _fs(spark, path)
    if fs.getFileStatus(table).isDirectory():
        return reader.parquet(path)
    # A stream reads folders only, so a single file is picked from the one it lies in.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def folder_stream(spark: SparkSession, folder: str, like: DataFrame,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of every Parquet file in ``folder`` with ``like``'s schema."""
    reader = spark.readStream.schema(like.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def epochs(spark: SparkSession, root: str) -> list[int]:
    """Epoch numbers written below ``root``, ascending."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("epoch=") and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[len("epoch="):]))
    return sorted(out)


def epoch_path(root: str, epoch: int) -> str:
    return os.path.join(root, f"epoch={epoch}")


def write_epoch(df: DataFrame, root: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(epoch_path(root, epoch))


def read_epochs(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """All epochs below ``root`` (only those before ``before`` when given)."""
    chosen = [e for e in epochs(spark, root) if before is None or e < before]
    if not chosen:
        return None
    return spark.read.parquet(*[epoch_path(root, e) for e in chosen])


def latest_epoch(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    chosen = [e for e in epochs(spark, root) if before is None or e < before]
    if not chosen:
        return None
    return spark.read.parquet(epoch_path(root, chosen[-1]))


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

"""Feed files loaded continuously as they land, each exactly once.

Each feed's landed rows arrive as a file stream (a file is never split between
micro-batches). Every micro-batch runs the batch loader on the files it holds:
files already in the load log are skipped, files that contradict their names are
refused and never written, and the rest are appended to the same raw tables as the
batch load. The file source's checkpoint keeps the stream's progress; the raw
table's per-file partitions and the load log make a replayed micro-batch write
nothing twice.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources import landing, landing_text
from ledgerloom.streaming.common import run_to_end


def ingest_stream(spark: SparkSession, landed: dict[str, DataFrame], raw_root: str,
                  work_dir: str) -> DataFrame:
    """Run one stream per feed table (``landed`` maps a feed table name to its
    streaming landed rows) until the available files are loaded; return one row per
    loaded file: dataset, source_file, batch_id and rows written."""
    for table, stream in landed.items():
        def each(batch: DataFrame, epoch: int, table: str = table) -> None:
            if batch.isEmpty():
                return
            rows = batch.drop("ingested_at") if "ingested_at" in batch.columns else batch
            landing.bronze_ingest(batch.sparkSession, {table: rows}, raw_root,
                                  datetime.now(timezone.utc),
                                  os.path.join(work_dir, "runs", table, str(epoch)))

        query = (stream.writeStream.foreachBatch(each)
                 .option("checkpointLocation", os.path.join(work_dir, "checkpoint", table))
                 .trigger(availableNow=True).start())
        run_to_end(query)
    return loaded_files(spark, raw_root)


def loaded_files(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every file in the load log: dataset, source_file, batch_id and rows written."""
    log = landing.read_load_log(spark, raw_root)
    if log is None:
        return spark.createDataFrame([], "dataset string, source_file string, batch_id string, "
                                         "rows_written bigint")
    return (log.groupBy("dataset", "source_file", "batch_id")
            .agg(F.max("rows").cast("bigint").alias("rows_written")))


def ingest_folder(spark: SparkSession, folder: str, raw_root: str, work_dir: str) -> DataFrame:
    """Load the CSV files that are new in ``folder`` into the raw store and return all loaded files.

    Each file arrives whole, so one that contradicts its name is refused before any of its rows is
    written. Rows keep the time at which their file landed. A later run takes up only what has
    landed since, and one that was stopped loads nothing twice."""
    def each(batch: DataFrame, epoch: int) -> None:
        landing.bronze_ingest(batch.sparkSession, landing_text.landed_feeds(batch), raw_root, None,
                              os.path.join(work_dir, "runs", str(epoch)))

    run_to_end(landing_text.folder_files(spark, folder, stream=True).writeStream.foreachBatch(each)
               .option("checkpointLocation", os.path.join(work_dir, "checkpoint")).trigger(availableNow=True).start())
    return loaded_files(spark, raw_root)

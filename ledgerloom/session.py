"""Session settings and the shared work folder.

Jobs that persist intermediate tables (raw store, streaming checkpoints, merged
tables) write below the folder the cluster names in ``spark.checkpoint.dir``. It is
read from the session and never invented here, because a machine-local folder
would not survive the loss of an executor on a cluster.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "ledgerloom", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured for these jobs: UTC, AQE with skew handling, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is configured."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder shared by the cluster")
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job, below the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"ledgerloom-{label}-{uuid.uuid4().hex}")

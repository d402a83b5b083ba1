"""Tables keyed by a UUID v7 id, updated in place one batch at a time.

A keyed table is partitioned by ``_id_day``: the UTC day embedded in the row's UUID
v7 key (null for other keys). The partition depends on the key alone, so a key's
row never moves between partitions, and recent keys land in recent partitions.

An upsert rewrites only the partitions of the keys it touches. The new contents of
those partitions are staged first, then swapped in with dynamic partition
overwrite, so no job reads and overwrites the same files. Upserting the same rows
twice gives the same table, so an upsert interrupted between staging and swap is
repaired by running it again.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ledgerloom.functions.calendar import local_date
from ledgerloom.functions.ids import uuid_v7_time

PART = "_id_day"


def id_day(key: Column) -> Column:
    return local_date(uuid_v7_time(key), offset_hours=0)


def write_partitions(df: DataFrame, path: str, key: str, columns: list[str]) -> None:
    (df.select(*columns).withColumn(PART, id_day(F.col(key)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PART).parquet(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


@dataclass
class Upserted:
    """What an upsert changed: the stored rows of the touched keys before, and the
    rows of those keys after (both staged, so they do not change afterwards)."""

    before: DataFrame
    after: DataFrame


def upsert(spark: SparkSession, incoming: DataFrame, table_path: str, key: str,
           columns: list[str], resolve: Callable[[DataFrame], DataFrame],
           staging_root: str, run: str | None = None) -> Upserted:
    """Upsert ``incoming`` rows into the table at ``table_path``.

    ``resolve`` turns the stored and incoming rows of the touched keys into the rows
    to keep (one per key). A missing table is created. An upsert that is repeated under
    the same ``run`` name reports what the table held before its first attempt."""
    stage = os.path.join(staging_root, run or uuid.uuid4().hex)
    incoming_path = os.path.join(stage, "incoming")
    incoming.select(*columns).write.mode("overwrite").parquet(incoming_path)
    new = spark.read.schema(incoming.select(*columns).schema).parquet(incoming_path)
    stored = StructType([*new.schema, StructField(PART, DateType())])  # a table without rows has no files to tell
    keys = new.select(F.col(key).alias("_k"), id_day(F.col(key)).alias("_p")).distinct()
    if table_exists(spark, table_path):
        current = spark.read.schema(stored).parquet(table_path)
        days = keys.select(F.col("_p").alias(PART)).distinct()
        affected = current.join(days, current[PART].eqNullSafe(days[PART]), "left_semi")
        before = affected.join(keys, affected[key] == keys["_k"], "left_semi").select(*columns)
        untouched = affected.join(keys, affected[key] == keys["_k"], "left_anti").select(*columns)
    else:
        before = new.limit(0)
        untouched = new.limit(0)
    before_path = os.path.join(stage, "before")
    if not table_exists(spark, os.path.join(before_path, "_SUCCESS")):
        before.write.mode("overwrite").parquet(before_path)
    before = spark.read.schema(new.schema).parquet(before_path)
    after_path = os.path.join(stage, "after")
    resolve(before.unionByName(new)).select(*columns).write.mode("overwrite").parquet(after_path)
    after = spark.read.schema(new.schema).parquet(after_path)
    staged = os.path.join(stage, "partitions")
    write_partitions(untouched.unionByName(after), staged, key, columns)
    write_partitions(spark.read.schema(stored).parquet(staged), table_path, key, columns)
    return Upserted(before=before, after=after)


def read_keyed(spark: SparkSession, table_path: str, columns: list[str],
               schema: StructType | None = None) -> DataFrame:
    """The table's rows; with ``schema``, also of a table that has had none so far."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path).select(*columns)

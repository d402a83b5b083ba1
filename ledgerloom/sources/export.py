"""Render validated payments back into contract feed files.

Each row becomes one CSV line: contract column order, empty field for null, UTC
``Z`` timestamps, ISO dates, money at the currency's minor units, and RFC 4180
quoting for fields holding a comma, quote, CR or LF. Files are written one per
name, header first, lines ordered by payment id; a file is one batch of one day,
so each is written by a single task.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import catalog
from ledgerloom.functions.calendar import utc_text


def _money_text(amount: Column, currency: Column) -> Column:
    by_units: dict[int, list[str]] = {}
    for code, units in catalog.CURRENCY_MINOR_UNITS.items():
        by_units.setdefault(units, []).append(code)
    expr = None
    for units, codes in sorted(by_units.items()):
        text = amount.cast(f"decimal(18,{units})").cast("string")
        expr = F.when(currency.isin(*codes), text) if expr is None else \
            expr.when(currency.isin(*codes), text)
    return expr.otherwise(amount.cast("string"))


def _quote(text: Column) -> Column:
    needs = text.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))) \
        .otherwise(text)


def field_text(name: str, kind: str | None) -> Column:
    c = F.col(name)
    if kind == "money":
        t = _money_text(c, F.col("currency"))
    elif kind == "timestamp":
        t = utc_text(c)
    elif kind == "date":
        t = F.date_format(c, "yyyy-MM-dd")
    else:
        t = c.cast("string")
    return F.coalesce(_quote(t), F.lit(""))


def payment_lines(silver_payments: DataFrame) -> DataFrame:
    """(payment_id, file_name, line) for every validated payment."""
    types = catalog.FEED_TYPES["payments"]
    fields = [field_text(n, types.get(n)) for n in catalog.FEED_COLUMNS["payments"]]
    file_name = F.concat(F.lit("payments_"), F.date_format("business_date", "yyyy-MM-dd"),
                         F.lit("_"), F.col("batch_id"), F.lit("_v1.csv"))
    return silver_payments.select("payment_id", file_name.alias("file_name"),
                                  F.concat_ws(",", *fields).alias("line"))


def write_feed_files(spark: SparkSession, lines: DataFrame, out_dir: str,
                     dataset: str = "payments") -> list[str]:
    """Write one UTF-8 CSV file per ``file_name`` into ``out_dir`` (LF line ends,
    header first, lines ordered by the first column). Returns the file names.

    Spark writes each file's lines from one task into a folder named after the
    file; the single part file is then moved to the final name with the Hadoop file
    system of ``out_dir``."""
    header = ",".join(catalog.FEED_COLUMNS[dataset])
    names = lines.select("file_name").distinct()
    heads = names.select("file_name", F.lit(0).alias("_o"), F.lit("").alias("_k"),
                         F.lit(header).alias("line"))
    body = lines.select("file_name", F.lit(1).alias("_o"),
                        F.col(lines.columns[0]).alias("_k"), "line")
    staged = os.path.join(out_dir, f"_staging-{uuid.uuid4().hex}")
    (heads.unionByName(body).repartition("file_name")
     .sortWithinPartitions("file_name", "_o", "_k")
     .select("file_name", "line")
     .write.mode("errorifexists").option("lineSep", "\n").partitionBy("file_name").text(staged))
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(staged)
    fs = root.getFileSystem(conf)
    written = []
    for status in fs.listStatus(root):
        folder = status.getPath()
        name = folder.getName()
        if not name.startswith("file_name="):
            continue
        target_name = jvm.java.net.URLDecoder.decode(name[len("file_name="):], "UTF-8")
        parts = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file for {target_name}, found {len(parts)}")
        target = jvm.org.apache.hadoop.fs.Path(out_dir, target_name)
        if fs.exists(target):
            raise FileExistsError(f"{target_name} already exists in {out_dir}")
        fs.rename(parts[0], target)
        written.append(target_name)
    fs.delete(root, True)
    return sorted(written)

"""Landed CSV files as rows: one row holds a file's name and its whole text.

Files are cut into records and fields with regular expressions inside Spark, so quoted
fields may hold commas, quotes and line ends, and each record keeps its place in the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import catalog
from ledgerloom.sources.landing import parse_file_name, schema_drift

#: Text and quoted parts in turn; only a file cut off inside quotes ends in an open part.
_RECORD = r'[^"\n]*+(?:"[^"]*+"[^"\n]*+)*+(?:"[^"]*+\z)?\n?'
_FIELD = r',([^",]*+(?:"[^"]*+"[^",]*+)*+(?:"[^"]*+\z)?)'


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``(source_file, bytes, landed_at)`` of every file in a folder, with the parts of its name. No
    file is opened."""
    files = spark.read.format("binaryFile").load(folder).select(
        F.regexp_extract("path", "[^/]*$", 0).alias("source_file"), F.col("length").alias("bytes"),
        F.col("modificationTime").alias("landed_at"))
    return files.select("*", *(part.alias(name) for name, part in parse_file_name(F.col("source_file")).items()))


def folder_files(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """``(file_name, landed_at, content)`` of every file in a folder; as a stream, of those that are new."""
    reader = spark.readStream if stream else spark.read
    return reader.text(folder, wholetext=True).select(F.col("_metadata.file_name").alias("file_name"),
                                      F.col("_metadata.file_modification_time").alias("landed_at"),
                                      F.col("value").alias("content"))


def header_drift(files: DataFrame) -> DataFrame:
    """How the header of each of ``files(file_name, content)`` differs from its dataset's columns."""
    return schema_drift(files.select(F.col("file_name").alias("source_file"),
                                     F.substring_index("content", "\n", 1).alias("header")))


def _unquoted(field: Column) -> Column:
    """A field's text without enclosing quotes; null when nothing is left."""
    inner = F.replace(F.regexp_replace(field, r'^"|"\z', ""), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))


def landing_file_records(files: DataFrame) -> DataFrame:
    """The records of ``files(file_name, landed_at, content)`` that have a well-formed name and a
    readable header, numbered from 1 after the header.

    ``fields`` follows the dataset's columns. ``rescued`` keeps the text of a record with
    fewer or more fields than that. Empty lines are no records."""
    name = F.col("source_file")
    columns = F.create_map(*[x for d, cols in catalog.FEED_COLUMNS.items()
                             for x in (F.lit(d), F.array(*map(F.lit, cols)))])
    readable = header_drift(files).where("classification != 'BREAKING'").select("source_file")
    named = (files.withColumnRenamed("file_name", "source_file").join(readable, "source_file", "left_semi")
             .where(parse_file_name(name)["well_formed"])
             .select("source_file", "landed_at", "content", parse_file_name(name)["dataset"].alias("dataset")))
    records = F.transform(F.regexp_extract_all("content", F.lit(_RECORD), F.lit(0)),
                          lambda r: F.regexp_replace(r, r"\n\z", ""))
    rows = (named.select("source_file", "landed_at", "dataset",
                         F.posexplode(F.filter(records, lambda r: r != "")).alias("record_no", "record"))
            .where("record_no > 0")
            .withColumn("parts", F.regexp_extract_all(F.concat(F.lit(","), "record"), F.lit(_FIELD), F.lit(1)))
            .withColumn("columns", columns[F.col("dataset")]))
    return rows.select(
        "source_file", F.col("record_no").cast("long").alias("record_no"), "dataset",
        F.transform("columns", lambda _, i: _unquoted(F.get("parts", i))).alias("fields"),
        F.when(F.size("parts") != F.size("columns"), F.col("record")).alias("rescued"), "landed_at")


def landed_feeds(files: DataFrame) -> dict[str, DataFrame]:
    """The records of ``files`` as the landed rows of each feed table."""
    records = landing_file_records(files)
    return {table: records.where(F.col("dataset") == dataset).select(
                *[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(catalog.FEED_COLUMNS[dataset])],
                F.col("rescued").alias("_rescued_data"), "source_file", F.col("landed_at").alias("ingested_at"))
            for dataset, table in catalog.FEED_TABLES.items()}

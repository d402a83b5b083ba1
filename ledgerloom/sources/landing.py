"""Landing files and the append-only raw ("bronze") store.

A landed feed file is named ``{dataset}_{YYYY-MM-DD}_B{YYYYMMDD}{nnn}_v{n}.csv``.
Files are checked against their names as whole files before anything is written,
loaded once (a file already in the load log is skipped), and appended to the raw
table of their feed with one ``ingested_at`` per run.

Raw tables are partitioned by ``source_file`` and written with dynamic partition
overwrite, and the load log is appended last. A run that stops between the two is
repaired by running it again: rewriting a file's partition adds no rows.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import catalog
from ledgerloom.sources.keyed import table_exists

FILE_NAME_PATTERN = (r"^(payments|ledger_entries|clearing|settlement)_([0-9]{4}-[0-9]{2}-[0-9]{2})"
                     r"_(B([0-9]{8})[0-9]{3})_v([0-9]+)\.csv\z")
DATASET_BY_TABLE = {t: d for d, t in catalog.FEED_TABLES.items()}


def parse_file_name(name: Column) -> dict[str, Column]:
    """Dataset, file date, batch id, version and batch date of a well-formed name;
    all null otherwise (both dates must be real calendar dates)."""
    def g(i: int) -> Column:
        return F.regexp_extract(name, FILE_NAME_PATTERN, i)

    matches = F.coalesce(name.rlike(FILE_NAME_PATTERN), F.lit(False))
    file_date = F.when(matches, F.try_to_date(g(2), "yyyy-MM-dd"))
    batch_date = F.when(matches, F.try_to_date(g(4), "yyyyMMdd"))
    version = F.when(matches, g(5).try_cast("int"))
    ok = matches & file_date.isNotNull() & batch_date.isNotNull() & version.isNotNull()
    return {
        "dataset": F.when(ok, g(1)),
        "file_date": F.when(ok, file_date),
        "batch_id": F.when(ok, g(3)),
        "version": F.when(ok, version),
        "batch_date": F.when(ok, batch_date),
        "well_formed": ok,
    }


def landing_manifest(feed_tables: dict[str, DataFrame]) -> DataFrame:
    """One row per feed table and distinct source file, with the parts of its name
    and its row count; files are never merged across feed tables."""
    out = None
    for table, df in feed_tables.items():
        files = df.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
        parts = parse_file_name(F.col("source_file"))
        part = files.select(F.lit(table).alias("feed_table"), "source_file",
                            *[parts[k].alias(k) for k in
                              ("dataset", "file_date", "batch_id", "version", "batch_date",
                               "well_formed")], "rows")
        out = part if out is None else out.unionByName(part)
    return out


def _stack(feed_tables: dict[str, DataFrame], cols: list[str]) -> DataFrame:
    out = None
    for df in feed_tables.values():
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def file_contract_check(feed_tables: dict[str, DataFrame]) -> DataFrame:
    """ACCEPT or REFUSE each well-named file: any row whose batch id differs from the
    name's, or whose schema version is not exactly '1', refuses the whole file. Null
    values pass, so a truncated row does not refuse its file."""
    rows = _stack(feed_tables, ["source_file", "batch_id", "schema_version"])
    name_batch = parse_file_name(F.col("source_file"))["batch_id"]
    per = (rows.filter(parse_file_name(F.col("source_file"))["well_formed"])
           .groupBy("source_file").agg(
               F.count(F.lit(1)).alias("rows"),
               F.count_if(F.col("batch_id").isNotNull() & (F.col("batch_id") != name_batch))
               .alias("bad_batch_rows"),
               F.count_if(F.col("schema_version").isNotNull() & (F.col("schema_version") != "1"))
               .alias("bad_version_rows")))
    verdict = F.when((F.col("bad_batch_rows") > 0) | (F.col("bad_version_rows") > 0), "REFUSE") \
        .otherwise("ACCEPT")
    return per.withColumn("verdict", verdict)


def late_file_flag(feed_tables: dict[str, DataFrame]) -> DataFrame:
    """Files dated before the date in their batch id, assigned to the later date."""
    files = _stack(feed_tables, ["source_file"]).distinct()
    p = parse_file_name(F.col("source_file"))
    return (files.filter(p["well_formed"])
            .select("source_file", p["file_date"].alias("file_date"),
                    p["batch_date"].alias("batch_date"))
            .select("source_file", "file_date", "batch_date",
                    (F.col("file_date") < F.col("batch_date")).alias("is_late"),
                    F.greatest("file_date", "batch_date").alias("assigned_date")))


def dataset_prefix(name: Column) -> Column:
    """The dataset a file name starts with, or null."""
    return F.when(name.rlike(r"^(payments|ledger_entries|clearing|settlement)_"),
                  F.regexp_extract(name, r"^(payments|ledger_entries|clearing|settlement)_", 1))


def load_history(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (file, ingested_at) load in the raw store, with the batch ids it
    carried and how many times that file was loaded."""
    rows = _stack(raw_tables, ["source_file", "ingested_at", "batch_id"])
    loads = rows.groupBy("source_file", "ingested_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_set("batch_id")).alias("batch_ids"))
    w = Window.partitionBy("source_file")
    return loads.select(dataset_prefix(F.col("source_file")).alias("dataset"), "source_file",
                        "ingested_at", "rows", "batch_ids",
                        F.count(F.lit(1)).over(w).alias("loads_of_file"))


def raw_schema(dataset: str) -> T.StructType:
    """All-text schema of a feed file, with the column that keeps unparsable lines."""
    return T.StructType([T.StructField(c, T.StringType()) for c in catalog.FEED_COLUMNS[dataset]]
                        + [T.StructField("_rescued_data", T.StringType())])


def read_landing_csv(spark: SparkSession, paths: list[str], dataset: str,
                     multiline: bool = False) -> DataFrame:
    """Read feed CSV files with the fixed all-text schema. A row with too few or too
    many fields is kept, with its raw line in ``_rescued_data``. Quoted fields follow
    RFC 4180 (doubled quotes); ``multiline`` allows quoted newlines but makes each
    file one split."""
    df = (spark.read.schema(raw_schema(dataset))
          .option("header", True).option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", "_rescued_data")
          .option("escape", '"').option("multiLine", multiline)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("nullValue", "").option("emptyValue", "")
          .csv(paths))
    return df.select(*df.columns, F.col("_metadata.file_name").alias("source_file"))


def ingest_report(landed: dict[str, DataFrame], loaded_names: DataFrame | None) -> DataFrame:
    """Status of every well-named landed file: SKIPPED (already loaded), REFUSED
    (contradicts its name) or LOADED, with its rows and rows written."""
    check = file_contract_check(landed)
    p = parse_file_name(F.col("source_file"))
    report = check.select("source_file", p["dataset"].alias("dataset"),
                          p["batch_id"].alias("batch_id"), "rows", "verdict")
    if loaded_names is not None:
        seen = loaded_names.select(F.col("source_file").alias("_seen")).distinct()
        report = report.join(seen, report["source_file"] == seen["_seen"], "left")
        skipped = F.col("_seen").isNotNull()
    else:
        skipped = F.lit(False)
    status = F.when(skipped, "SKIPPED").when(F.col("verdict") == "REFUSE", "REFUSED") \
        .otherwise("LOADED")
    return report.select("dataset", "source_file", "batch_id", status.alias("status"), "rows",
                         F.when(status == "LOADED", F.col("rows")).otherwise(F.lit(0))
                         .cast("bigint").alias("rows_written"))


def raw_table_path(raw_root: str, table: str) -> str:
    return os.path.join(raw_root, table)


def load_log_path(raw_root: str) -> str:
    return os.path.join(raw_root, "_load_log")


def read_load_log(spark: SparkSession, raw_root: str) -> DataFrame | None:
    path = load_log_path(raw_root)
    return spark.read.parquet(path) if table_exists(spark, path) else None


def bronze_ingest(spark: SparkSession, landed: dict[str, DataFrame], raw_root: str,
                  ingested_at: datetime | None, work_dir: str,
                  loaded_names: DataFrame | None = None) -> DataFrame:
    """Load landed files into the raw store exactly once and report every file.

    ``landed`` maps a feed table name to its landed rows (text columns plus
    ``_rescued_data`` and ``source_file``). The report is computed and written to
    ``work_dir`` before any raw row is, so every file is checked before any is
    loaded and the report does not change once the store grows. Files already in
    the load log (or in ``loaded_names``) are skipped. Without ``ingested_at`` rows keep
    the time that they carry themselves."""
    log = read_load_log(spark, raw_root)
    seen = loaded_names
    if log is not None:
        logged = log.select("source_file")
        seen = logged if seen is None else seen.select("source_file").unionByName(logged)
    report_path = os.path.join(work_dir, "ingest_report")
    ingest_report(landed, seen).write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    loaded = report.filter(F.col("status") == "LOADED").select(F.col("source_file").alias("_f"))
    stamp = F.lit(ingested_at).cast("timestamp") if ingested_at else F.col("ingested_at")
    for table, df in landed.items():
        dataset = DATASET_BY_TABLE[table]
        cols = list(catalog.FEED_COLUMNS[dataset]) + ["_rescued_data"]
        # Rows are written by the tasks that read them: a very large file's splits
        # each add their own part file to the file's partition, in parallel.
        rows = (df.join(loaded, df["source_file"] == loaded["_f"], "left_semi")
                .select(*cols, stamp.alias("ingested_at"), "source_file"))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_file").parquet(raw_table_path(raw_root, table)))
    (report.filter(F.col("status") == "LOADED")
     .select("dataset", "source_file", "batch_id", "rows",
             (stamp if ingested_at else F.current_timestamp()).alias("ingested_at"))
     .write.mode("append").parquet(load_log_path(raw_root)))
    return report


def read_raw_tables(spark: SparkSession, raw_root: str) -> dict[str, DataFrame]:
    """The raw tables of the store, with every landed column as text."""
    out = {}
    for dataset, table in catalog.FEED_TABLES.items():
        path = raw_table_path(raw_root, table)
        try:
            df = spark.read.parquet(path)
        except Exception:
            continue
        cols = list(catalog.FEED_COLUMNS[dataset]) + ["_rescued_data", "source_file", "ingested_at"]
        out[table] = df.select(*cols)
    return out


HEADER_CLASSES = ("EXACT", "TRAILING_COLUMN_ADDED", "BREAKING")


def classify_header(header: Column, dataset: Column) -> dict[str, Column]:
    """Compare a file's header with its dataset's contract columns: EXACT, a trailing
    column added (still readable), or BREAKING (removed, renamed or reordered)."""
    expected = F.col("_expected")
    got = F.split(header, ",")
    n = F.size(expected)
    prefix_ok = F.slice(got, 1, n) == expected
    cls = (F.when(got == expected, "EXACT")
           .when((F.size(got) > n) & prefix_ok, "TRAILING_COLUMN_ADDED")
           .otherwise("BREAKING"))
    return {
        "classification": cls,
        "missing_columns": F.array_except(expected, got),
        "extra_columns": F.array_except(got, expected),
    }


def schema_drift(headers: DataFrame) -> DataFrame:
    """Classify ``headers`` (source_file, header) against the contract columns of
    the dataset named by each file."""
    expected = F.create_map(*[x for d, cols in catalog.FEED_COLUMNS.items()
                              for x in (F.lit(d), F.array(*[F.lit(c) for c in cols]))])
    ds = dataset_prefix(F.col("source_file"))
    df = headers.select("source_file", "header", ds.alias("dataset"),
                        expected[ds].alias("_expected"))
    parts = classify_header(F.col("header"), F.col("dataset"))
    cls = F.when(F.col("_expected").isNull(), F.lit("UNKNOWN_DATASET")) \
        .otherwise(parts["classification"])
    return df.select("source_file", "dataset", "header", cls.alias("classification"),
                     parts["missing_columns"].alias("missing_columns"),
                     parts["extra_columns"].alias("extra_columns"))


def file_headers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """First line of each text file. Only the first split of each file holds its
    header; within a split, line order is kept, so the header is the split's
    smallest generated row id."""
    lines = (spark.read.text(paths)
             .select(F.col("_metadata.file_name").alias("source_file"),
                     F.col("_metadata.file_block_start").alias("_start"), "value")
             .filter(F.col("_start") == 0)
             .withColumn("_row", F.monotonically_increasing_id()))
    first = lines.groupBy("source_file").agg(F.min(F.struct("_row", "value")).alias("_f"))
    return first.select("source_file", F.col("_f.value").alias("header"))

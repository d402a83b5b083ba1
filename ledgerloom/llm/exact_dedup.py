"""Exact de-duplication that no hot text can slow down.

Copies are merged in three steps. Each task first merges the copies it holds itself
(Spark's map-side aggregation). The rest is spread over salts, so that the copies of one
text meet in many tasks, each of which finds its own winner; the few salt winners then
meet globally. All three steps group by the whole normalised text beside its digest, so
two texts are one only if every character agrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import without_spaces

SALTS = 64


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     normalise=without_spaces, salts: int = SALTS) -> DataFrame:
    """One row per input row: the id, the id that stays for its group, and the group's size.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the
    normalised text). The longest original text stays, then the smallest id.

    Ids are integers. A null text counts as empty, and empty texts equal each other. A row
    with a null id can only stay if its whole group has none. Rows that repeat an id and a
    text are copies of each other and all marked as kept if their id is. An empty table
    gives an empty result. Other columns are not read, so their names don't matter.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = (docs.select(F.col(id_col).cast("long").alias("doc_id"), normalise(text).alias("content"),
                        F.length(text).alias("chars"))
            .withColumn("text_sha256", F.sha2("content", 256))
            .withColumn("check", F.xxhash64("content"))
            .withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int")))
    key = ["text_sha256", "check"]

    by_salt = (rows.groupBy(*key, "content", "salt")
               .agg(F.max_by("doc_id", _rank(F.col("chars"), F.col("doc_id"))).alias("keep_id"),
                    F.max(_rank(F.col("chars"), F.col("doc_id"))).alias("rank"),
                    F.count(F.lit(1)).alias("size")))
    groups = (by_salt.groupBy(*key, "content")
              .agg(F.max_by("keep_id", "rank").alias("keep_id"), F.sum("size").alias("group_size"),
                   F.collect_set("salt").alias("salts"))
              .select(*key, "keep_id", "group_size", F.explode("salts").alias("salt")))
    return (rows.drop("content", "chars").join(groups, [*key, "salt"])
            .select("doc_id", "keep_id", "group_size",
                    F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
                    "text_sha256"))


def _rank(chars: Column, doc_id: Column) -> Column:
    """Orders the rows of a group by length, then smallest id, as one fixed-width number,
    which lets Spark merge rows in a hash table instead of sorting whole texts."""
    smallest_first = F.coalesce(doc_id, F.lit(2**63 - 1)).cast("decimal(19,0)")
    return chars.cast("decimal(10,0)") * F.lit("1" + 20 * "0").cast("decimal(21,0)") - smallest_first

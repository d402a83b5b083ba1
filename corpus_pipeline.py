"""From raw documents to token shards for training.

Toxic documents go first, then all but one of each group of near-duplicates, then documents
that quote benchmarks. The sources of what is left are mixed, so that a large one does not
drown the others, and the mix is written as token ids. Each stage works on all that the one
before it kept, read back from shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.decontaminate import benchmark_hits
from ledgerloom.llm.mixing import mixture
from ledgerloom.llm.near_dedup import near_duplicate_groups
from ledgerloom.llm.queries import TOXIC, archived_tokens, table, toxicity_model
from ledgerloom.llm.staging import stage
from ledgerloom.llm.toxicity import toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones does not take for toxic."""
    return docs.where(toxicity(toxicity_model(spark, sf_dir))("text") < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and all that have none. Rows without an id stay."""
    return docs.join(near_duplicate_groups(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the ``benchmark`` table. Rows without an id stay."""
    found = benchmark_hits(docs, table(spark, sf_dir, "benchmark")).where("hits is not null")
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once, and those of small sources again as often as the mix reads them."""
    return mixture(docs).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place, length and checksum of each document in the token shards."""
    return archived_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the result describes the shards."""
    docs = table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs

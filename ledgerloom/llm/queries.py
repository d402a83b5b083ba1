"""The corpus operators applied to whole tables, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontaminate import CHANGES, benchmark_hits
from ledgerloom.llm.exact_dedup import duplicate_groups
from ledgerloom.llm.license_scan import license_notices
from ledgerloom.llm.line_dedup import without_common_lines
from ledgerloom.llm.mixing import mixture
from ledgerloom.llm.near_dedup import near_duplicate_groups
from ledgerloom.llm.ranked_search import ranked_documents
from ledgerloom.llm.staging import stage
from ledgerloom.llm.token_archive import read_token_archive, write_token_archive
from ledgerloom.llm.token_counts import token_counts
from ledgerloom.llm.toxicity import ToxicityModel, choose_examples, learn_toxicity, toxicity
from ledgerloom.llm.vector_search import nearest_vectors
from ledgerloom.session import new_work_dir

#: Tokens that fit into one training context.
CONTEXT_TOKENS = 4096
#: Score from which a document counts as toxic.
TOXIC = 0.5


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are equal but for white space, and which one of each group stays."""
    return duplicate_groups(table(spark, data_dir, "documents"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document once lines found in several documents are dropped."""
    return (without_common_lines(table(spark, data_dir, "documents"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds one training context."""
    return (token_counts(table(spark, data_dir, "documents"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents written as token shards, and what reading the shards back gives."""
    return archived_tokens(table(spark, data_dir, "documents"))


def archived_tokens(docs: DataFrame) -> DataFrame:
    """Place, length and checksum of each document in a new archive of ``docs``."""
    path = new_work_dir(docs.sparkSession, "tokens")
    write_token_archive(docs, path)
    return (read_token_archive(docs.sparkSession, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and in which items;
    and how many items it holds with few words changed, exact ones included."""
    found = benchmark_hits(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), changes=CHANGES)
    items = F.array_sort(F.transform(F.coalesce("items", F.array().cast("array<long>")), lambda i: i.cast("string")))
    hit = F.coalesce(F.size("hits"), F.lit(0)).cast("long")
    return found.select("doc_id", "n_words", F.greatest(hit, F.lit(0)).alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        F.col("hits").isNotNull().alias("contaminated"),
                        F.coalesce(F.array_size("near_items"), F.lit(0)).cast("long").alias("n_near_items"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses each document names, by phrase and by notice."""
    found = license_notices(table(spark, data_dir, "documents"))
    places = F.coalesce("phrases", F.array().cast("array<struct<label:string,place:bigint>>"))
    notices = F.coalesce("notices", F.array().cast("array<struct<label:string,share:double>>"))
    found = found.select("doc_id", "n_words", places.alias("places"), notices.alias("notices"))

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.place").alias("first_word"), F.array_max("places.place").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "notices.label")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))


def held_out(doc_id):
    """Whether a document's label is kept from learning, to measure models by: one in five is."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Learned from the labelled documents that are not held out."""
    labels = table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    # The chosen labels are few, so Spark can bring them to the texts instead of moving those.
    chosen = stage(choose_examples(labels.select(F.col("doc_id").alias("id"), "toxic")), "labels")
    texts = table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return learn_toxicity(texts.join(chosen, "id"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to be labelled toxic."""
    score = toxicity(toxicity_model(spark, data_dir))
    return (table(spark, data_dir, "documents")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a training run reads in which epoch, and where, so that small sources count for more."""
    return (mixture(table(spark, data_dir, "documents"))
            .select("doc_id", "source", F.col("_epoch").alias("epoch"), F.col("_position").alias("position")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return ranked_documents(table(spark, data_dir, "benchmark"), table(spark, data_dir, "documents"), most=10)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), "vec_id % 50 = 0", most=5)

"""Token counts without moving a single word between machines.

SentencePiece never joins pieces across the start of a word, so a text has as many tokens
as its words have together. Word lengths come from two tiers: a compact table of the
words that are frequent in the whole corpus, broadcast to every task, and a cache in each
Python worker that the tokenizer fills with the words the table lacks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: Words of the broadcast table at most.
FREQUENT_WORDS = 4096
#: Words that a worker's cache holds before it starts afresh, and letters of the longest that it keeps.
CACHED_WORDS, CACHED_LETTERS = 2_000_000, 64

#: A word with the blanks before it, or the blanks that end a text.
SPACED_WORD = re.compile(r" +[^ ]*")


class WordLengths(dict):
    """Tokens per word, as met after one blank. Unknown words are encoded once."""

    def __init__(self, tokenizer: SentencePieceProcessor, frequent: dict[str, int]):
        blank_at_end = len(tokenizer.encode("a ")) - len(tokenizer.encode("a"))
        self.tokenizer, self.frequent = tokenizer, frequent | {"": blank_at_end}
        super().__init__(self.frequent)

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
            self.update(self.frequent)
        n = len(self.tokenizer.encode(word))
        if len(word) <= CACHED_LETTERS:
            self[word] = n
        return n

    def count(self, text: str) -> int:
        if not text:
            return 0
        if "▁" in text:  # stands for a blank inside the tokenizer
            text = text.replace("▁", " ")
        words = text.split(" ")
        if "" in words:  # blanks in a row are tokens of their own or join the next word
            words = [w[1:] for w in SPACED_WORD.findall(" " + text)]
        return sum(map(self.__getitem__, words))


def token_counts(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` of every row of ``docs``, in any order.

    ``model_file`` is a SentencePiece BPE model (default: piece_bpe_32k.model in the folder
    TOKENIZER_DIR names); only the calling process needs to see it. Counts are those of the
    library's own ``encode`` of the whole text. Null texts count as empty and have no tokens.
    Ids are passed through whatever they are, repeated or null; an empty table gives an
    empty result, and other columns are not read.
    """
    spark = docs.sparkSession
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    tokenizer = SentencePieceProcessor(model_proto=model)
    if not splits_at_words(tokenizer):
        raise ValueError("this model has pieces that span words")
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    frequent = {w: len(tokenizer.encode(w)) for w in frequent_words(spark, docs)}
    shared = spark.sparkContext.broadcast((model, frequent))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proto, table = shared.value
        lengths = WordLengths(SentencePieceProcessor(model_proto=proto), table)
        for batch in batches:
            n = [lengths.count(t) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text")
            .mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long"))


def splits_at_words(tokenizer: SentencePieceProcessor) -> bool:
    """Whether no piece goes on after the end of a word, and blanks are kept as they are."""
    pieces = (tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size()))
    return (all("▁" not in p.lstrip("▁") for p in pieces)
            and tokenizer.encode("a  b ", out_type=str) == ["▁a", "▁", "▁b", "▁"])


def frequent_words(spark: SparkSession, docs: DataFrame, most: int = FREQUENT_WORDS) -> list[str]:
    """About the ``most`` most frequent words of all texts, from mergeable sketches: tasks send
    a sketch each, first to one of a few mergers, and no words are shuffled."""
    words = docs.select(F.explode(F.split("text", " ")).alias("word"), (F.spark_partition_id() % 32).alias("part"))
    sketches = words.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(word, {4 * most})").alias("sketch"))
    row = (sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {4 * most})").alias("sketch"))
           .select(F.expr(f"approx_top_k_estimate(sketch, {most})").alias("top")).first())
    return [x["item"] for x in row["top"] if x["item"]] if row else []

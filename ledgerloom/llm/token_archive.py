"""Token ids of a corpus as compressed, searchable shards.

Documents are tokenised in id order, each shard by one task. A shard is one Parquet file
of segments; a segment holds a quarter of a million tokens or more as a wavelet matrix beside the ids and
lengths of its documents. Spark writes and reads the files, so lost tasks are simply
repeated and any storage that Spark knows will do.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.wavelet import WaveletMatrix

SEGMENT_TOKENS = 1 << 18
#: Words that a worker's cache holds before it starts afresh, and letters of the longest that it keeps.
CACHED_WORDS, CACHED_LETTERS = 1_000_000, 64
END_OF_DOCUMENT = 0

#: A blank that always starts a new word: no white space next to it.
WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")
_LETTERS, _SIGNS = "A-Za-zÀ-ÖØ-öø-ſ", r"!-&(-/:-@\[-`{-~"
#: Runs that the byte-level pattern keeps apart whatever stands around them.
PLAIN_RUNS = re.compile(rf"[{_LETTERS}]+|[0-9]+|[{_SIGNS}]+|\n")
PLAIN = re.compile(rf"(?:[{_LETTERS}0-9{_SIGNS}]|\n(?!\n|\Z))+")
#: What most words are: a run of letters, often with signs after it.
COMMON = re.compile(rf"([{_LETTERS}]+)([{_SIGNS}]*)")

SEGMENT_SCHEMA = ("shard int, start long, n_tokens long, bits int, doc_ids array<long>, "
                  "lengths array<long>, planes binary")
Batches = Iterator[pa.RecordBatch]


class WordTokens(dict):
    """Token ids, as packed integers, of words that follow one blank. Byte-level BPE never
    merges across the start of a word, so a text's ids are those of its words in a row."""

    def __init__(self, tokenizer: Tokenizer, code: str):
        super().__init__()
        self.tokenizer, self.model, self.code, self.runs = tokenizer, tokenizer.model, code, {}
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = (b for b in range(256) if b not in plain)
        # The printable stand-in that byte-level vocabularies write for each byte.
        self.signs = {b: b for b in plain} | {b: 256 + k for k, b in enumerate(others)}

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self._library(text)
        first, *rest = text.split(" ")
        try:
            if first[-1:].isspace():
                raise WhiteSpaceRun
            return self._word(first, "") + b"".join(map(self.__getitem__, rest))
        except WhiteSpaceRun:
            first, *rest = WORD_BREAK.split(text)
            return self._word(first, "") + b"".join(self.get(w) or self._word(w, " ") for w in rest)

    def __missing__(self, word: str) -> bytes:
        common = COMMON.fullmatch(word)
        if common:
            letters, signs = " " + common[1], common[2]
            ids = self.runs.get(letters) or self._run(letters)
            if signs:
                ids += self.runs.get(signs) or self._run(signs)
        elif not word or word[0].isspace() or word[-1].isspace():
            raise WhiteSpaceRun
        else:
            ids = self._word(word, " ")
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= CACHED_LETTERS:
            self[word] = ids
        return ids

    def _word(self, word: str, blank: str) -> bytes:
        if not PLAIN.fullmatch(word):
            return self._library(blank + word)
        first, *rest = PLAIN_RUNS.findall(word)
        return b"".join([self.runs.get(run) or self._run(run) for run in (blank + first, *rest)])

    def _run(self, run: str) -> bytes:
        signs = run.replace(" ", "Ġ") if run.isascii() and "\n" not in run else (
            run.encode().decode("latin-1").translate(self.signs))
        ids = array(self.code, [t.id for t in self.model.tokenize(signs)]).tobytes()
        if len(self.runs) >= CACHED_WORDS:
            self.runs.clear()
        if len(run) <= CACHED_LETTERS:
            self.runs[run] = ids
        return ids

    def _library(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class WhiteSpaceRun(Exception):
    """A blank stands next to other white space, so it need not start a word."""


@lru_cache(maxsize=1)
def word_tokens(model: str, code: str) -> WordTokens:
    """The words of a tokenizer file's text. A Python worker keeps them from one shard to the next,
    so it reads the file once and tokenises only words that none of its shards had."""
    return WordTokens(Tokenizer.from_str(model), code)


def write_token_archive(docs: DataFrame, path: str, tokenizer_file: str | None = None,
                        id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenise ``docs`` in id order into the new folder ``path``.

    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library (default:
    byte_bpe_50k.json in the folder TOKENIZER_DIR names); only the calling process needs to see
    it. Each document ends with id 0. Ids of documents are integers; null ids come first, and rows
    that repeat an id stand in an order that their texts decide. A null text has only the end id.
    An empty table gives an archive without segments; other columns are not read.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(file, encoding="utf-8") as f:
        model = f.read()
    bits = max(1, (Tokenizer.from_str(model).get_vocab_size() - 1).bit_length())
    shared = docs.sparkSession.sparkContext.broadcast(model)
    order = ["doc_id", F.xxhash64("text")]
    (docs.select(F.col(id_col).cast("long").alias("doc_id"),
                 F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(_segments(shared, bits), SEGMENT_SCHEMA)
     .write.option("compression", "zstd").parquet(path))


def read_token_archive(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` per document: its place in the whole sequence, and its
    ids as little-endian unsigned 32-bit integers, the end id included."""
    return _placed_segments(spark, path).mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary")


def count_tokens(spark: SparkSession, path: str, tokens: Sequence[int]) -> DataFrame:
    """``(token, n)`` for each of ``tokens`` that the archive holds, counted without decoding it."""
    return (_placed_segments(spark, path).mapInArrow(_counts(sorted(set(tokens))), "token long, n long")
            .groupBy("token").agg(F.sum("n").alias("n")))


def find_tokens(spark: SparkSession, path: str, tokens: Sequence[int]) -> DataFrame:
    """``(token, doc_id, place)`` of every occurrence of ``tokens``, found without decoding the archive.

    Places count from the start of the whole sequence. Each takes some hundred steps to find, which suits
    rare tokens; for frequent ones, reading the documents is faster."""
    return _placed_segments(spark, path).mapInArrow(_places(sorted(set(tokens))), "token long, doc_id long, place long")


def _placed_segments(spark: SparkSession, path: str) -> DataFrame:
    """Stored segments, with ``start`` counted from the start of the whole sequence."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row per shard, so the running total is over as many rows as there are files.
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    offsets = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("offset"))
    return (segments.join(F.broadcast(offsets), "shard")
            .select((F.col("start") + F.col("offset")).alias("start"), "n_tokens", "bits", "doc_ids", "lengths", "planes"))


def _segments(shared, bits: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        code = "H" if bits <= 16 else "I"
        words, end = word_tokens(shared.value, code), array(code, [END_OF_DOCUMENT])
        width, end = end.itemsize, end.tobytes()
        shard, start = TaskContext.get().partitionId(), 0
        ids, parts, held = [], [], 0

        def segment() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(parts), f"u{width}")
            lengths = [len(p) // width for p in parts]
            row = {"shard": shard, "start": start, "n_tokens": len(tokens), "bits": bits, "doc_ids": ids,
                   "lengths": lengths, "planes": WaveletMatrix.encode(tokens, bits).to_bytes()}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("shard", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("bits", pa.int32()),
                ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("planes", pa.binary())]))

        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids.append(doc_id)
                parts.append(words.encode(text) + end)
                held += len(parts[-1]) // width
                if held >= SEGMENT_TOKENS:
                    yield segment()
                    start, held, ids, parts = start + held, 0, [], []
        if ids:
            yield segment()
    return run


def _documents(batches: Batches) -> Batches:
    for batch in batches:
        for start, size, bits, doc_ids, lengths, planes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            tokens = WaveletMatrix.from_bytes(planes, size, bits).decode().astype("<u4")
            ends = np.cumsum(lengths)
            offsets = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32).tobytes())
            ids = pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, pa.py_buffer(tokens.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(start + ends - lengths), pa.array(lengths, pa.int64()), ids],
                ["doc_id", "start", "n_tokens", "ids"])


def _counts(tokens: list[int]) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for _, size, bits, _, _, planes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                matrix = WaveletMatrix.from_bytes(planes, size, bits)
                found = [(token, n) for token in tokens if (n := matrix.count(token))]
                yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(2)], ["token", "n"])
    return run


def _places(tokens: list[int]) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for start, size, bits, doc_ids, lengths, planes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                matrix, ends = WaveletMatrix.from_bytes(planes, size, bits), np.cumsum(lengths)
                for token in tokens:
                    places = np.array([matrix.find(token, k) for k in range(matrix.count(token))], np.int64)
                    holders = [doc_ids[i] for i in np.searchsorted(ends, places, side="right")]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([token] * len(places), pa.int64()), pa.array(holders, pa.int64()), pa.array(places + start)],
                        ["token", "doc_id", "place"])
    return run

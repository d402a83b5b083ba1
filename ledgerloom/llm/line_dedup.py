"""Dropping lines that several documents share.

Every document gives each of its normalised lines once, as a 128-bit hash. Counting the
documents of each hash is a plain aggregation, which Spark combines before the shuffle,
so a line that a third of all documents hold costs no more than others. Documents then
learn which of their hashes go, and are put together again from the lines that stay.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest


def without_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_docs: int = 2, min_chars: int = 10) -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)``: one row per input row, without shared lines.

    Lines end at LF. They are compared with outer ASCII white space stripped and A-Z in lower
    case. A line of ``min_chars`` or more characters that ``min_docs`` or more documents hold
    stays only in the one with the smallest id, there in all its places.

    Ids are integers. A null or empty text is one empty line. Rows that repeat an id count as
    one document. Rows without an id keep all their lines and don't count as documents. An
    empty table gives an empty result; other columns are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    held = docs.where("doc_id is not null").mapInArrow(_line_hashes(min_chars), "doc_id long, line binary")
    # Two documents hold a line exactly if its smallest and largest holder differ.
    shared = F.min("doc_id") < F.max("doc_id") if min_docs == 2 else F.count_distinct("doc_id") >= min_docs
    common = (held.groupBy("line").agg(F.min("doc_id").alias("holder"), shared.alias("shared"))
              .where("shared").select("line", "holder"))
    dropped = (held.join(common, "line").where("doc_id <> holder")
               .groupBy("doc_id").agg(F.collect_set("line").alias("dropped")))
    return (docs.join(dropped, "doc_id", "left")
            .mapInArrow(_kept_lines, "doc_id long, text string, n_lines long, n_dropped long"))


def line_hash(line: bytes) -> bytes:
    """Of a line with outer ASCII white space stripped and A-Z in lower case."""
    return xxh3_128_digest(line.strip().lower())


def _characters(line: bytes) -> int:
    return len(line) if line.isascii() else len(line.decode())


def _line_hashes(min_chars: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = [], []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = {line_hash(line) for line in text.encode().split(b"\n")
                         if len(line) >= min_chars and _characters(line.strip()) >= min_chars}
                ids += [doc_id] * len(found)
                hashes += found
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(hashes, pa.binary())],
                                             ["doc_id", "line"])
    return run


def _kept_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, n_lines, n_dropped = [], [], []
        for text, dropped in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
            lines = kept = text.encode().split(b"\n")
            if dropped:
                gone = set(dropped)
                kept = [line for line in lines if line_hash(line) not in gone]
                text = b"\n".join(kept).decode()
            texts.append(text)
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()),
             pa.array(n_dropped, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])

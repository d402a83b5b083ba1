"""Exact search for the vectors with the highest inner products.

Vectors are held in blocks that know the highest and lowest value of each component. Summed over
the components, these bound what any vector of a block can score for a query. Each query reads the
blocks from the highest bound down and stops once a bound falls below its worst result so far
(Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning", 2024).
All queries that open a block are scored in one matrix product.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.staging import stage
from ledgerloom.session import new_work_dir

#: Queries that are answered in one pass over all vectors.
PASS_QUERIES = 20_000
#: Vectors of a block, and blocks whose bounds are put in order together.
BLOCK, BLOCKS = 64, 256
#: Components are rounded down to so many steps a unit.
STEPS = 256

Batches = Iterator[pa.RecordBatch]


def nearest_vectors(vectors: DataFrame, is_query: str, most: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``most`` best other vectors of each query, from rank 1 on.

    ``vectors`` needs ``vec_id`` (a whole number) and ``embedding`` (an array of numbers); other columns
    are not read. Queries are the rows for which the SQL condition ``is_query`` on ``vec_id`` holds.
    Components are scaled to whole numbers, scores are their exact inner products, and equal ones are
    ranked by ``vec_id``, the smallest first. A vector isn't compared with those of its own id.

    Rows with a null id, vector or component and those with an infinite or undefined component take no
    part. Short vectors count as if filled up with zeros. Scores beyond 64 bits end in an error. An
    empty table, or one without queries, gives no rows.

    All vectors are read once for about every ``PASS_QUERIES`` queries.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        "vec_id is not null and embedding is not null"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    whole = stage(vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x * STEPS)).alias("vector")), "vectors")
    size = whole.agg(F.max(F.size("vector")), F.count(F.when(F.expr(is_query), 1))).first()
    path = new_work_dir(spark, "nearest")
    spark.createDataFrame([], FOUND).write.parquet(path)
    for queries in _passes(whole.where(is_query), size[1]):
        whole.mapInArrow(_search(*_matrix(queries, size[0]), most), FOUND).write.mode("append").parquet(path)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (spark.read.schema(FOUND).parquet(path).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score"))


FOUND = "query_id long, vec_id long, score long"


def _passes(queries: DataFrame, count: int) -> Iterator[pa.Table]:
    """The queries in parts of about equal size, each small enough to go to every task."""
    passes = math.ceil(count / PASS_QUERIES)
    for number in range(passes):
        yield queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).toArrow()


def _matrix(rows: pa.Table | pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids, and vectors as rows of ``width`` whole numbers."""
    lists = rows.column(1).combine_chunks() if isinstance(rows, pa.Table) else rows.column(1)
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(int)
    matrix = np.zeros((len(lengths), width), np.int64)
    at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    matrix[np.repeat(np.arange(len(lengths)), lengths), at] = lists.flatten().to_numpy(zero_copy_only=False)
    return rows.column(0).to_numpy(), matrix


def alike_first(matrix: np.ndarray) -> np.ndarray:
    """An order in which vectors with the same signs in fixed directions are neighbours, so that blocks are narrow."""
    directions = np.random.default_rng(0).standard_normal((matrix.shape[1], 16))
    return np.argsort((matrix @ directions > 0) @ (1 << np.arange(16)), kind="stable")


def exact_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers. Floating point is exact, and faster, up to 2**53."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if largest >= 2**63:
        raise OverflowError("these vectors are too long for scores of 64 bits")
    if largest < 2**53:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


class Nearest:
    """The best vectors of each query so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, most: int) -> None:
        self.ids, self.queries, self.most = ids, queries, most
        self.found: list[list[tuple[int, int]]] = [[] for _ in ids]
        self.least = np.full(len(ids), np.iinfo(np.int64).min)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> int:
        """Adds the vectors that belong to the best, and gives the number of (query, block) pairs that were scored."""
        order = alike_first(vectors)
        blocks = [order[at:at + BLOCK] for at in range(0, len(order), BLOCK)]
        highest = np.stack([vectors[b].max(axis=0) for b in blocks])
        lowest = np.stack([vectors[b].min(axis=0) for b in blocks])
        bounds = (exact_products(np.maximum(self.queries, 0), highest)
                  + exact_products(np.minimum(self.queries, 0), lowest))
        ahead, scored = np.argsort(-bounds, axis=1), 0
        asking = np.arange(len(self.ids))
        for turn in range(len(blocks)):
            asking = asking[bounds[asking, ahead[asking, turn]] >= self.least[asking]]
            if not len(asking):
                break
            scored += len(asking)
            chosen = ahead[asking, turn]
            by_block = np.argsort(chosen, kind="stable")
            cuts = np.flatnonzero(np.diff(chosen[by_block])) + 1
            for part in np.split(by_block, cuts):
                block = blocks[chosen[part[0]]]
                self._add(asking[part], ids[block], exact_products(self.queries[asking[part]], vectors[block]))
        return scored

    def _add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        new = (scores >= self.least[queries, None]) & (ids != self.ids[queries, None])
        for row in np.flatnonzero(new.any(axis=1)):
            query, columns = queries[row], np.flatnonzero(new[row])
            found = self.found[query] + list(zip((-scores[row, columns]).tolist(), ids[columns].tolist()))
            self.found[query] = sorted(found)[:self.most]
            if len(self.found[query]) == self.most:
                self.least[query] = -self.found[query][-1][0]


def _search(ids: np.ndarray, queries: np.ndarray, most: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        best = Nearest(ids, queries, most)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK * BLOCKS):
                best.search(*_matrix(batch.slice(start, BLOCK * BLOCKS), queries.shape[1]))
        rows = [(int(query), vec, -score) for query, own in zip(ids, best.found) for score, vec in own]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(3)],
                                         ["query_id", "vec_id", "score"])
    return run

"""Ranked search for the documents that share the most telling words with a query.

A document is a sparse vector with a value for each query word in it, a query is one that counts
its words, and the score is their inner product. Documents are searched in balls: a tree halves a
batch of them again and again, and each of its nodes knows a centre and a radius around all its
documents. No document in a ball scores more than the centre does plus radius times length of the
query, so each query opens the most promising balls first and leaves out those that cannot reach
its worst result so far (Ram and Gray, "Maximum Inner-Product Search Using Cone Trees", 2012).
Bounds are rounded upward and scores are whole numbers, so results are exact.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.staging import stage

#: Words of the queries that are looked for in one pass over the documents.
PASS_WORDS = 50_000
#: Documents and values of one tree, and documents of a leaf.
TREE_DOCS, TREE_VALUES, LEAF_DOCS = 1024, 8_000_000, 64
#: Weight in percent of a document's length against the average.
LENGTH_PERCENT = 75

_LETTERS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
Batches = Iterator[pa.RecordBatch]


def terms(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8: runs of ASCII letters, digits and anything beyond ASCII; A-Z in lower case."""
    return (text or "").encode().translate(_LETTERS).split()


def ranked_documents(queries: DataFrame, docs: DataFrame, most: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``most`` best documents of each query, from rank 1 on.

    ``queries`` needs ``item_id`` and ``text``, ``docs`` needs ``doc_id`` and ``text``; ids are whole
    numbers and other columns are not read. A word counts for more the fewer documents hold it, and
    for less the longer a document is. Equal scores are ranked by ``doc_id``, the smallest first.
    Documents that share no word with a query don't answer it; null and empty texts have no words.
    Every row is a query or a document of its own, also where ids repeat. Empty tables give no rows.

    Documents are read once for about every ``PASS_WORDS`` words of the queries.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    queries = queries.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    letters = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = math.ceil(letters / 5 / PASS_WORDS)
    found = spark.createDataFrame([], "query long, item_id long, doc_id long, score long")
    for number in range(passes):
        asked = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        found = found.union(_found(docs, [(q.item_id, terms(q.text)) for q in asked], number, most))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .select("item_id", "rank", "doc_id", "score"))


def _found(docs: DataFrame, queries: list[tuple[int, list[bytes]]], number: int, most: int) -> DataFrame:
    """Best documents of each partition for a bounded list of queries."""
    places = {term: at for at, term in enumerate(sorted({t for _, words in queries for t in words}))}
    vectors = stage(docs.mapInArrow(_vectors(places), "doc_id long, n_terms long, terms array<int>, times array<int>")
                    .where("n_terms > 0"), "term-vectors")
    size = vectors.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    held = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * size[0] + 2) / (2 * held.get(at, 0) + 1))) for at in places.values()],
                       np.int64)
    asked = [(np.array([places[t] for t in counted], int), np.array([*counted.values()], np.int64))
             for counted in (Counter(words) for _, words in queries)]
    search = _search(asked, weights, size[0], size[1], most)
    names = docs.sparkSession.createDataFrame(
        [(at, number * 2**32 + at, item) for at, (item, _) in enumerate(queries)], "asked int, query long, item_id long")
    return (vectors.mapInArrow(search, "asked int, doc_id long, score long")
            .join(F.broadcast(names), "asked").select("query", "item_id", "doc_id", "score"))


def _vectors(places: dict[bytes, int]) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            lengths, found = [], []
            for text in batch.column(1).to_pylist():
                words = terms(text)
                lengths.append(len(words))
                found.append(Counter(at for at in map(places.get, words) if at is not None))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array([[*f] for f in found], pa.list_(pa.int32())),
                 pa.array([[*f.values()] for f in found], pa.list_(pa.int32()))], ["doc_id", "n_terms", "terms", "times"])
    return run


@dataclass
class Ball:
    """Documents (rows of a matrix) around a centre. ``parts`` are the numbers of two balls that share
    them; if there are none, ``values`` has a column for each document."""

    docs: np.ndarray
    centre: np.ndarray
    radius: float
    parts: tuple[int, ...] = ()
    values: np.ndarray | None = None


def ball_tree(values: np.ndarray, leaf: int = LEAF_DOCS) -> list[Ball]:
    """Balls around the rows of ``values``, the first around all of them. Few values are other than 0,
    and only those are read for a centre or a distance."""
    rows, at = np.nonzero(values)
    held = values[rows, at].astype(np.float64)
    squares = np.bincount(rows, held**2, len(values))

    def distances(docs: np.ndarray, own: np.ndarray, point: np.ndarray) -> np.ndarray:
        """From ``docs``, whose values are ``own``, to a point: never less than they are, after all rounding."""
        both = squares[docs] + point @ point
        apart = both - 2 * np.bincount(rows[own], held[own] * point[at[own]], len(values))[docs]
        return np.sqrt(np.maximum(apart, 0) + 1e-9 * both)

    balls: list[Ball] = []
    ahead = [(np.arange(len(values)), np.arange(len(rows)), None)]
    while ahead:
        docs, own, parent = ahead.pop()
        centre = np.bincount(at[own], held[own], values.shape[1]) / len(docs)
        apart = distances(docs, own, centre)
        if parent:
            parent.parts += (len(balls),)
        balls.append(ball := Ball(docs, centre, float(apart.max())))
        if len(docs) <= leaf:
            ball.values = np.ascontiguousarray(values[docs].T)
            continue
        from_one = distances(docs, own, values[docs[apart.argmax()]].astype(np.float64))
        from_other = distances(docs, own, values[docs[from_one.argmax()]].astype(np.float64))
        # Each side gets the half that is nearer to it, so that trees stay shallow whatever the documents.
        order = docs[np.argsort(from_one - from_other, kind="stable")]
        near = np.zeros(len(values), bool)
        near[order[:len(docs) // 2]] = True
        ahead += [(order[:len(docs) // 2], own[near[rows[own]]], ball), (order[len(docs) // 2:], own[~near[rows[own]]], ball)]
    return balls


class Best:
    """The highest scores so far; equal ones by the smaller document id."""

    def __init__(self, most: int) -> None:
        self.most, self.found = most, []

    @property
    def least(self) -> int:
        """What a document has to score to be added, if its id is small enough."""
        return -self.found[-1][0] if len(self.found) == self.most else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        new = scores >= self.least
        if new.any():
            self.found = heapq.nsmallest(self.most, [*self.found, *zip((-scores[new]).tolist(), docs[new].tolist())])


def search_balls(balls: list[Ball], ids: np.ndarray, queries: list[tuple[np.ndarray, np.ndarray]],
                 best: list[Best]) -> int:
    """Adds what the balls hold to the ``best`` of each query, and gives the number of leaves that were read."""
    centres, radii = np.stack([b.centre for b in balls]), np.array([b.radius for b in balls])
    leaves = 0
    for (at, times), own in zip(queries, best, strict=True):
        if not len(at):
            continue
        bounds = (centres[:, at] @ times + radii * np.linalg.norm(times)) * (1 + 1e-9) + 1
        ahead = [(-bounds[0], 0)]
        while ahead and -ahead[0][0] >= own.least:
            ball = balls[heapq.heappop(ahead)[1]]
            if ball.parts:
                for part in ball.parts:
                    heapq.heappush(ahead, (-bounds[part], part))
            else:
                leaves += 1
                own.add(times @ ball.values[at], ids[ball.docs])
    return leaves


def _search(asked: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int,
            most: int) -> Callable[[Batches], Batches]:
    tree_docs = max(LEAF_DOCS, min(TREE_DOCS, TREE_VALUES // max(len(weights), 1)))

    def run(batches: Batches) -> Batches:
        best = [Best(most) for _ in asked]
        for batch in batches:
            for start in range(0, batch.num_rows, tree_docs):
                part = batch.slice(start, tree_docs)
                lists, times = part.column(2), part.column(3).flatten().to_numpy().astype(np.int64)
                rows = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
                at = lists.flatten().to_numpy()
                long = 100 - LENGTH_PERCENT + LENGTH_PERCENT * part.column(1).to_numpy() * n_docs // n_terms
                values = np.zeros((part.num_rows, len(weights)), np.int64)
                values[rows, at] = weights[at] * (1_000_000_000 * times // (1000 * times + 8 * long[rows]))
                search_balls(ball_tree(values), part.column(0).to_numpy(), asked, best)
        found = [(q, doc, -score) for q, own in enumerate(best) for score, doc in own.found]
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[k] for f in found], kind) for k, kind in enumerate((pa.int32(), pa.int64(), pa.int64()))],
            ["asked", "doc_id", "score"])
    return run

"""Ranked word search and vector search against scores of all pairs."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm import ranked_search, vector_search
from ledgerloom.llm.ranked_search import Best, ball_tree, ranked_documents, search_balls
from ledgerloom.llm.vector_search import Nearest, nearest_vectors

VECTORS = "vec_id long, embedding array<double>, score string, vector int"


def plain_ranks(queries, docs, most):
    """Scores of all documents for all queries."""
    def words(text):
        return re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(i, Counter(words(t))) for i, t in docs if words(t)]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    rows = []
    for item, text in queries:
        scores = []
        for doc, counts in held:
            m = 25 + 75 * sum(counts.values()) * n // total
            score = 0
            for word in words(text):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(word in c for _, c in held) + 1)))
                score += weight * (10**9 * counts[word] // (1000 * counts[word] + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)]
    return sorted(rows)


def test_ranked_documents_equal_plain_scores(spark, make_docs, monkeypatch):
    random = np.random.default_rng(5)
    vocabulary = [f"w{k}" for k in range(60)] + ["Über", "ÉCOLE", "x-y", "123"]
    docs = [(k, " ".join(random.choice(vocabulary, random.integers(1, 80)))) for k in range(300)]
    docs += [(300 + k, docs[7][1]) for k in range(40)] + [(400, None), (401, ""), (402, "?! \n"), (403, "w1 " * 100_000)]
    queries = [(k, " ".join(random.choice(vocabulary, 12))) for k in range(20)]
    queries += [(50, "w3 W3 w3"), (51, None), (52, ""), (53, "absent"), (54, docs[7][1])]
    asked = spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, doc_id int")
    want = plain_ranks(queries, docs, 4)
    assert sorted(map(tuple, ranked_documents(asked, make_docs(*docs), 4).collect())) == want
    monkeypatch.setattr(ranked_search, "PASS_WORDS", 40)
    assert sorted(map(tuple, ranked_documents(asked, make_docs(*docs), 4).collect())) == want
    assert ranked_documents(asked, make_docs(), 4).collect() == []
    assert ranked_documents(asked.limit(0), make_docs(*docs), 4).collect() == []


def test_balls_leave_out_documents_that_cannot_be_among_the_best():
    random = np.random.default_rng(1)
    centres = random.integers(0, 1000, (16, 50)) * (random.random((16, 50)) < 0.2) * 1000
    values = np.repeat(centres, 64, axis=0) + random.integers(0, 9, (1024, 50))
    queries = [(np.flatnonzero(c), np.ones(np.count_nonzero(c), np.int64)) for c in centres]
    best = [Best(10) for _ in queries]
    read = search_balls(ball_tree(values, leaf=32), np.arange(1024), queries, best)
    assert read < len(queries) * 32 / 2
    for (at, times), own in zip(queries, best, strict=True):
        scores = values[:, at] @ times
        assert own.found == sorted(zip((-scores).tolist(), range(1024)))[:10]


def plain_nearest(rows, most):
    used = [(i, np.floor(np.array(v, float) * 256).astype(int)) for i, v in rows
            if i is not None and v is not None and None not in v and np.isfinite(v).all()]
    found = []
    for query, own in used:
        if query % 50 == 0:
            scores = sorted((-int(own[:len(v)] @ v[:len(own)]), i) for i, v in used if i != query)[:most]
            found += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    return sorted(found)


def test_nearest_vectors_equal_plain_scores(spark, monkeypatch):
    random = np.random.default_rng(3)
    rows = [(k, random.standard_normal(8).tolist()) for k in range(400)]
    rows += [(400 + k, rows[50][1]) for k in range(30)]  # ties
    rows += [(1000, None), (1001, [1.0, None]), (1002, [math.nan] * 8), (1003, [math.inf] * 8), (None, [1.0] * 8),
             (1050, []), (1051, [9.0]), (1100, [-0.001] * 8)]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], VECTORS)
    want = plain_nearest(rows, 5)
    assert sorted(map(tuple, nearest_vectors(vectors, "vec_id % 50 = 0").collect())) == want
    monkeypatch.setattr(vector_search, "PASS_QUERIES", 3)
    assert sorted(map(tuple, nearest_vectors(vectors, "vec_id % 50 = 0").collect())) == want
    assert nearest_vectors(vectors.limit(0), "vec_id % 50 = 0").collect() == []
    assert nearest_vectors(vectors, "vec_id < 0").collect() == []


def test_blocks_below_the_worst_result_are_not_scored():
    random = np.random.default_rng(4)
    centres = random.integers(-200, 200, (16, 32))
    vectors = np.repeat(centres, 256, axis=0) + random.integers(-5, 5, (4096, 32))
    best = Nearest(np.full(16, -1), centres, 5)
    assert best.search(np.arange(4096), vectors) < 16 * 64 / 4
    for query, found in zip(centres, best.found, strict=True):
        assert found == sorted(zip((-(vectors @ query)).tolist(), range(4096)))[:5]


def test_scores_beyond_64_bits_are_an_error():
    with pytest.raises(OverflowError):
        vector_search.exact_products(np.full((1, 8), 2**31), np.full((1, 8), 2**31))
    assert vector_search.exact_products(np.full((1, 2), 2**30 + 1), np.full((1, 2), 2**30 + 1))[0, 0] == 2 * (2**30 + 1)**2

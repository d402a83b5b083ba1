"""Exact, line and near de-duplication against plain Python on small texts made up for the test."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.exact_dedup import duplicate_groups
from ledgerloom.llm.line_dedup import without_common_lines
from ledgerloom.llm.near_dedup import BANDS, _bands, likely_links, near_duplicate_groups
from ledgerloom.llm.setsketch import sketch


def test_exact_groups_keep_the_longest_then_the_smallest_id(make_docs):
    docs = make_docs((1, "a b"), (2, "a\t\x0b b\n"), (3, "ab"), (4, None), (5, ""), (6, "a b"), (7, "a \t b\r"),
                     (None, "ab"), (9, "x"), (9, "x"))
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in duplicate_groups(docs).collect()}
    assert got == {(1, 2, 5, False), (2, 2, 5, True), (3, 2, 5, False), (7, 2, 5, False), (None, 2, 5, False),
                   (4, 4, 2, True), (5, 4, 2, False), (6, 6, 1, True), (9, 9, 2, True)}
    digest = {r.doc_id: r.text_sha256 for r in duplicate_groups(docs).collect()}
    assert digest[2] == sha256(b"ab").hexdigest() and digest[4] == sha256(b"").hexdigest()


def test_a_hot_text_spreads_over_salts_and_still_forms_one_group(make_docs):
    docs = make_docs(*((i, "same text" if i % 3 else f"own {i}") for i in range(600)))
    groups = duplicate_groups(docs).where("group_size > 1").collect()
    assert len(groups) == 400 and {(r.keep_id, r.group_size) for r in groups} == {(1, 400)}


def test_common_lines_stay_in_the_smallest_id_only(make_docs):
    line = "A line that many share"
    docs = make_docs((1, f"{line}\nown one\n{line}"), (2, f"\t{line.upper()} \nshort"), (3, "short\nshort\nÄÖÜ"),
                     (4, None), (5, ""), (None, line), (6, "only here, but twice\nonly here, but twice"))
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in without_common_lines(docs).collect()}
    assert got == {1: (f"{line}\nown one\n{line}", 3, 0), 2: ("short", 2, 1), 3: ("short\nshort\nÄÖÜ", 3, 0),
                   4: ("", 1, 0), 5: ("", 1, 0), None: (line, 1, 0),
                   6: ("only here, but twice\nonly here, but twice", 2, 0)}


def test_lines_may_be_allowed_in_more_documents(make_docs):
    docs = make_docs(*((i, "in three documents" if i < 3 else "in two documents") for i in range(5)))
    got = {r.doc_id: r.n_dropped for r in without_common_lines(docs, min_docs=3).collect()}
    assert got == {0: 0, 1: 1, 2: 1, 3: 0, 4: 0}


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_a_comparison_of_all_pairs(make_docs):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([3, 30, 90, 400]))]
        for _ in range(rng.choice([1, 2, 15])):
            copy = base[:]
            for _ in range(rng.randrange(1 + len(base) // 30)):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts += [texts[3].upper(), texts[3], None, "", " \n", "one", "One"]
    sets = [_shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in near_duplicate_groups(make_docs(*enumerate(texts))).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


def _sketched_pairs(count, shared, own):
    """Sketches of ``count`` pairs of sets with ``shared`` elements in common and ``own`` more in each."""
    rng = np.random.default_rng(1)
    sets = [rng.integers(0, 2**63, shared + 2 * own, dtype=np.uint64) for _ in range(count)]
    return [[sketch(x[:shared + own]) for x in sets], [sketch(np.concatenate([x[:shared], x[shared + own:]])) for x in sets]]


def test_pairs_right_at_the_threshold_meet_in_a_band():
    met = [np.concatenate([b.column("band").to_numpy().reshape(-1, BANDS) for b in _bands([pa.RecordBatch.from_pydict(
        {"node": range(len(side)), "registers": [r.tobytes() for r in side]})])]) for side in _sketched_pairs(2000, 300, 50)]
    assert (met[0] == met[1]).any(axis=1).mean() > 0.995


def test_a_shared_passage_ties_no_texts():
    rng = np.random.default_rng(2)
    passage = rng.integers(0, 2**63, 100, dtype=np.uint64)
    sets = [np.concatenate([passage, rng.integers(0, 2**63, 100, dtype=np.uint64)]) for _ in range(600)]
    sets.append(sets[7][:190])
    links = likely_links(np.zeros(601, int), np.arange(601), np.array([*map(len, sets)]), np.stack([*map(sketch, sets)]), 0.75)
    assert links == [(600, 7)]


def test_empty_tables_and_missing_ids(make_docs):
    for operator in (duplicate_groups, without_common_lines, near_duplicate_groups):
        assert operator(make_docs()).collect() == []
    rows = near_duplicate_groups(make_docs((None, "no id at all"), (None, "with a twin"), (4, "with a twin"))).collect()
    assert {(r.doc_id, r.component_id) for r in rows} == {(None, None), (None, 4), (4, 4)}


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 150)}

"""Benchmark passages, license notices and toxic terms in small texts made up for the test."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from ledgerloom.llm.decontaminate import benchmark_hits
from ledgerloom.llm.lexicon import Lexicon
from ledgerloom.llm.license_scan import license_notices
from ledgerloom.llm.toxicity import ToxicityModel, features, learn_terms, learn_toxicity, quoted_places, toxicity


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_passages_equal_a_search_for_every_window(spark, make_docs):
    rng = random.Random(2)
    pool = ["the", "of", "and", "É", "é", "x1", "rare", "Word", "b", "c", "d"]
    items = [" ".join(rng.choices(pool, k=k)) for k in (3, 9, 10, 11, 25, 40)] + [None, "", "...", "the of"]
    items.append(items[4])
    texts = [" ".join(rng.choices(pool, k=60)) for _ in range(30)]
    texts += [f"{items[4]}, {items[5]}", items[5].upper(), items[3][:-3], None, "", items[2] + "!" + items[2], items[0]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    expected = {}
    for i, text in enumerate(texts):
        words, hits, found = _words(text), set(), set()
        for item, passage in enumerate(map(_words, items)):
            run = min(10, len(passage))
            for s in range(len(passage) - run + 1 if run else 0):
                for at in range(len(words) - run + 1):
                    if words[at:at + run] == passage[s:s + run]:
                        hits |= set(range(at, at + run))
                        found.add(item)
        expected[i] = (len(words), hits, found)
    got = {r.doc_id: (r.n_words, set(r.hits or []), set(r["items"] or []))
           for r in benchmark_hits(make_docs(*enumerate(texts)), benchmark).collect()}
    assert got == expected
    assert benchmark_hits(make_docs(), benchmark).count() == 0
    rows = benchmark_hits(make_docs((None, items[4]), (1, "a"), (1, items[4])), benchmark).collect()
    assert sorted(bool(r.hits) for r in rows) == [False, True, True]
    assert benchmark_hits(make_docs((1, "a b")), benchmark.limit(0)).first().hits is None


def test_passages_with_changed_words_equal_a_search_by_edit_distance(spark, make_docs):
    rng = random.Random(3)
    pool = [f"w{i}" for i in range(40)]
    items = [rng.choices(pool, k=k) for k in (3, 5, 9, 10, 14, 30)]

    def changed(words, every):
        parts = ([w] if i % every else rng.choice([["new"], [], [w, "new"]]) for i, w in enumerate(words, 1))
        return [w for part in parts for w in part]

    texts = [rng.choices(pool, k=5) + changed(item, every) + rng.choices(pool, k=5)
             for item in items for every in (3, 4, 5, 7, 9, 99)]
    texts += [changed(items[5], 9), []]
    expected = {}
    for i, text in enumerate(texts):
        expected[i] = {k for k, item in enumerate(items) for run in [min(10, len(item))] for s in range(len(item) - run + 1)
                       if any(_distance(item[s:s + run], text[at:at + n]) <= max(0, min(run * 2 // 10, run // 3 - 1))
                              for at in range(len(text)) for n in range(run - 2, run + 3))}
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    docs = make_docs(*((i, " ".join(text)) for i, text in enumerate(texts)))
    rows = benchmark_hits(docs, benchmark, changes=2).collect()
    assert {r.doc_id: set(r.near_items or []) for r in rows} == expected
    assert any(r.near_items and not r.hits for r in rows)
    assert all(set(r["items"] or []) <= set(r.near_items or []) for r in rows)


def test_license_phrases_and_notices(make_docs):
    docs = make_docs((1, "Text.\nReleased under the MIT License."), (2, "an MIT\nlicense and CC-BY, cc by"), (3, None), (4, "mit the license"),
                     (5, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                         "associated documentation files, to deal in the Software without any restriction"), (6, ""))
    got = {r.doc_id: (r.n_words, [tuple(p) for p in r.phrases or []], [n.label for n in r.notices or []])
           for r in license_notices(docs).collect()}
    assert got[1] == (6, [("mit", 4)], ["mit-notice"])
    assert got[2] == (8, [("cc-by", 4), ("cc-by", 6), ("mit", 1)], [])
    assert got[3] == got[6] == (0, [], [])
    assert got[4] == (3, [], [])
    assert got[5][1:] == ([], ["mit-permission"])
    assert license_notices(make_docs()).collect() == []


def test_notices_wrapped_over_lines(make_docs):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files (the \"Software\"), to deal\n"
           "in the Software without restriction, including without limitation the rights\n")
    bsd = ("# Redistribution and use in source and binary forms, with or without\n"
           "# modification, are permitted provided that the following conditions\n# are met:\n")
    gpl = ("    This program is free software: you can redistribute it and/or modify\n"
           "    it under the terms of the GNU General Public License as published by\n"
           "    the Free Software Foundation, either version 3 of the License, or\n")
    filler = "Some other words.\n" * 50
    apart = "\n".join(f"{word} {filler}" for word in mit.split())
    docs = make_docs((1, filler + mit + filler), (2, bsd), (3, filler + gpl), (4, apart), (5, mit[:mit.index("files")]),
                     (6, "Licensed under\nCC BY\n\nSA 4.0"), (7, "Licensed as you may read here under CC BY SA 4.0"))
    got = {r.doc_id: {n.label: n.share for n in r.notices or []} for r in license_notices(docs).collect()}
    assert got == {1: {"mit-permission": 1.0}, 2: {"bsd-redistribution": 1.0}, 3: {"gpl-redistribution": 1.0}, 4: {}, 5: {},
                   6: {"cc-by-sa-4.0": 1.0}, 7: {"cc-by-sa-4.0": 1.0}}


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_lexicon_equals_edit_distances():
    rng = random.Random(4)
    for _ in range(150):
        terms = ["".join(rng.choices("abc", k=rng.randint(1, 7))) + rng.choice(["", "*"]) for _ in range(4)]
        lexicon = Lexicon(terms)
        for _ in range(40):
            word = "".join(rng.choices("abc", k=rng.randint(0, 9)))
            edits = [0 for t in terms if t[-1] == "*" and word.startswith(t[:-1])]
            edits += [d for t in terms if t[-1] != "*" and (d := _distance(word, t)) <= (len(t) >= 5)]
            found = lexicon.match(word)
            assert (found and found[1]) == (min(edits) if edits else None), (terms, word)


def test_quotation_counts_apart_from_abuse():
    lexicon = Lexicon(["blockhead"])
    assert features("you blockhead", lexicon)[0] > 0
    assert features("you blokhead", lexicon)[1] > 0
    assert features('he wrote blockhead', lexicon)[:3] == features('a "blockhead" then', lexicon)[:3]
    assert features("he wrote blockhead", lexicon)[0] == 0 < features("he wrote blockhead", lexicon)[2]
    assert features(None, lexicon) == features("", lexicon) == [0.0] * 5


def test_each_find_is_judged_by_its_own_place():
    lexicon = Lexicon(["blockhead"])
    apart = " and so on" * 5
    once = features(f'"blockhead"{apart} you blockhead{apart} you blockhead', lexicon)
    assert once[0] == features(f"you blockhead{apart} you blockhead", lexicon)[0] and once[2] > 0
    long = "more and more text\n" * 40
    for opening, closing in ('""', "“”", "«»", "„“"):
        assert features(f"{opening}{long}blockhead{closing} x", lexicon)[::2] == features('"blockhead"', lexicon)[::2]
    assert features(f'"{long}blockhead\n\n"{long}"', lexicon)[0] == 0
    assert features('5" wide\n\nyou blockhead, 6" wide', lexicon)[0] > 0


def test_an_open_quotation_before_a_million_line_ends():
    started = time.monotonic()
    assert quoted_places('a "b' + "\n" * 1_000_000) == set()
    assert quoted_places('"' + "a\n " * 300_000 + '" b') == set(range(300_000))
    assert time.monotonic() - started < 10


def test_telling_words_stay_beside_their_stems(spark):
    rng = random.Random(8)
    family = [f"grobi{end}" for end in ("an", "en", "in", "on", "un", "yn")]
    many = [f"{a}{b}zzz" for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz"][:600]

    def text(i, toxic):
        words = [f"w{rng.randrange(300)}" for _ in range(60)]
        return " ".join(w for word in words for w in ([word, rng.choice(family), rng.choice(many)] if toxic else [word]))

    rows = [(i, text(i, i % 2), i % 2) for i in range(1200)]
    terms = learn_terms(spark.createDataFrame(rows, "id long, text string, toxic int"))
    assert {"grob*", *family, *many} <= set(terms)
    assert Lexicon(terms).match("grpbian") == ("grobian", 1)


def test_learned_terms_find_unseen_toxic_texts(spark):
    rng = random.Random(6)

    def text(toxic):
        words = [f"w{rng.randrange(300)}" for _ in range(60)]
        for _ in range(4 * toxic):
            words[rng.randrange(60)] = rng.choice(["blockhead", "nitwit", f"grobi{rng.randrange(99)}"])
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    examples = spark.createDataFrame([*rows, (900, None, 1), (901, "x", None)], "id long, text string, toxic int")
    model = learn_toxicity(examples.where("id < 600 or id >= 900"))
    assert {"blockhead", "nitwit"} <= set(model.terms)
    scored = examples.where("id between 600 and 899").select("toxic", toxicity(model)("text").alias("score")).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in scored) >= 0.97 * len(scored)
    nothing = learn_toxicity(examples.where("toxic = 0"))
    assert nothing == ToxicityModel([], [-20.0] + [0.0] * 5)
    assert examples.select(F.max(toxicity(nothing)("text"))).first()[0] < 0.01

"""Scoring texts for toxicity with a lexicon learned from labelled examples.

Terms are words and stems that toxic examples use far more often than others. A text's
terms are found with a trie and a Levenshtein automaton, misspelled ones included. Each
find is then judged by its surroundings: inside quotation marks or beside a word of
reporting it counts as quoted; dense finds outside quotes speak for abuse. A small logistic
model turns the counts into a score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerloom.llm.lexicon import Lexicon
from ledgerloom.llm.staging import stage

#: Labelled examples of each class that a model is learned from, about. More add little to a lexicon.
EXAMPLES = 6000
#: How many times as frequent in toxic examples a term must be, and how sure that must be
#: (log-likelihood ratio; 25 is met by chance about once in a million).
LEAST_RATIO, LEAST_EVIDENCE = 20.0, 25.0
#: Words around a find that are read for signs of reporting.
WINDOW = 6
STEM_LETTERS = (4, 5, 6)
REPORTING = frozenset("said says say wrote writes called calls quote quoted quotes insult insults word term phrase "
                      "reported alleged dit sagte schrieb nannte dijo escribió llamó écrit appelé".split())
QUOTE_MARKS = "“”«»„"
#: White space within a line. It is never tried again in another way, so a scan takes one pass.
BLANKS = r"[^\S\n]*+"
#: Quotations of any length. Each ends with its paragraph at the latest, and there only if the next one opens anew.
QUOTED = re.compile("|".join(
    rf"{a}[^{a}{b}\n]*(?:\n(?!{BLANKS}\n)[^{a}{b}\n]*)*(?:{b}|(?=\n(?={BLANKS}\n)\s*+{a}))" for a, b in ('""', "“”", "«»", "„“")))

#: Lower-cases A-Z and turns everything that no word contains into a blank.
_AS_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                  for b in range(256))


class ToxicityModel(NamedTuple):
    terms: list[str]
    weights: list[float]


def text_words(text: str) -> list[str]:
    if not text.isascii():
        for mark in QUOTE_MARKS:
            text = text.replace(mark, " ")
    return text.encode().translate(_AS_WORDS).decode().split()


def quoted_places(text: str) -> set[int]:
    """Places, in words, that lie inside quotation marks."""
    places: set[int] = set()
    at = n = 0
    for quote in QUOTED.finditer(text):
        first = n + len(text_words(text[at:quote.start()]))
        at, n = quote.end(), first + len(text_words(quote[0]))
        places.update(range(first, n))
    return places


def features(text: str | None, lexicon: Lexicon) -> list[float]:
    """Finds spelled right, misspelled and quoted; the most unquoted ones in one window; finds per hundred words."""
    words = text_words(text or "")
    found = {w: m for w in set(words) if (m := lexicon.match(w))}
    if not found:
        return [0.0] * 5
    in_quotes = quoted_places(text)
    places = []  # of finds outside quotations
    exact = wrong = quoted = 0
    for i, word in enumerate(words):
        if word not in found:
            continue
        if i in in_quotes or not REPORTING.isdisjoint(words[max(0, i - WINDOW):i + WINDOW + 1]):
            quoted += 1
            continue
        places.append(i)
        if found[word][1]:
            wrong += 1
        else:
            exact += 1
    first = densest = 0
    for last, place in enumerate(places):
        while place - places[first] > 4 * WINDOW:
            first += 1
        densest = max(densest, last - first + 1)
    return [math.log1p(exact), math.log1p(wrong), math.log1p(quoted), math.log1p(densest if exact else 0),
            math.log1p(100 * exact / len(words))]


def choose_examples(labels: DataFrame, most_examples: int = EXAMPLES) -> DataFrame:
    """About ``most_examples`` rows of each class of ``labels(id, toxic)``, by their ids' hashes."""
    labels = labels.where("toxic in (0, 1)")
    n = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}  # two rows
    share = F.when(F.col("toxic") == 1, most_examples / n.get(1, 1)).otherwise(most_examples / n.get(0, 1))
    return labels.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))


def learn_toxicity(examples: DataFrame) -> ToxicityModel:
    """Learn from ``examples(id, text, toxic)``, all of them; ``choose_examples`` bounds their number.
    Without examples of both classes the model finds nothing."""
    chosen = stage(examples.select("id", "text", "toxic").where("text is not null and toxic in (0, 1)"), "examples")
    if chosen.select("toxic").distinct().count() < 2:
        return ToxicityModel([], [-20.0] + [0.0] * 5)
    terms = learn_terms(chosen)
    return ToxicityModel(terms, _learn_weights(chosen, terms))


def learn_terms(examples: DataFrame) -> list[str]:
    """Words, and stems of words, that tell toxic examples from others. Every term counts once for each
    pair of neighbours, so that copies of one text don't make its chance words look telling."""
    uses = (examples.mapInArrow(_uses, "toxic int, term string, word string, context long")
            .groupBy("toxic", "term", "context").agg(F.min("word").alias("word"))
            .groupBy("term").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("other"),
                                 F.count_distinct("word").alias("words")))
    totals = uses.where("term = ''").first()
    toxic, other = totals["toxic"], totals["other"]
    a, b = F.col("toxic").cast("double"), F.col("other").cast("double")
    share = (a + b) / float(toxic + other)
    evidence = 2 * (a * F.log(a / (share * toxic)) + F.when(b > 0, b * F.log(b / (share * other))).otherwise(0.0))
    telling = uses.where((F.col("term") != "") & (a > 0) & (evidence >= LEAST_EVIDENCE)
                         & (a / toxic >= LEAST_RATIO * (b + 0.5) / other))
    rows = telling.select("term", "words").collect()  # a part of the examples' vocabulary
    # A stem stands for a family of words; the shortest one that still tells covers the longer ones.
    # Telling words stay beside their stems, which only match exactly, so that they are found misspelled.
    stems: list[str] = []
    for row in sorted(rows, key=lambda r: len(r["term"])):
        stem = row["term"].removesuffix("*")
        if stem != row["term"] and row["words"] >= 5 and not stem.startswith(tuple(stems)):
            stems.append(stem)
    return sorted([stem + "*" for stem in stems] + [r["term"] for r in rows if not r["term"].endswith("*")])


def toxicity(model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function that scores texts from 0 to 1. Null and empty texts score as texts without any find."""
    terms, (bias, *weights) = model

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(terms)
        for texts in batches:
            found = np.array([features(t, lexicon) for t in texts]).reshape(-1, len(weights))
            yield pd.Series(1 / (1 + np.exp(-np.clip(found @ np.array(weights) + bias, -30, 30))))

    return score


def _uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every use of a word and its stems, with a hash of its neighbours; the empty term counts all."""
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            rows = set()
            words = ["", *text_words(text), ""]
            for before, word, after in zip(words, words[1:], words[2:]):
                context = xxh3_64_intdigest(f"{before} {after}") >> 1
                rows.add(("", "", context))
                rows.add((word, word, context))
                rows.update((word[:n] + "*", word, context) for n in STEM_LETTERS if len(word) > n)
            terms, found, contexts = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array([toxic] * len(rows), pa.int32()), pa.array(terms, pa.string()), pa.array(found, pa.string()),
                 pa.array(contexts, pa.int64())], ["toxic", "term", "word", "context"])


def _learn_weights(examples: DataFrame, terms: list[str]) -> list[float]:
    """Logistic regression by Newton's method on the examples' features, a few numbers each."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in batches:
            rows = [features(t, lexicon) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows, pa.list_(pa.float64()))], ["toxic", "x"])

    kind = examples.schema["toxic"].dataType.simpleString()
    rows = examples.mapInArrow(describe, f"toxic {kind}, x array<double>").toArrow()
    y = rows.column("toxic").to_numpy().astype(float)
    x = np.column_stack([np.ones(len(y)), np.array(rows.column("x").to_pylist()).reshape(len(y), -1)])
    balance = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) * len(y)
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-3] + [1.0] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (balance * (y - p)) - ridge @ w
        w += np.linalg.solve((x * (balance * p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, slope)
    return w.tolist()

"""License notices in texts, found by exact set similarity.

Each template is a set of words, ordered from the rarest in the corpus to the most
frequent. A block of text matches if it holds a given share of the template's words. Blocks
are the lines, and for notices wrapped over several lines all runs of words, wherever lines
end, that are little longer than the template. Three filters, none of which can lose a match, leave few blocks to compare: one of
the template's rarest words must be there (prefix), the block must hold enough template
words at all (length), and enough must remain from the first shared word on (position).

The templates are a short fixed list, so they travel with the query and the join needs no
shuffle.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import bind, words

#: Phrases that name a license wherever their words follow each other.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices as projects and authors commonly write them.
TEMPLATES = {
    "mit-notice": "Released under the MIT License",
    "mit-permission": "Permission is hereby granted free of charge to any person obtaining a copy of this software "
                      "and associated documentation files to deal in the Software without restriction",
    "apache-2.0": "Licensed under the Apache License Version 2.0",
    "gpl-3.0": "This work is licensed under the GNU General Public License version 3",
    "gpl-redistribution": "This program is free software you can redistribute it and or modify it under the terms of "
                          "the GNU General Public License as published by the Free Software Foundation",
    "cc-by-nc-4.0": "Licensed under CC BY NC 4.0",
    "cc-by-sa-4.0": "Licensed under CC BY SA 4.0",
    "bsd-redistribution": "Redistribution and use in source and binary forms with or without modification are "
                          "permitted provided that the following conditions are met",
}
CONTAINMENT = 0.9


def license_notices(docs: DataFrame, templates: dict[str, str] | None = None, phrases: dict[str, str] | None = None,
                    containment: float = CONTAINMENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, phrases, notices)``: one row per row of ``docs``.

    ``phrases`` lists each place where a phrase's words follow each other, line ends included, as
    ``(label, place)`` with places counted in words from 0. ``notices`` lists the templates of which one
    line, or a run of words over line ends, holds at least ``containment`` of the words, with the largest
    share that one holds. Such a run has the template's length divided by ``containment``, so that it has
    room for words put in between.

    Either list is null where no text of it can match. Null texts and texts without words match nothing,
    and repeated or null ids are passed through. An empty table gives an empty result; other columns are
    not read.
    """
    templates = TEMPLATES if templates is None else templates
    phrases = PHRASES if phrases is None else phrases
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       words(F.col(text_col)).alias("words"))
    order = _rarest_first(docs, {w for t in [*templates.values(), *phrases] for w in _words(t)})
    ranked = {t: [w for w in order if w in _words(text)] for t, text in templates.items()}

    # The rarest word of each phrase, and each template's prefix, tell which texts need a closer look.
    rare = [min(_words(p), key=order.index) for p in phrases]
    prefixes = [w for words_of in ranked.values() for w in words_of[:_prefix(words_of, containment)]]
    places = F.flatten(F.array(*(_places(F.col("words"), _words(p), label) for p, label in phrases.items())))
    lengths = {t: math.ceil(len(_words(text)) / containment - 1e-9) for t, text in templates.items()}

    def shares(lines: Column, places: Column) -> Column:
        return F.array(*(F.struct(F.lit(t).alias("label"), F.greatest(
            _share(lines, words_of, containment),
            _share(_runs(F.col("words"), places, words_of, lengths[t], containment), words_of, containment),
        ).alias("share")) for t, words_of in ranked.items()))

    notices = bind(_blocks(F.col("text"), prefixes, order), lambda lines: bind(
        _places_of(F.col("words"), prefixes), lambda places: F.filter(shares(lines, places), lambda n: n["share"] > 0)))
    return docs.select("doc_id", F.size("words").cast("long").alias("n_words"),
                       F.when(F.arrays_overlap("words", _array(rare)), places).alias("phrases"),
                       F.when(F.arrays_overlap("words", _array(prefixes)), notices).alias("notices"))


def _words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def _array(values: list[str]) -> Column:
    return F.array(*map(F.lit, dict.fromkeys(values)))


def _rarest_first(docs: DataFrame, vocabulary: set[str]) -> list[str]:
    """The templates' words by the number of documents that hold them, over the whole corpus."""
    held = docs.select(F.explode(F.array_intersect("words", _array(sorted(vocabulary)))).alias("word"))
    n = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}  # one row per template word
    return sorted(vocabulary, key=lambda w: (n.get(w, 0), w))


def _needed(template: list[str], containment: float) -> int:
    return math.ceil(containment * len(template) - 1e-9)


def _prefix(template: list[str], containment: float) -> int:
    """So many of its rarest words that a match must hold one of them."""
    return len(template) - _needed(template, containment) + 1


def _places(text: Column, phrase: list[str], label: str) -> Column:
    """Where the words of ``phrase`` follow each other."""
    starts = F.filter(F.sequence(F.lit(0), F.greatest(F.size(text) - len(phrase), F.lit(0))),
                      lambda i: F.slice(text, i + 1, len(phrase)) == _array(phrase))
    return F.transform(starts, lambda i: F.struct(F.lit(label).alias("label"), i.cast("long").alias("place")))


def _blocks(text: Column, prefixes: list[str], order: list[str]) -> Column:
    """The template words, rarest first, of each line that holds one of ``prefixes``."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.arrays_overlap(words(line), _array(prefixes)))
    return F.transform(lines, lambda line: F.array_intersect(_array(order), words(line)))


def _places_of(text: Column, wanted: list[str]) -> Column:
    """Where any of the words ``wanted`` stands."""
    return F.filter(F.sequence(F.lit(0), F.size(text) - 1), lambda i: F.get(text, i).isin(wanted))


def _runs(text: Column, places: Column, template: list[str], length: int, containment: float) -> Column:
    """The template's words, rarest first, of each run of ``length`` words that holds one of its prefix.
    Runs are only formed where enough of the template's words stand around that one."""
    needed, whole = _needed(template, containment), _array(template)
    prefix = template[:_prefix(template, containment)]

    def held(start: Column, size: int) -> Column:
        return F.array_intersect(whole, F.slice(text, start + 1, size))

    def first(place: Column) -> Column:
        return F.greatest(place - (length - 1), F.lit(0))

    near = F.filter(places, lambda i: F.get(text, i).isin(prefix) & (F.size(held(first(i), 2 * length - 1)) >= needed))
    return F.flatten(F.transform(near, lambda i: F.transform(F.sequence(first(i), i), lambda start: held(start, length))))


def _share(blocks: Column, template: list[str], containment: float) -> Column:
    """The largest share of the template's words in one block, or 0 below ``containment``."""
    needed, whole = _needed(template, containment), _array(template)

    def of_block(block: Column) -> Column:
        first = F.get(F.array_intersect(_array(template[:_prefix(template, containment)]), block), F.lit(0))
        left = F.least(len(template) - F.array_position(whole, first), F.size(block) - F.array_position(block, first)) + 1
        share = F.size(F.array_intersect(whole, block)) / F.lit(float(len(template)))
        return F.when((F.size(block) >= needed) & (left >= needed) & (share >= needed / len(template) - 1e-9),
                      share).otherwise(0.0)

    return F.coalesce(F.array_max(F.transform(blocks, of_block)), F.lit(0.0))

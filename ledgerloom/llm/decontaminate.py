"""Finding benchmark passages in a training corpus with a positional inverted index.

The index stores where each benchmark word stands in the corpus. A passage is looked up
by its rarest words alone: every run of ten words names its three rarest, and where their
places, less their offsets in the passage, agree, the passage may start. Those few places
are then compared word by word.

Passages with a few words changed, put in or left out are found by the pieces of three words
that such changes must leave whole, and then by edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.staging import stage
from ledgerloom.llm.texts import bind, words

WINDOW = 10
RAREST = 3
#: Words in a run of ``WINDOW`` that may be changed, put in or left out where passages are found nearly.
CHANGES = 2
PIECE = 3

#: Stands after a document's last word, so its place is the document's length.
END = ""


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                   changes: int | None = None) -> DataFrame:
    """``(doc_id, n_words, hits, items)``: one row per row of ``docs``.

    ``hits`` has the places, from 0, of the words inside any run of ``window`` consecutive words of
    a benchmark item; an item with fewer words counts as one run. ``items`` has the ids of the items
    found. Both are null where nothing is found. Words are runs of digits, letters and non-ASCII
    characters, A-Z in lower case.

    With ``changes``, a column ``near_items`` is added: the ids of items of which a run stands in the text
    with at most so many words changed, put in or left out, exact ones included; null where there are none.
    Items shorter than ``window`` are allowed proportionally fewer changes, and no run more than leave three
    of its words together: one change takes 6 words, two take 9.

    Texts that are null or have no words have no hits, items like these are never found, and an empty
    benchmark finds nothing. Rows that repeat an id, and items that do, are each looked at on their
    own; null ids are kept. An empty ``docs`` gives an empty result. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("version", F.xxhash64("text"))
    passages = stage(benchmark.select(F.col(item_col).alias("item_id"), words(F.col(item_text_col)).alias("words"))
                     .where(F.size("words") > 0).distinct().withColumn("passage", F.xxhash64("item_id", "words")),
                     "passages")
    index = positional_index(docs, passages.select(F.explode("words").alias("term")))
    # Stored first, these small tables have known sizes, and Spark need not move the index or the texts to join them.
    places = stage(aligned_places(index, stage(rarest_terms(passages, index, window), "rarest")), "places")

    candidates = (places.join(passages, "passage").groupBy("doc_id", "version")
                  .agg(F.collect_list(F.struct("item_id", "words", "shift")).alias("candidates")))
    same_row = ["doc_id", "version"]
    held = _join_rows(docs, places.select("doc_id", "version").distinct(), "left_semi")
    found = (_join_rows(held, candidates, "inner").dropDuplicates(same_row)
             .select(*same_row, bind(words(F.col("text")), lambda w: _verified(w, window)).alias("found"))
             .where(F.size("found") > 0)
             .select(*same_row, F.array_distinct(F.flatten("found.hits")).alias("hits"),
                     F.array_distinct("found.item_id").alias("items")))
    lengths = index.where(F.col("term") == END).select(*same_row, F.col("place").cast("long").alias("n_words"))
    result = _join_rows(lengths, found, "left")
    if changes is None:
        return result.select("doc_id", "n_words", "hits", "items")
    near = _join_rows(result, _near_items(docs, passages, window, changes), "left")
    both = F.coalesce(F.array_union("items", "near_items"), "items", "near_items")
    return near.select("doc_id", "n_words", "hits", "items", both.alias("near_items"))


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Stored postings ``(term, doc_id, version, place)`` of ``terms``, and each document's end."""
    spark = docs.sparkSession
    wanted = stage(terms.union(spark.range(1).select(F.lit(END))).distinct(), "terms")
    placed = docs.select("doc_id", "version", F.posexplode(F.concat(words(F.col("text")), F.array(F.lit(END))))
                         .alias("place", "term"))
    return stage(placed.join(wanted, "term"), "postings")


def rarest_terms(passages: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """``(term, passage, offset, needed)``: the rarest words of every run of each passage."""
    frequency = index.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    ranked = (passages.select("passage", F.posexplode("words").alias("offset", "term"))
              .join(frequency, "term", "left")
              .groupBy("passage").agg(F.sort_array(F.collect_list(F.struct(
                  "offset", F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("terms")))
    run = F.least(F.lit(window), F.size("terms"))
    rarest = F.transform(F.sequence(F.lit(1), F.size("terms") - run + 1), lambda start: F.slice(
        F.array_sort(F.transform(F.slice("terms", start, run), lambda t: F.struct(t["n"], t["offset"], t["term"]))),
        1, RAREST))
    return (ranked.select("passage", F.least(run, F.lit(RAREST)).alias("needed"),
                          F.explode(F.array_distinct(F.flatten(rarest))).alias("t"))
            .select(F.col("t.term").alias("term"), "passage", F.col("t.offset").alias("offset"), "needed"))


def aligned_places(index: DataFrame, rarest: DataFrame) -> DataFrame:
    """``(doc_id, version, passage, shift)`` where enough rare words of a passage stand in line:
    its word 0 would be word ``shift`` of the document."""
    return (index.join(rarest, "term")
            .groupBy("doc_id", "version", "passage", (F.col("place") - F.col("offset")).alias("shift"))
            .agg(F.count(F.lit(1)).alias("n"), F.first("needed").alias("needed"))
            .where("n >= needed").drop("n", "needed"))


def _verified(text: Column, window: int) -> Column:
    """Candidates that hold a whole run, with the places of all words in such runs."""
    def hits(c: Column) -> Column:
        run = F.least(F.lit(window), F.size(c["words"]))
        starts = F.filter(F.sequence(F.lit(0), F.size(c["words"]) - run), lambda s: (
            (c["shift"] + s >= 0)
            & (F.slice(text, F.greatest(c["shift"] + s, F.lit(0)) + 1, run) == F.slice(c["words"], s + 1, run))))
        return F.flatten(F.transform(starts, lambda s: F.sequence(c["shift"] + s, c["shift"] + s + run - 1)))

    checked = F.transform("candidates", lambda c: F.struct(c["item_id"].alias("item_id"), hits(c).alias("hits")))
    return F.filter(checked, lambda c: F.size(c["hits"]) > 0)


def _join_rows(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join by document id, null ids included, and version of its text."""
    right = right.withColumnsRenamed({"doc_id": "_id", "version": "_version"})
    on = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    return left.join(right, on, how).drop("_id", "_version")


def _near_items(docs: DataFrame, passages: DataFrame, window: int, changes: int) -> DataFrame:
    """``(doc_id, version, near_items)`` of the texts in which a run of a passage stands with few changes."""
    same_row = ["doc_id", "version"]
    pieces = stage(passages.where(_allowed(F.size("words"), window, changes) > 0)
                   .select("passage", F.size("words").alias("n"), F.posexplode(_pieces(F.col("words"))).alias("offset", "piece"))
                   .where(F.col("offset") <= F.col("n") - PIECE).drop("n"), "pieces")
    places = stage(docs.select(*same_row, F.posexplode(_pieces(words(F.col("text")))).alias("place", "piece"))
                   .join(pieces, "piece").groupBy(*same_row, "passage", (F.col("place") - F.col("offset")).alias("shift"))
                   .agg(F.min("offset").alias("first"), F.max("offset").alias("last")), "near_places")
    candidates = (places.join(passages, "passage").groupBy(*same_row)
                  .agg(F.collect_list(F.struct("item_id", "words", "shift", "first", "last")).alias("candidates")))
    held = _join_rows(docs, places.select(*same_row).distinct(), "left_semi")
    return (_join_rows(held, candidates, "inner").dropDuplicates(same_row)
            .select(*same_row, bind(words(F.col("text")), lambda w: F.filter(
                "candidates", lambda c: _stands_nearly(w, c, window, changes))).alias("found"))
            .where(F.size("found") > 0)
            .select(*same_row, F.array_distinct("found.item_id").alias("near_items")))


def _pieces(text: Column) -> Column:
    """A hash of every word with the ``PIECE - 1`` after it."""
    return bind(text, lambda w: F.transform(w, lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, PIECE)))))


def _allowed(size: Column, window: int, changes: int) -> Column:
    """Changes allowed in a run of a passage of ``size`` words."""
    run = F.least(F.lit(window), size)
    return F.least(F.floor(run * changes / window), F.floor(run / PIECE) - 1).cast("int")


def _stands_nearly(text: Column, c: Column, window: int, changes: int) -> Column:
    """Whether a run around the candidate's pieces stands near its place with few changes. The run's words
    are written as one letter each, so that the edit distance of two strings counts words."""
    size = F.size(c["words"])
    run, allowed = F.least(F.lit(window), size), _allowed(size, window, changes)
    letters = F.array(*(F.lit(chr(0x100 + i)) for i in range(window + 1)))

    def spelled(part: Column, by: Column) -> Column:
        return F.array_join(F.transform(part, lambda w: F.get(letters, F.array_position(by, w).cast("int"))), "")

    def near(b: Column) -> Column:
        spelling = F.struct(spelled(b["part"], b["part"]).alias("part"), spelled(b["around"], b["part"]).alias("around"))
        return bind(spelling, lambda t: F.exists(F.sequence(F.lit(1), F.length(t["around"])), lambda start: F.exists(
            F.sequence(run - allowed, run + allowed),
            lambda n: F.levenshtein(t["part"], F.substring(t["around"], start, n)) <= allowed)))

    def at(s: Column) -> Column:
        around = F.slice(text, F.greatest(c["shift"] + s - changes, F.lit(0)) + 1, run + 3 * changes)
        return bind(F.struct(F.slice(c["words"], s + 1, run).alias("part"), around.alias("around")), lambda b: (
            F.size(F.filter(b["part"], lambda w: F.array_contains(b["around"], w))) >= run - allowed) & near(b))

    return F.exists(F.sequence(F.greatest(c["first"] - run + PIECE, F.lit(0)), F.least(c["last"], size - run)), at)

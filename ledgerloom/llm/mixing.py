"""Mixing sources to target weights.

A source's weight is its number of tokens to the power of alpha, normalised. At 1 the
corpus stays as it is; towards 0 all sources weigh the same. Alpha is found by bisection:
the flattest mix that repeats no source more often than allowed, or the one with a given
entropy. The budget is the smallest that reads every source once at these weights, so no
document is left out.

A source is read in epochs. Each epoch is a permutation of its blocks, and the last one
stops at the block that uses up the source's budget. Blocks are sets of documents by hash,
so a source of any size is planned as a bounded number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.staging import stage

BLOCKS = 128
REPETITIONS = 2.0

#: Sources of about one size: tokens of each, and how many there are.
Sizes = list[tuple[float, int]]


def repetitions(tokens: float, largest: float, alpha: float) -> float:
    """How often a source is read if the largest is read once."""
    return (tokens / largest) ** (alpha - 1)


def mix_entropy(sizes: Sizes, alpha: float) -> float:
    """Entropy of the normalised weights, in nats."""
    powers = [(tokens**alpha, n) for tokens, n in sizes]
    total = sum(p * n for p, n in powers)
    return -sum(n * p / total * math.log(p / total) for p, n in powers)


def find_alpha(sizes: Sizes, max_repetitions: float = REPETITIONS, target_entropy: float | None = None) -> float:
    """The smallest alpha from 0 to 1 that keeps to ``max_repetitions`` or, if ``target_entropy`` is
    given, to that. Both figures fall as alpha grows."""
    if not sizes:
        return 1.0
    smallest, largest = min(sizes)[0], max(sizes)[0]
    if target_entropy is not None:
        return _bisect(lambda alpha: mix_entropy(sizes, alpha) > target_entropy)
    return _bisect(lambda alpha: repetitions(smallest, largest, alpha) > max_repetitions)


def _bisect(too_flat: Callable[[float], bool]) -> float:
    low, high = 0.0, 1.0
    if not too_flat(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def mixture(docs: DataFrame, max_repetitions: float = REPETITIONS, target_entropy: float | None = None,
            seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` as often as the mix reads them, with ``_epoch`` (from 0) and ``_position`` (0 to 1).

    Every row is read in epoch 0. In order of position, all sources run side by side at their weights from
    start to end. Tokens are counted as blank-separated words.

    Rows without a source form one of their own. A source without any tokens is read once. Rows that repeat
    an id and a text are read together. An empty table gives an empty result. The columns of ``docs`` are
    kept, but for any of the names that this function adds or works with, all of which start with ``_mix``
    or are the two above.
    """
    added = {"_mix_source": F.coalesce(F.col(source_col).cast("string"), F.lit("")),
             "_mix_block": F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(BLOCKS)).cast("int")}
    docs = docs.drop("_epoch", "_position", "_mix_reads", "_mix_read", *added).withColumns(added)
    tokens = F.when(F.length(text_col) > 0, F.size(F.split(text_col, " "))).otherwise(0).cast("long")
    blocks = stage(docs.groupBy(*added).agg(F.sum(tokens).alias("tokens")), "blocks")
    plan = stage(reading_plan(blocks, max_repetitions, target_entropy, seed), "plan")
    return (docs.join(plan, [*added]).withColumn("_mix_read", F.explode("_mix_reads"))
            .withColumns({"_epoch": F.col("_mix_read.epoch"), "_position": F.col("_mix_read.position")})
            .drop("_mix_reads", "_mix_read", *added))


def reading_plan(blocks: DataFrame, max_repetitions: float, target_entropy: float | None, seed: int) -> DataFrame:
    """``(_mix_source, _mix_block, _mix_reads)``: the epochs that read each block, and where in the mix."""
    sources = blocks.groupBy("_mix_source").agg(F.sum("tokens").alias("of_source"))
    # Sizes are rounded to a thousandth, which bounds the rows here however many sources there are.
    sizes = [(r["tokens"] / r["n"], r["n"]) for r in
             sources.where("of_source > 0").groupBy(F.round(F.log("of_source"), 3))
             .agg(F.sum("of_source").alias("tokens"), F.count(F.lit(1)).alias("n")).collect()]
    alpha = find_alpha(sizes, max_repetitions, target_entropy)
    largest = max((tokens for tokens, _ in sizes), default=1.0)

    reads = F.when(F.col("of_source") > 0, F.greatest(
        F.pow(F.col("of_source") / largest, F.lit(alpha - 1)), F.lit(1.0))).otherwise(1.0)
    epochs = (blocks.join(sources, "_mix_source").withColumn("reads", reads)
              .withColumn("epoch", F.explode(F.sequence(F.lit(0), (F.ceil("reads") - 1).cast("int")))))
    shuffled = Window.partitionBy("_mix_source", "epoch").orderBy(
        F.xxhash64(F.lit(seed), "epoch", "_mix_source", "_mix_block"), "_mix_block")
    done = F.sum("tokens").over(shuffled) - F.col("tokens") + F.col("epoch") * F.col("of_source")
    budget = F.col("reads") * F.col("of_source")
    return (epochs.withColumn("done", done).where((F.col("epoch") == 0) | (F.col("done") < budget))
            .groupBy("_mix_source", "_mix_block")
            .agg(F.sort_array(F.collect_list(F.struct(
                "epoch", F.coalesce(F.try_divide("done", budget), F.lit(0.0)).alias("position")))).alias("_mix_reads")))

"""Chains of events per key, found without collecting any key's history.

Some rules pick events one after another: the next chosen event is the first later
event of the same key at or after a time the current one sets (an idempotency key is
free again once its holder expires or fails; a retention window reopens after 24
hours). Every event can say which event would follow it if it were chosen, so the
chosen events are the chain of these "next" pointers from each key's first event.

Pointers are found with time buckets: each lookup is a window over one (key, bucket),
plus a small per-key pass over bucket summaries for lookups that cross empty buckets.
The chain is then followed by pointer doubling, one join per round and O(log n)
rounds, each round written to the session's checkpoint folder to keep plans small.
No step holds a whole key's events in one task, so a key with a third of all rows is
spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def _bucket(micros: Column, width: int) -> Column:
    return F.floor(micros / F.lit(width)).cast("long")


def successor(points: DataFrame, queries: DataFrame, keys: list[str],
              width: int = DAY_MICROS) -> DataFrame:
    """For each query (keys, ``q_id``, ``q_t``, ``q_id_after``), the ``id`` of the first
    point (keys, ``t``, ``id``) of the same keys ordered after (``q_t``,
    ``q_id_after``), as ``next_id``; null when there is none. Times are Unix
    microseconds; ties in time are ordered by id."""
    p = points.select(*keys, F.col("t"), F.col("id"), F.lit(0).alias("_kind"),
                      F.col("id").alias("_pid"), F.lit(None).cast("string").alias("_qid"))
    q = queries.select(*keys, F.col("q_t").alias("t"), F.col("q_id_after").alias("id"),
                       F.lit(1).alias("_kind"), F.lit(None).cast("string").alias("_pid"),
                       F.col("q_id").alias("_qid"))
    both = p.unionByName(q).withColumn("_b", _bucket(F.col("t"), width))
    # Latest first: what follows a query is then a frame from the start of the bucket, which
    # Spark extends row by row. A point at a query's own (t, id) comes after it here, outside the frame.
    order = [F.desc("t"), F.desc("id"), F.desc("_kind")]
    w = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = both.withColumn("_in", F.last("_pid", ignorenulls=True).over(w))
    answers = found.filter(F.col("_kind") == 1)
    # Lookups that leave their bucket take the first point of the next bucket that has
    # any; bucket summaries are one row per (key, bucket), far fewer than events.
    firsts = (both.groupBy(*keys, "_b")
              .agg(F.min(F.when(F.col("_kind") == 0, F.struct("t", "id"))).alias("_first")))
    wb = Window.partitionBy(*keys).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    later = firsts.select(*keys, "_b", F.last("_first", ignorenulls=True).over(wb).alias("_later"))
    cond = None
    for k in keys + ["_b"]:
        t = answers[k].eqNullSafe(later[k])
        cond = t if cond is None else cond & t
    joined = answers.join(later, cond, "left")
    return joined.select(F.col("_qid").alias("q_id"),
                         F.coalesce(F.col("_in"), F.col("_later.id")).alias("next_id"))


def predecessor(points: DataFrame, queries: DataFrame, keys: list[str],
                width: int = DAY_MICROS) -> DataFrame:
    """For each query (keys, ``q_id``, ``q_t``, ``q_id_at``), the ``id`` of the last
    point (keys, ``t``, ``id``) ordered at or before (``q_t``, ``q_id_at``), as
    ``prev_id``; null when there is none."""
    p = points.select(*keys, F.col("t"), F.col("id"), F.lit(0).alias("_kind"),
                      F.col("id").alias("_pid"), F.lit(None).cast("string").alias("_qid"))
    q = queries.select(*keys, F.col("q_t").alias("t"), F.col("q_id_at").alias("id"),
                       F.lit(1).alias("_kind"), F.lit(None).cast("string").alias("_pid"),
                       F.col("q_id").alias("_qid"))
    both = p.unionByName(q).withColumn("_b", _bucket(F.col("t"), width))
    # A query sorts after a point at the same (t, id), so "up to here" includes it.
    order = [F.col("t"), F.col("id"), F.col("_kind")]
    w = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_in", F.last("_pid", ignorenulls=True).over(w))
    answers = found.filter(F.col("_kind") == 1)
    lasts = (both.groupBy(*keys, "_b")
             .agg(F.max(F.when(F.col("_kind") == 0, F.struct("t", "id"))).alias("_last")))
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lasts.select(*keys, "_b", F.last("_last", ignorenulls=True).over(wb).alias("_earlier"))
    cond = None
    for k in keys + ["_b"]:
        t = answers[k].eqNullSafe(earlier[k])
        cond = t if cond is None else cond & t
    joined = answers.join(earlier, cond, "left")
    return joined.select(F.col("_qid").alias("q_id"),
                         F.coalesce(F.col("_in"), F.col("_earlier.id")).alias("prev_id"))


def chain_members(heads: DataFrame, links: DataFrame) -> DataFrame:
    """Ids reachable from ``heads`` (column ``id``) along ``links`` (``id`` ->
    ``next_id``, at most one per id, always pointing later), heads included.

    Pointer doubling: after round k the members are the first 2**k events of each
    chain and every jump spans 2**k links (jumps past a chain's end are dropped).
    A round that adds no member means every chain has ended. Each round's tables are
    checkpointed, so its plan does not grow."""
    members = heads.select("id").distinct().checkpoint()
    jumps = (links.filter(F.col("next_id").isNotNull())
             .select("id", F.col("next_id").alias("to")).checkpoint())
    while True:
        new = (members.join(jumps, "id").select(F.col("to").alias("id"))
               .join(members, "id", "left_anti").distinct().checkpoint())
        if new.isEmpty():
            return members
        members = members.unionByName(new).checkpoint()
        a, b = jumps.alias("a"), jumps.alias("b")
        jumps = (a.join(b, F.col("a.to") == F.col("b.id"))
                 .select(F.col("a.id").alias("id"), F.col("b.to").alias("to")).checkpoint())

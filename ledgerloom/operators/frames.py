"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the row with the smallest remaining values (nulls first).

    For copies of one row this is simply one copy. Unlike ``dropDuplicates`` on a
    subset, the kept row does not depend on partitioning; the minimum is combined
    before the shuffle, so a heavily repeated key stays cheap."""
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    best = df.groupBy(*keys).agg(F.min(F.struct(*[F.col(c).alias(f"_v{i}")
                                                  for i, c in enumerate(rest)])).alias("_w"))
    picks = {c: F.col(f"_w._v{i}").alias(c) for i, c in enumerate(rest)}
    return best.select(*[F.col(c) if c in keys else picks[c] for c in df.columns])

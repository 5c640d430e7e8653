"""Aggregation operators with small-cell suppression."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_counts(df: DataFrame, keys, counts) -> DataFrame:
    """Grouped sums in which NULL adds as 0 (an all-NULL group sums to 0)."""
    return df.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                                   for c in counts])


def suppress(df: DataFrame, n: str, counts, min_n: int = 30) -> DataFrame:
    """Set the counts of cells with ``n < min_n`` to 0 (so they drop out of later sums)."""
    small = F.col(n) < min_n
    return df.withColumns({c: F.when(small, F.lit(0).cast("long")).otherwise(F.col(c))
                           for c in counts})


def suppressed_rollup(df: DataFrame, cell_keys, out_keys, n: str, counts,
                      min_n: int = 30) -> DataFrame:
    """Sum counts to cells, zero the cells under ``min_n``, then sum the cells per ``out_keys``."""
    cells = suppress(sum_counts(df, cell_keys, counts), n, counts, min_n)
    return sum_counts(cells, out_keys, counts)


def period_rollup(df: DataFrame, keys, period: str, counts, pooled_label: str) -> DataFrame:
    """Per-period totals and a pooled total over all periods, in one aggregate.

    Uses grouping sets ``(keys, period)`` and ``(keys)``; the pooled rows get
    ``pooled_label`` in the period column (as text). NULL counts add as 0.
    """
    keys = list(keys)
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts]
    rolled = df.groupingSets([[*keys, period], keys], *keys, period).agg(
        *sums, F.grouping(period).alias("_pooled"))
    label = F.when(F.col("_pooled") == 1, F.lit(pooled_label)).otherwise(F.col(period).cast("string"))
    return rolled.select(*keys, label.alias(period), *counts)

"""Peer ranking, percentiles, quotas and bottom-share flags.

Peer groups (pool x subgroup x eligibility) are few and large, so a plain
ranking window would put a whole pool into one task. Instead the rank is
computed from a histogram: count peers per distinct value (a partial
aggregate), take running sums over the sorted distinct values, and join the
result back. The ranked measures are rates on a 0.1 grid (at most 1,001
distinct values) or scores on a 0.1 grid between 0 and 4, so the histogram
stays small however many entities are ranked, and the result is exact.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ceil_share, pct


def peer_rank(df: DataFrame, peer_keys, value: str, in_peers: Column | None = None,
              ties: str = "max", rank_col: str = "rank", size_col: str = "n_peers",
              materialize: bool = True) -> DataFrame:
    """Add the rank of ``value`` among peers and the number of peers.

    Peers are the rows of the same ``peer_keys`` for which ``in_peers`` holds
    and ``value`` is not NULL. ``ties="max"`` counts peers at or below the
    value (ties share the highest rank); ``ties="min"`` is one plus the peers
    strictly below (ties share the lowest rank). Rows that are not peers get
    NULL in both columns. Peer keys are matched NULL-safely.

    The rows feed both the histogram and the join back, so by default they
    are checkpointed first (written once to the shared checkpoint folder):
    the input is computed once, and chained ranks do not multiply the plan.
    """
    cond = F.col(value).isNotNull()
    if in_peers is not None:
        cond = cond & F.coalesce(in_peers, F.lit(False))
    marked = df.withColumn("_peer", cond)
    if materialize:
        marked = checkpointed(marked)
    aliases = [f"_k{i}" for i in range(len(peer_keys))]
    hist = (marked.where("_peer")
            .groupBy(*[F.col(k).alias(a) for k, a in zip(peer_keys, aliases)], F.col(value).alias("_v"))
            .agg(F.count(F.lit(1)).alias("_n")))
    ordered = Window.partitionBy(*aliases).orderBy("_v").rowsBetween(Window.unboundedPreceding,
                                                                    Window.currentRow)
    whole = Window.partitionBy(*aliases)
    running = F.sum("_n").over(ordered)
    rank = running if ties == "max" else running - F.col("_n") + 1
    hist = hist.select(*aliases, "_v", rank.alias("_rank"), F.sum("_n").over(whole).alias("_size"))
    on = [F.col(k).eqNullSafe(F.col(a)) for k, a in zip(peer_keys, aliases)]
    on.append(F.col(value) == F.col("_v"))
    joined = marked.join(hist, on=on, how="left")
    return (joined
            .withColumn(rank_col, F.when(F.col("_peer"), F.col("_rank")).cast("long"))
            .withColumn(size_col, F.when(F.col("_peer"), F.col("_size")).cast("long"))
            .drop("_peer", "_v", "_rank", "_size", *aliases))


def checkpointed(df: DataFrame) -> DataFrame:
    """The DataFrame computed once and stored in the session's checkpoint folder."""
    from ..session import work_dir
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def percentile_rank(df: DataFrame, peer_keys, value: str, in_peers: Column | None = None,
                    out: str = "percentile") -> DataFrame:
    """Percentile = 100 * (peers at or below) / peers, one decimal, exact."""
    ranked = peer_rank(df, peer_keys, value, in_peers, "max", "_prank", "_psize")
    return ranked.withColumn(out, pct("_prank", "_psize")).drop("_prank", "_psize")


def quota(counts: DataFrame, n: str, share: Fraction = Fraction(1, 20), out: str = "quota") -> DataFrame:
    """Number of entities to designate: the smallest integer not below ``share * n``."""
    return counts.withColumn(out, ceil_share(F.col(n), share))


def flag_bottom(df: DataFrame, group_keys, value: str, quota_col: str, rankable: Column,
                out: str, rank_keys=None) -> DataFrame:
    """Flag rows whose ascending rank (ties share the lowest rank) is within the quota.

    Only ``rankable`` rows are ranked (within ``rank_keys``, default
    ``group_keys``); ties can push the count of flagged rows past the quota.
    Returns 1 for flagged rows, 0 for other rankable rows and NULL for rows
    that were not ranked.
    """
    keys = list(rank_keys or group_keys)
    ranked = peer_rank(df, keys, value, rankable, "min", "_brank", "_bsize")
    flag = F.when(F.col("_brank").isNotNull(),
                  (F.col("_brank") <= F.col(quota_col)).cast("int"))
    return ranked.withColumn(out, flag).drop("_brank", "_bsize")

"""Connected components of a large graph, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritgrid.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component's name is its least node.

    Each round hangs the larger neighbours of a node on the least of them all, then
    each node and its smaller neighbours on the least of those. That at least halves
    long paths and leaves stars as they are, so it ends when nothing changes.
    Minima are taken before each shuffle, so a node of any degree costs one row a task.
    """
    new, before = stored(edges.filter("a <> b").distinct(), "edges"), None
    while (state := new.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = new.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        new = stored(small.filter("a <> b").distinct(), "edges")
    # the root of a star has no row of its own
    stars = new.groupBy(F.col("b").alias("component")).agg(F.lit(True).alias("root"))
    return (new.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(stars.select(F.col("component").alias("node"), "component")))

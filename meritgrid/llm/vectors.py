"""Searches of a query set against all rows of a vector table, shard by shard.

Vectors are dealt into shards of bounded size, queries into blocks of bounded size,
and every block meets every shard once. A shard builds its index, answers the block
and returns its best rows per query, of which Spark keeps the best overall.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a shard and queries in a block, on average.
SHARD, BLOCK = 8192, 16384
#: Answers a query's vector, ids and vectors of a shard, k and the scores to beat: rows of (query, id, score).
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int, np.ndarray], tuple]


def usable(table: DataFrame) -> DataFrame:
    """(vec_id, vector) with double components; rows with missing or non-finite parts take no part."""
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return rows.filter(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    flat = flat.flatten() if isinstance(flat, pa.ListArray) else pa.concat_arrays([x.flatten() for x in flat.chunks])
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def few_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Rows without those that k + 1 equal vectors with smaller ids always precede."""
    order = np.argsort(ids, kind="stable")
    _, group = np.unique(np.ascontiguousarray(vectors[order]).view(f"V{vectors.shape[1] * 8}").ravel(), return_inverse=True)
    by = np.argsort(group, kind="stable")
    first = np.searchsorted(group[by], group[by])
    return order[by[np.arange(len(by)) - first <= k]]


def search(vectors: DataFrame, queries: DataFrame, k: int, find: Search, score: str, share: bool = False) -> DataFrame:
    """The k best rows of ``vectors`` for every row of ``queries``: query_id, rank, vec_id, score.

    With ``share``, a first pass over one shard each gives every query a k-th score,
    and the other shards start from it. Only vectors of a query's length are compared.
    """
    shards = max(1, -(-vectors.count() // SHARD))
    blocks = max(1, -(-queries.count() // BLOCK))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    length = F.size("vector").alias("length")
    rows = vectors.select("vec_id", "vector", length, F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"))
    rows = rows.withColumn("block", every(blocks))
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), length,
                           F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    home = F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(shards)).cast("int")
    keys = ("length", "shard", "block")

    def answer(table: pa.Table, own: pa.Table) -> pa.Table:
        found = ((), (), ())
        if len(table) and len(own):
            ids, data = table["vec_id"].to_numpy(), matrix(table["vector"])
            keep = few_copies(ids, data, k)
            found = find(own["query_id"].to_numpy(), matrix(own["query"]), ids[keep], data[keep], k, own["least"].to_numpy())
        kinds = (pa.int64(), pa.int64(), pa.int64() if score == "long" else pa.float64())
        return pa.table({n: pa.array(x, t) for n, x, t in zip(("query_id", "vec_id", "score"), found, kinds, strict=True)})

    def ask(some: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).cogroup(some.groupBy(*keys)).applyInArrow(answer, f"query_id long, vec_id long, score {score}")

    def best(found: DataFrame) -> DataFrame:
        order: Column = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    none = F.lit(float("-inf"))
    if not share:
        found = ask(asked.withColumn("shard", every(shards)).withColumn("least", none))
    else:
        first = ask(asked.withColumn("shard", home).withColumn("least", none))
        kth = best(first).filter(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("least"))
        others = asked.join(kth, "query_id", "left").withColumn("shard", every(shards)).filter(F.col("shard") != home)
        found = first.union(ask(others.withColumn("least", F.coalesce("least", none))))
    return best(found).select("query_id", "rank", "vec_id", "score")

"""Exact search for the largest inner products, by branch and bound over ball trees.

No row of a ball with centre c and radius r scores above q.c + |q| r. A query
descends into balls that can still beat its k-th score, and visits their leaves from
the highest bound down until none can. The k-th score found in a first shard is
shared with all others, so most of their balls are never opened.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritgrid.llm.vectors import search, usable

LEAF = 128


class BallTree:
    """Balls over integer vectors: children of node i are 2 i + 1 and 2 i + 2."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.depth = max(0, int(np.ceil(np.log2(max(1, len(vectors) / LEAF)))))
        level = [np.arange(len(vectors))]
        nodes = list(level)
        for _ in range(self.depth):
            level = [half for rows in level for half in self._halves(rows)]
            nodes += level
        self.rows = nodes
        self.centres = np.array([vectors[x].mean(0) if len(x) else np.zeros(vectors.shape[1]) for x in nodes])
        self.radii = np.array([np.sqrt(((vectors[x] - c) ** 2).sum(1).max()) if len(x) else -np.inf
                               for x, c in zip(nodes, self.centres, strict=True)])

    def _halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split at the median along the line between two far points."""
        if len(rows) < 2:
            return rows, rows[:0]
        data = self.vectors[rows]
        one = data[((data - data[0]) ** 2).sum(1).argmax()]
        other = data[((data - one) ** 2).sum(1).argmax()]
        order = np.argsort(data @ (other - one), kind="stable")
        return rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]

    def bounds(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        reach = np.linalg.norm(queries, axis=1)[:, None] * np.maximum(self.radii[nodes], 0)
        bound = queries @ self.centres[nodes].T + reach
        return np.where(np.isinf(self.radii[nodes]), -np.inf, bound + 1e-6 * (1 + np.abs(bound)))


def _largest(own, queries, ids, vectors, k, least):
    tree = BallTree(vectors)
    scores, names = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)
    open_, nodes = np.ones((len(queries), 1), bool), np.array([0])
    for _ in range(tree.depth):
        nodes = np.stack([2 * nodes + 1, 2 * nodes + 2], 1).ravel()
        open_ = np.repeat(open_, 2, axis=1) & (tree.bounds(queries, nodes) >= least[:, None])
    bounds = np.where(open_, tree.bounds(queries, nodes), -np.inf)
    order = np.argsort(-bounds, axis=1)
    active = np.arange(len(queries))
    for turn in range(len(nodes)):
        leaf = order[active, turn]
        kth = np.maximum(scores[active, k - 1], least[active])
        useful = (bounds[active, leaf] >= kth) & (bounds[active, leaf] > -np.inf)
        active, leaf = active[useful], leaf[useful]
        for node in np.unique(leaf):
            some, rows = active[leaf == node], tree.rows[nodes[node]]
            found = queries[some] @ vectors[rows].T
            found[own[some][:, None] == ids[rows]] = -np.inf
            found = np.concatenate([scores[some], found], 1)
            label = np.concatenate([names[some], np.broadcast_to(ids[rows], (len(some), len(rows)))], 1)
            best = np.lexsort((label, -found), axis=1)[:, :k]
            scores[some], names[some] = np.take_along_axis(found, best, 1), np.take_along_axis(label, best, 1)
        if not len(active):
            break
    query, place = np.nonzero(scores > -np.inf)
    return own[query], names[query, place], scores[query, place].astype(np.int64)


def largest_products(table: DataFrame, k: int = 5, every: int = 50, scale: int = 256) -> DataFrame:
    """The ``k`` largest inner products for each row whose vec_id is divisible by ``every``, itself left out.

    Components x count as the integers floor(scale * x), so scores are exact
    integers, as long as they stay below 2**53. Returns query_id, rank from 1, vec_id
    and score; ties go to the smaller vec_id. Vectors that are null or hold null or
    non-finite parts take no part; vectors are compared with others of their length
    only. Repeated rows all count, unless they share the query's vec_id.
    """
    rows = usable(table).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    return search(rows, rows.filter(F.col("vec_id") % every == 0), k, _largest, "long", share=True)

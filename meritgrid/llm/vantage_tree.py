"""Approximate nearest neighbours by cosine, with a vantage-point tree per shard.

On unit vectors cosine order is distance order, so the triangle inequality applies.
A node splits its rows at the median distance from a vantage point; a query skips a
side that lies further away than its k-th neighbour so far. ``reach`` scales that
distance: one is exact, less skips more.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritgrid.llm.vectors import search, usable

LEAF = 256


class VantageTree:
    """A tree over unit vectors, searched by many queries at once."""

    def __init__(self, ids: np.ndarray, units: np.ndarray):
        self.ids, self.units = ids, units
        self.root = self._build(np.arange(len(ids)), np.random.default_rng(1))

    def _build(self, rows: np.ndarray, rng: np.random.Generator):
        if len(rows) <= LEAF:
            return rows
        point = self.units[rng.choice(rows)]
        away = np.linalg.norm(self.units[rows] - point, axis=1)
        middle = np.median(away)
        near = away <= middle
        if near.all():  # many rows at one distance
            near = away < middle
            if not near.any():
                return rows
        return point, away[near].max(), away[~near].min(), self._build(rows[near], rng), self._build(rows[~near], rng)

    def nearest(self, queries: np.ndarray, own: np.ndarray, k: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the 2 k nearest rows of each query but itself, best first; ids of missing ones are -1."""
        scores, ids = np.full((len(queries), 2 * k), -np.inf), np.full((len(queries), 2 * k), -1)

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                found = np.round(queries[active] @ self.units[node].T, 12)  # equal vectors score equally
                found[own[active][:, None] == self.ids[node]] = -np.inf
                found = np.concatenate([scores[active], found], 1)
                names = np.concatenate([ids[active], np.broadcast_to(self.ids[node], (len(active), len(node)))], 1)
                order = np.lexsort((names, -found), axis=1)[:, :2 * k]
                scores[active], ids[active] = np.take_along_axis(found, order, 1), np.take_along_axis(names, order, 1)
                return
            point, inner, outer, inside, outside = node
            away = np.linalg.norm(queries[active] - point, axis=1)

            def side(child, chosen: np.ndarray, gap: np.ndarray) -> None:
                radius = np.sqrt(np.maximum(0, 2 - 2 * np.maximum(scores[active[chosen], k - 1], -1))) + 1e-6
                visit(child, active[chosen][gap[chosen] <= reach * radius])

            first = away <= (inner + outer) / 2
            side(inside, first, away - inner)
            side(outside, ~first, outer - away)
            side(outside, first, outer - away)
            side(inside, ~first, away - inner)

        visit(self.root, np.arange(len(queries)))
        ids[scores == -np.inf] = -1
        return ids, scores


def nearest_neighbours(table: DataFrame, k: int = 5, every: int = 50, reach: float = 1.0) -> DataFrame:
    """The ``k`` nearest rows by cosine for each row whose vec_id is divisible by ``every``, itself left out.

    Returns query_id, rank from 1, vec_id and score (the cosine in double precision);
    ties go to the smaller vec_id. Vectors that are null, zero, or hold null or
    non-finite parts take no part; vectors are compared with others of their length
    only. Repeated rows all count, unless they share the query's vec_id.
    """

    def find(own, queries, ids, vectors, k, _):
        norms = np.linalg.norm(vectors, axis=1)
        lengths = np.linalg.norm(queries, axis=1)
        tree = VantageTree(ids, vectors / norms[:, None])
        found, _ = tree.nearest(queries / lengths[:, None], own, k, reach)
        query, place = np.nonzero(found >= 0)
        order = np.argsort(ids, kind="stable")
        row = order[np.searchsorted(ids[order], found[query, place])]
        exact = (queries[query] * vectors[row]).sum(1) / (lengths[query] * norms[row])
        return own[query], found[query, place], exact

    rows = usable(table).filter(F.exists("vector", lambda x: x != 0))
    return search(rows, rows.filter(F.col("vec_id") % every == 0), k, find, "double")

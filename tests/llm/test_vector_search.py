"""Vector searches against brute force over all rows."""

import math

import numpy as np
import pytest

from meritgrid.llm import vectors
from meritgrid.llm.ball_tree import largest_products
from meritgrid.llm.vantage_tree import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, shard string"


def made_up_vectors(n: int = 1500) -> list[tuple]:
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(30, 12))[rng.integers(0, 30, n)] + rng.normal(size=(n, 12)) * 0.3).astype(np.float32).tolist()
    data[100:140] = [data[7]] * 40
    data[0] = data[7]
    data[50], data[51], data[150], data[151] = None, [0.0] * 12, [float("nan")] + data[1][1:], [None] + data[1][1:]
    data[200], data[201], data[202] = [1.0, 2.0], [2.0, 1.0], []
    return [(i, x, i, "s") for i, x in enumerate(data)] + [(None, data[3], 0, None)]


def expected(rows, measure, zero):
    good = {i: np.array(x, float) for i, x, *_ in rows
            if i is not None and x and all(y is not None and math.isfinite(y) for y in x) and (zero or any(x))}
    result = []
    for q in sorted(i for i in good if i % 50 == 0):
        found = sorted((-measure(good[q], x), i) for i, x in good.items() if i != q and len(x) == len(good[q]))[:5]
        result += [(q, rank, i, -s) for rank, (s, i) in enumerate(found, 1)]
    return result


@pytest.mark.parametrize("shard", [8192, 300])
def test_nearest_neighbours(spark, monkeypatch, shard):
    monkeypatch.setattr(vectors, "SHARD", shard)
    rows = made_up_vectors()
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA)).orderBy("query_id", "rank").collect()
    want = expected(rows, lambda a, b: round(float((a * b).sum() / (np.linalg.norm(a) * np.linalg.norm(b))), 12), zero=False)
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == [x[:3] for x in want]
    assert np.allclose([r.score for r in found], [x[3] for x in want], atol=1e-11)


@pytest.mark.parametrize("shard", [8192, 300])
def test_largest_products(spark, monkeypatch, shard):
    monkeypatch.setattr(vectors, "SHARD", shard)
    rows = made_up_vectors()
    found = largest_products(spark.createDataFrame(rows, SCHEMA)).orderBy("query_id", "rank").collect()
    want = expected(rows, lambda a, b: int((np.floor(256 * a) * np.floor(256 * b)).sum()), zero=True)
    assert [tuple(r) for r in found] == want


def test_relaxed_pruning_keeps_most_neighbours_and_empty_tables_work(spark):
    docs = spark.createDataFrame(made_up_vectors(), SCHEMA)
    exact = {(r.query_id, r.vec_id) for r in nearest_neighbours(docs).collect()}
    fast = {(r.query_id, r.vec_id) for r in nearest_neighbours(docs, reach=0.7).collect()}
    assert len(exact & fast) >= 0.9 * len(exact)
    assert nearest_neighbours(docs.limit(0)).count() == largest_products(docs.limit(0)).count() == 0

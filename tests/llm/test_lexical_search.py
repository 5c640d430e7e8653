"""Ranked search equals a score of every document for every item."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from meritgrid.llm import lexical_search
from meritgrid.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def by_brute_force(docs, items, k):
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    total, length = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    found = []
    for item_id, text in set(items):
        hits = []
        for doc_id, bag in bags:
            m = 10 + 90 * bag.total() * total // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in set(terms(text)) if bag[t])
            if score > 0:
                hits.append((-score, doc_id is None, doc_id))
        found += [(item_id, i + 1, doc_id, -score) for i, (score, _, doc_id) in enumerate(sorted(hits)[:k])]
    return sorted(found, key=str)


def same(spark, docs, items, k=10):
    left, right = spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, search(left, right, k).collect()), key=str) == by_brute_force(docs, items, k)


@pytest.mark.parametrize("block", [1 << 22, 300])
def test_random_texts(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    rng = np.random.default_rng(3)
    names = [f"w{i}" for i in range(300)]
    chance = 1 / np.arange(1, 301)
    text = lambda n: " ".join(rng.choice(names, n, p=chance / chance.sum()))
    same(spark, [(i, text(rng.integers(0, 60))) for i in range(500)], [(i, text(12)) for i in range(9)], k=4)


def test_odd_rows(spark):
    docs = [(1, "A-b é9"), (1, "A-b é9"), (2, "a"), (3, "a"), (None, "a"), (4, None), (5, ""), (6, "zz " * 60_000 + "q"), (7, "long" * 3000)] + [(i, "other") for i in range(10, 25)]
    same(spark, docs, [(1, "a"), (1, "a"), (1, "b É é9"), (2, None), (3, "-"), (4, "zz long" + "long" * 2999), (5, "nowhere")], k=3)
    named = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as id", "2 as `a score`")
    items = spark.createDataFrame([(1, "a")], "item_id int, text string").selectExpr("*", "1 as id", "2 as query")
    assert search(named, items).count() == 5
    assert search(named.limit(0), items).count() == search(named, items.limit(0)).count() == 0


def test_all_documents(spark, data_root):
    docs, items = (spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet") for name in ("documents", "benchmark"))
    expected = by_brute_force([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.select("item_id", "text").collect()], 10)
    assert sorted(map(tuple, search(docs, items).collect()), key=str) == expected

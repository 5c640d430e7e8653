"""Collocations equal those of a count over all phrases."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from meritgrid.llm.phrases import collocations

SCHEMA = "doc_id long, lang string, text string"


def by_brute_force(rows, most, least, top):
    n, counts = Counter(), defaultdict(Counter)
    for _, lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, most + 1) for i in range(len(words) - k + 1))
    found = []
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if a >= least}
        inside = {(q[i:i + k], a) for q, a in often.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)}
        scored = []
        for p, a in often.items():
            if len(p) > 1 and (p, a) not in inside:
                score, k = min((1000 * a * n[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(found)


def same(spark, rows, most=5, least=5, top=2000, partitions=4):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    assert sorted(map(tuple, collocations(docs, most, least, top).collect())) == by_brute_force(rows, most, least, top)


def test_counts_of_random_texts(spark):
    rng = np.random.default_rng(5)
    names = ["the", "Of", "é", "x", "ab", "new", "york", "City", "rare1", "a.b", "q;", "\x00", "\n", "\t", "two  blanks"]
    chance = 1 / np.arange(1, len(names) + 1)
    texts = [" ".join(rng.choice(names, rng.integers(0, 400), p=chance / chance.sum())) for _ in range(120)]
    rows = [(i, ["en", "de", None][i % 3], text) for i, text in enumerate(texts)]
    same(spark, rows)
    same(spark, rows, most=3, least=2, top=7)


def test_odd_rows(spark):
    long = "same " * 30_000 + "w" * 5000 + " " + "one two three four five six. " * 50
    same(spark, [(1, "en", long), (1, "en", long), (2, None, None), (3, "und", "a b " * 9), (4, None, "a b"), (5, "", "\n \t"), (6, "fr", "b a." * 9)])
    docs = spark.createDataFrame([(1, "en", "x y")] * 3, SCHEMA).selectExpr("*", "1 as count", "2 as `a phrase`", "3 as words")
    assert [tuple(r) for r in collocations(docs, least=2).collect()] == [("en", 1, "x y", 3, 3, 3, 6, 2000)]
    assert collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", ["sf0.01"])
def test_all_documents(spark, data_root, size):
    docs = spark.read.parquet(f"{data_root}/{size}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "lang", "text").collect()]
    assert sorted(map(tuple, collocations(docs).collect())) == by_brute_force(rows, 5, 100, 2000)

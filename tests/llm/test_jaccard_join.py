"""Near-duplicate classes and link counts, against all pairs by brute force."""

import random

import pytest

from meritgrid.llm import jaccard_join
from meritgrid.llm.components import components
from meritgrid.llm.jaccard_join import keep_one_of_each, near_duplicates
from tests.llm.patterns import twins


def made_up_documents(seed: int) -> list[tuple]:
    """Invented texts: near copies by word edits, a family of many, exact copies, a shared passage, odd rows."""
    rng = random.Random(seed)
    text = lambda k: [f"w{rng.randrange(4000)}" for _ in range(k)]
    docs, shared = [], text(40)
    for _ in range(40):
        base = text(rng.randrange(30, 300))
        docs.append(base)
        for _ in range(rng.randrange(3)):
            near = base[:]
            for _ in range(rng.randrange(1, 6)):
                near[rng.randrange(len(near))] = "edit"
            docs.append(near)
        docs.append(shared + text(60))
    family = text(120)
    docs += [family[:i] + ["x"] + family[i + 1:] for i in range(0, 120, 2)] + [family] * 5
    rows = [" ".join(x) for x in docs] + ["", None, " \n", "two words", "two words", "two", "a " * 9000]
    return [(i, x, "s", i) for i, x in enumerate(rows)]


def expected(rows, n=5, least=0.8):
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").split()
        sets[i] = {tuple(words[j:j + n]) for j in range(max(1, len(words) - n + 1))} if words else set()
    near = {i: [j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= least * len(sets[i] | sets[j])] for i in sets}
    result = {}
    for i in sorted(sets):
        if i not in result:
            queue = [i]
            result[i] = i
            while queue:
                for j in near[queue.pop()]:
                    if j not in result:
                        result[j] = i
                        queue.append(j)
    return {i: (result[i], len(near[i])) for i in sets}


@pytest.mark.parametrize("bucket", [1000, 20])
def test_classes_and_links_match_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(jaccard_join, "BUCKET", bucket)
    rows = made_up_documents(bucket)
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string, members int")
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs).collect()}
    assert found == expected(rows)


def test_repeated_and_missing_ids(spark):
    same = "one two three four five six seven"
    docs = spark.createDataFrame([(None, same), (None, same), (4, same), (4, "other words"), (None, None)], "doc_id long, text string")
    rows = sorted(map(str, map(tuple, near_duplicates(docs).collect())))
    assert rows == sorted(map(str, [(None, 4, 2), (None, 4, 2), (4, 4, 2), (4, 4, 0), (None, None, 0)]))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_unlike_texts_with_repeated_and_missing_ids(spark):
    # made-up texts: eight unlike ones, each twice as it is and once with another end
    line = lambda k: " ".join(f"w{k}x{i}" for i in range(60))
    ids = [None, None, None, None, 7, 7, 7, 8]
    rows = [(i, text) for k, i in enumerate(ids) for text in (line(k), line(k), line(k) + " end")]
    rows += [(None, "a lone text"), (None, "another lone text"), (7, "the third lone text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates(docs).collect()
    assert sorted(r.n_links for r in found) == [0] * 3 + [2] * 24
    kept = keep_one_of_each(docs).collect()
    assert len(kept) == 11
    assert {r.text.removesuffix(" end") for r in kept} == {text.removesuffix(" end") for _, text in rows}


def test_components_of_a_long_path(spark):
    path = spark.range(100).selectExpr("(id * 37) % 101 a", "((id + 1) * 37) % 101 b")
    lone = spark.createDataFrame([(500, 501), (501, 501)], "a long, b long")
    found = {r.node: r.component for r in components(path.union(lone)).collect()}
    assert found == {i: 0 for i in range(101)} | {500: 500, 501: 500}


def test_long_patterned_words_differ(spark):
    docs = spark.createDataFrame([(i, f"one two {word} three four") for i, word in enumerate(twins())], "doc_id long, text string")
    assert {r.n_links for r in near_duplicates(docs).collect()} == {0}

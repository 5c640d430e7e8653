"""Removal of repeated passages, against a search of every window by brute force."""

import hashlib
import random
import re

import pytest

from meritgrid.llm.fm_index import remove_seen_passages, without_seen_passages
from meritgrid.llm.suffix_levels import remove_seen_bytes
from tests.llm.patterns import twins

SCHEMA = "doc_id long, text string, part string, shard int"


def made_up_documents(seed: int) -> list[tuple]:
    """Invented texts with shared passages, near copies, periodic stretches and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(60)]
    passage = [" ".join(rng.choices(vocabulary, k=n)) for n in (25, 40, 21)]
    docs = []
    for i in range(60):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randrange(0, 40))) for _ in range(3)]
        if i % 3 == 0:
            parts.insert(1, rng.choice(passage))
        docs.append((i * 3 % 61, rng.choice([" ", "\n", "  "]).join(parts), None, 1))
    copy = docs[5][1].split(" ")
    near = copy[:]
    near[len(near) // 2:len(near) // 2] = ["new"]
    odd = ["a b " * 60, "x" * 500, "", None, " \t\n", "short", " ".join(copy), " ".join(near), "a b " * 60, "c d\u0000 " * 30]
    docs += [(100 + i, text, "p", None) for i, text in enumerate(odd)]
    docs += [(None, passage[0], None, None), (7, passage[1], None, None), (7, passage[1], None, None)]
    return docs


def expected(docs, split, width):
    """Units of each document and which of them are repeats."""
    seen, result = set(), []
    for doc, text in sorted(((d, t) for d, t, *_ in docs), key=lambda x: (x[0] is not None, x[0] or 0, x[1] is not None, x[1] or "")):
        units = split(text or "")
        gone = [False] * len(units)
        for i in range(len(units) - width + 1):
            window = tuple(units[i:i + width])
            if window in seen:
                gone[i:i + width] = [True] * width
            seen.add(window)
        result.append((doc, units, gone))
    return result


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_match_brute_force(spark, seed):
    docs = made_up_documents(seed)
    rows = remove_seen_passages(spark.createDataFrame(docs, SCHEMA), digest=True).collect()
    want = [(doc, len(units), sum(gone), hashlib.sha256(" ".join(u for u, g in zip(units, gone) if not g).encode()).hexdigest())
            for doc, units, gone in expected(docs, lambda t: re.findall(r"[^\x20\x09-\x0D]+", t), 20)]
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, want))
    assert sum(x[2] for x in want) > 500


@pytest.mark.parametrize("seed", [1, 2])
def test_bytes_match_brute_force(spark, seed):
    docs = made_up_documents(seed)
    rows = remove_seen_bytes(spark.createDataFrame(docs, SCHEMA), digest=True).collect()
    want = []
    for doc, units, gone in expected(docs, lambda t: list(t.encode()), 100):
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        want.append((doc, len(units), sum(gone), runs, hashlib.sha256(bytes(u for u, g in zip(units, gone) if not g)).hexdigest()))
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, want))


def test_kept_text_and_empty_input(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (2, f"{text} tail")], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in remove_seen_passages(docs).collect()} == {1: text, 2: "tail"}
    assert {r.doc_id: bytes(r.kept) for r in remove_seen_bytes(docs).collect()} == {1: text.encode(), 2: b" tail"}
    assert remove_seen_passages(docs.limit(0)).count() == 0
    assert remove_seen_bytes(docs.limit(0)).count() == 0


def test_long_patterned_words_differ(spark):
    line = " ".join(f"w{i}" for i in range(10))
    docs = spark.createDataFrame([(i, f"{line} {word} {line}") for i, word in enumerate(twins())], "doc_id long, text string")
    assert [r.n_removed for r in remove_seen_passages(docs).collect()] == [0, 0]


def test_very_long_texts(spark):
    text = " ".join(f"w{i}" for i in range(200_000))
    docs = spark.createDataFrame([(2, text + " end"), (1, text)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in remove_seen_passages(docs).collect()} == {1: 0, 2: 200_000}
    assert {r.doc_id: r.n_removed for r in remove_seen_bytes(docs).collect()} == {1: 0, 2: len(text)}


def test_odd_column_names_stay(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text, "a", 2), (2, text, None, 3)], "doc_id long, text string, `page url.x` string, rest int")
    found = without_seen_passages(docs)
    assert found.columns == docs.columns
    assert {(r.doc_id, r.text, r["page url.x"], r.rest) for r in found.collect()} == {(1, text, "a", 2), (2, "", None, 3)}

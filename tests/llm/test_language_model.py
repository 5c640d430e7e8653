"""The model's scores against the textbook formula on small texts, and on held-out text."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meritgrid.llm.language_model import discounts, score_texts


def expected(rows):
    """Scores by direct counting; rows are (id, text, held out)."""
    tokens = {i: [*(w.lower() for w in (t or "").split()), None] for i, t, _ in rows}
    trained = [tokens[i] for i, _, out in rows if not out]
    single = Counter(w for own in trained for w in own)
    pairs = Counter(p for own in trained for p in zip(["", *own[:-1]], own))
    follows, context = Counter(w for _, w in pairs), Counter()
    for (v, _), c in pairs.items():
        context[v] += c
    of = lambda counts: discounts(tuple(sum(c == i for c in counts.values()) for i in range(1, 5)))
    cut, low = of(pairs), of(follows)
    rest = sum(low[min(c, 3) - 1] for c in follows.values()) / len(pairs)
    total, types = sum(single.values()), len(single)

    def chance(v, w):
        lower = (follows[w] - (low[min(follows[w], 3) - 1] if follows[w] else 0)) / len(pairs) + rest / (types + 1)
        if not context[v]:
            return lower
        c = pairs[v, w]
        free = sum(cut[min(n, 3) - 1] for (a, _), n in pairs.items() if a == v)
        return (c - (cut[min(c, 3) - 1] if c else 0) + free * lower) / context[v]

    return {i: (len(own), sum(single[w] > 0 for w in own), total, sum(math.log10((single[w] + 1) / (total + types + 1)) for w in own),
                sum(math.log10(chance(v, w)) for v, w in zip(["", *own[:-1]], own))) for i, own in tokens.items()}


def test_scores_match_the_formula(spark):
    rng = random.Random(4)
    words = [f"W{i}" for i in range(40)]
    rows = [(i, " ".join(rng.choices(words, [1 / (k + 1) for k in range(40)], k=rng.randrange(60))), i % 5 == 0) for i in range(80)]
    rows += [(100, None, False), (101, "", True), (102, "never seen w1", True), (103, "w0 " * 400, None)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, part boolean"), F.col("part")).collect()
    want = expected(rows)
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r)[2:] == pytest.approx(want[r.doc_id], rel=1e-6)


def test_learned_text_is_likelier_than_single_words_say(spark):
    rows = [(i, " ".join(f"a{(i + k) % 50}" for k in range(30)), i % 7 == 0) for i in range(300)]
    result = score_texts(spark.createDataFrame(rows, "doc_id long, text string, out boolean"), F.col("out"))
    assert result.filter("held_out and score <= base_score").count() == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b")], "doc_id long, text string")
    assert score_texts(docs.limit(0), F.lit(False)).count() == 0
    assert score_texts(docs, F.lit(True)).filter("score = 0 and train_tokens = 0").count() == 1

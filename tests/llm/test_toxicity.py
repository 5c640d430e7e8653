"""Held-out accuracy on invented texts with invented insults, some of them gapped."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from meritgrid.llm import toxicity
from meritgrid.llm.toxicity import CLASSES, DECAY, ENDS, STRETCH, drop_toxic, fit, probabilities, score_toxicity, stretch_scores

# made-up words for the test stand in for insults
BAD = ["gruxfop", "wobzak", "plimquort"]


def made_up_documents(n: int = 600):
    rng = random.Random(8)
    parts = ["the", "an", "tion", "er", "in", "re", "st", "ou", "ha", "en", "le"]
    docs, labels = [], []
    for i in range(n):
        words = ["".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(rng.randrange(20, 200))]
        toxic = i % 3 == 0
        if toxic:
            for _ in range(3):
                word = rng.choice(BAD)
                word = rng.choice([word, word.upper(), ".".join(word), word[:3] + "-*" + word[3:], word + rng.choice(parts)])
                words.insert(rng.randrange(len(words)), word)
        docs.append((i, " ".join(words), "x", 0.5))
        labels.append((i, int(toxic), 1))
    return docs, labels


def test_held_out_accuracy(spark):
    docs, labels = made_up_documents()
    docs += [(None, None, None, None), (1000, "", None, None), (1001, "word " * 20000, None, None), (1001, "!!!", None, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, toxic string, score double")
    marks = spark.createDataFrame([*labels, (5000, None, None), (5001, 1, 1)], "doc_id long, toxic int, held_out int")
    found = score_toxicity(table, marks, F.col("doc_id") % 5 == 0).collect()
    assert len(found) == len(docs) and all(0 <= r.score <= 1 for r in found)
    truth = dict(x[:2] for x in labels)
    tested = [(r.predicted, truth[r.doc_id]) for r in found if r.held_out and r.doc_id in truth]
    assert len(tested) == 120
    assert sum(a == b for a, b in tested) >= 0.95 * len(tested)
    assert all(r.predicted == 0 for r in found if r.doc_id is None or r.doc_id == 1000)
    kept = {r.doc_id for r in drop_toxic(table, marks).collect()}
    assert len(kept & {i for i in truth if truth[i]}) <= 10 and len(kept & {i for i in truth if not truth[i]}) >= 390


def test_short_insults():
    rng = random.Random(3)
    parts = ["the", "an", "tion", "er", "in", "re", "st", "ou", "ha", "en", "le"]
    toxic = np.arange(900) % 3 == 0
    texts = []
    for bad in toxic:
        words = ["".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(rng.randrange(20, 100))]
        if bad:  # made-up words of three and four letters stand in for insults
            words.insert(rng.randrange(len(words)), rng.choice(["gruk", "wob", "plim"]))
        texts.append(" ".join(words))
    model = fit(pa.array(texts[:600]), toxic[:600], np.ones(600))
    assert ((probabilities(pa.array(texts[600:]), model) >= 0.5) == toxic[600:]).mean() >= 0.95


def test_stretch_scores_are_kernel_sums():
    rng = np.random.default_rng(2)
    weights = rng.normal(size=1 << 15).astype(np.float32)
    codes = CLASSES[np.frombuffer(b"a made-up text of some length", np.uint8)]
    codes = codes[codes != 255]
    found = stretch_scores(codes, weights)
    for first, score in enumerate(found):
        # every three letters of the stretch whose last is among its last places, at most two letters skipped
        total = 0.0
        for c in range(first + STRETCH - ENDS, first + STRETCH):
            for b in range(c - 3, c):
                for a in range(max(b - 3, c - 4), b):
                    total += DECAY ** (c - a - 2) * weights[(int(codes[a]) << 10) | (int(codes[b]) << 5) | int(codes[c])]
        assert abs(total - score) < 1e-4


def test_training_in_small_steps_changes_nothing(monkeypatch):
    docs, labels = made_up_documents(150)
    texts, toxic = pa.array([text for _, text, *_ in docs]), np.array([t == 1 for _, t, _ in labels])
    whole = fit(texts, toxic, np.ones(150))
    monkeypatch.setattr(toxicity, "SPAN", 777)
    parts = fit(texts, toxic, np.ones(150))
    assert np.allclose(whole[0], parts[0], atol=1e-4) and np.allclose(whole[1:], parts[1:], atol=1e-3)


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(docs, none, F.lit(False)).filter("predicted = 0").count() == 2
    assert score_toxicity(docs.limit(0), none, F.lit(False)).count() == 0

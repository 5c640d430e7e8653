"""Toxicity scores from a subsequence string kernel and a support vector machine.

The kernel compares stretches of text by the three-letter subsequences they share;
each gap inside one lowers its weight. An insult therefore still matches when letters
are set apart, or other characters are put between them. The machine works on
Nyström features, the kernel values to a few landmark strings. Since it is linear in
the subsequences, what it has learned folds into one weight per subsequence, and a
text of any length is scored in one pass: its score is that of its worst stretch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritgrid.llm.hashing import text_slices

#: Distances between the letters of a subsequence, and the weight lost with each letter between them.
STEPS = ((1, 1), (1, 2), (2, 1), (1, 3), (2, 2), (3, 1))
DECAY = 0.6
#: Letters in a stretch, and how many of its places may end a subsequence.
STRETCH, ENDS = 12, 8
LANDMARKS = 160
#: Places in training texts that are worked on at a time.
SPAN = 1 << 17

#: Classes of bytes: 0 blank, 1-26 letters, 27-31 for other scripts and accents, 255 for what is skipped.
CLASSES = np.full(256, 255, np.uint8)
CLASSES[[32, *range(9, 14)]] = 0
CLASSES[65:91] = CLASSES[97:123] = np.arange(1, 27)
CLASSES[128:192] = 27 + np.arange(64) % 5


def letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes of all texts with blanks between them, and where each text starts."""
    codes = CLASSES[data]
    keep = codes != 255
    bounds = np.concatenate([[0], np.cumsum(keep)])[offsets]
    sizes = np.diff(bounds)
    starts = bounds[:-1] + STRETCH * np.arange(1, len(bounds))
    out = np.zeros(bounds[-1] + STRETCH * len(bounds), np.uint8)
    out[np.arange(bounds[-1]) + np.repeat(STRETCH * np.arange(1, len(bounds)), sizes)] = codes[keep]
    return out, np.append(starts, len(out))


def _ends(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weight of all subsequences that end at each place (along the last axis)."""
    wide = codes.astype(np.int32)
    total = np.zeros(codes.shape, np.float32)
    for one, two in STEPS:
        span = one + two
        found = weights[(wide[..., :-span] << 10) | (wide[..., one:-two] << 5) | wide[..., span:]]
        total[..., span:] += np.float32(DECAY ** (span - 2)) * found
    return total


def stretch_scores(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The score of the stretch that starts at each place."""
    sums = np.cumsum(_ends(codes, weights), dtype=np.float64)
    return sums[STRETCH - 1:] - sums[STRETCH - ENDS - 1:len(sums) - ENDS]


def _subsequences(stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each stretch's subsequences and their weights; those with a blank weigh nothing."""
    wide, ids, weights = stretches.astype(np.int32), [], []
    for one, two in STEPS:
        span = one + two
        last = np.arange(STRETCH - ENDS, STRETCH)
        a, b, c = wide[:, last - span], wide[:, last - two], wide[:, last]
        ids.append((a << 10) | (b << 5) | c)
        weights.append(np.where((a > 0) & (b > 0) & (c > 0), DECAY ** (span - 2), 0.0))
    return np.concatenate(ids, 1), np.concatenate(weights, 1).astype(np.float32)


def _machine(stretches: np.ndarray, toxic: np.ndarray, rng: np.random.Generator, cost: float = 3.0) -> np.ndarray:
    """Fit the support vector machine and fold it into a weight per subsequence."""
    marks = np.unique(stretches[toxic], axis=0)
    marks = marks[rng.permutation(len(marks))[:LANDMARKS * 3 // 4]]
    other = np.unique(stretches[~toxic], axis=0)
    marks = np.concatenate([marks, other[rng.permutation(len(other))[:LANDMARKS - len(marks)]]])
    ids, weights = _subsequences(marks)
    table = np.zeros((1 << 15, len(marks)), np.float32)
    np.add.at(table, (ids.ravel(), np.repeat(np.arange(len(marks)), ids.shape[1])), weights.ravel())
    table /= np.maximum(np.linalg.norm(table, axis=0), 1e-6)

    def kernel(rows: np.ndarray) -> np.ndarray:
        own, weight = _subsequences(rows)
        return np.concatenate([np.einsum("ij,ijk->ik", weight[i:i + 500], table[own[i:i + 500]]) for i in range(0, len(rows), 500)])

    values, vectors = np.linalg.eigh((table.T @ table).astype(np.float64))
    good = values > 1e-4 * values.max()
    whiten = vectors[:, good] / np.sqrt(values[good])
    features = np.concatenate([kernel(stretches) @ whiten, np.ones((len(stretches), 1))], 1)
    target = np.where(toxic, 1.0, -1.0)
    share = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum())) * len(toxic)
    solution, active = np.zeros(features.shape[1]), np.ones(len(target), bool)
    for _ in range(25):  # Newton steps of the squared hinge loss
        some, weight = features[active], cost * share[active, None]
        new = np.linalg.solve(some.T @ (some * weight) + np.eye(len(solution)), some.T @ (target[active] * weight[:, 0]))
        now = target * (features @ new) < 1
        if np.allclose(new, solution, atol=1e-6) or not now.any():
            break
        solution, active = new, now
    return (table @ (whiten @ new[:-1])).astype(np.float32)


def _strings(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where strings of five letters, and words of three or four, start; the strings; and what stands before them."""
    wide, apart = codes.astype(np.int32), STRETCH
    around = sum(wide[i:len(wide) - 4 + i] << (5 * i) for i in range(5))
    grams, size, inside = np.zeros_like(around), np.zeros_like(around), np.ones(len(around), bool)
    for i in range(5):  # a string ends at its first blank
        inside &= wide[i:len(wide) - 4 + i] > 0
        grams += np.where(inside, wide[i:len(wide) - 4 + i] << (5 * i), 0)
        size += inside
    starts = wide[apart - 1:len(around) - 1] == 0
    place = apart + np.flatnonzero((size[apart:] == 5) | ((size[apart:] > 2) & starts))
    return place, grams[place].astype(np.int64), around[place - apart]


class _Texts:
    """Training texts as letters. What is worked out about them is worked out in stretches of bounded size."""

    def __init__(self, texts: pa.Array, kept: np.ndarray, toxic: np.ndarray):
        parts, starts, size = [], [], 0
        for _, data, offsets in text_slices(texts):
            codes, own = letters(data, offsets)
            parts.append(codes[:-STRETCH])
            starts.append(own[:-1] + size)
            size += len(parts[-1])
        self.codes = np.concatenate([*parts, np.zeros(STRETCH, np.uint8)])
        self.starts = np.concatenate(starts)
        self.kept, self.toxic = kept, toxic

    def spans(self, end: int) -> Iterator[tuple[int, int, np.ndarray]]:
        """Ranges of places up to ``end``, and the text of each place."""
        for a in range(0, end, SPAN):
            b = min(end, a + SPAN)
            yield a, b, np.maximum(np.searchsorted(self.starts, np.arange(a, b), "right") - 1, 0)

    def scores(self, weights: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        for a, b, text in self.spans(len(self.codes) - STRETCH + 1):
            yield a, b, text, stretch_scores(self.codes[a:b + STRETCH - 1], weights)

    def best(self, weights: np.ndarray) -> np.ndarray:
        """The score of each text's worst stretch."""
        found = np.full(len(self.starts), -np.inf)
        for a, b, _, scores in self.scores(weights):
            own = np.maximum(np.searchsorted(self.starts - STRETCH // 2, np.arange(a, b), "right") - 1, 0)
            first = np.flatnonzero(np.append(True, np.diff(own) > 0))
            found[own[first]] = np.maximum(found[own[first]], np.maximum.reduceat(scores, first))
        return found

    def choose(self, rng: np.random.Generator, most: int, wanted: Callable[[], Iterator[np.ndarray]]) -> np.ndarray:
        """At most ``most`` of the places that ``wanted`` yields, in the same way each time it is called."""
        total = sum(len(x) for x in wanted())
        ranks, found, before = np.sort(rng.choice(total, min(total, most), replace=False)), [], 0
        for places in wanted():
            found.append(places[ranks[np.searchsorted(ranks, before):np.searchsorted(ranks, before + len(places))] - before])
            before += len(places)
        return np.concatenate(found) if found else np.zeros(0, np.int64)

    def telling(self) -> Callable[[], Iterator[np.ndarray]]:
        """Places in toxic text of telling strings, which stand in many more surroundings in toxic than in clean text.

        These are strings of five letters without a blank, and whole words of three or four letters;
        shorter ones hold no subsequence to learn.
        Counting surroundings instead of texts keeps copies of one toxic text from
        making all its words suspicious.
        """
        def strings() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
            for a, b, text in self.spans(len(self.codes) - 4):
                low = max(0, a - STRETCH)
                own = np.maximum(np.searchsorted(self.starts, np.arange(low, b + 4), "right") - 1, 0)
                place, grams, around = _strings(np.where(self.kept[own], self.codes[low:b + 4], 0))
                yield place + low, grams, around, self.toxic[text[place + low - a]]

        parts, counts = 1 + len(self.codes) // (1 << 24), []
        for part in range(parts):  # so that the surroundings of few strings at a time are held
            seen = [np.unique(((grams << 26) | (around.astype(np.int64) << 1) | toxic)[grams % parts == part]) for _, grams, around, toxic in strings()]
            found = np.unique(np.concatenate(seen))
            names, which = np.unique(found >> 26, return_inverse=True)
            bad = found & 1 == 1
            counts.append((names, np.bincount(which, bad), np.bincount(which, ~bad)))
        names, hits, misses = (np.concatenate(x) for x in zip(*counts, strict=True))
        ratio = (hits / self.weigh(True)) / ((misses + 0.5) / self.weigh(False))
        good = names[(hits >= max(3, 0.002 * hits.max(initial=0))) & (ratio > 20)]
        found = [place[np.isin(grams, good) & toxic] for place, grams, _, toxic in strings()]
        return lambda: iter(found)

    def weigh(self, toxic: bool) -> int:
        """Places in toxic or in clean texts, at least 1."""
        sizes = np.diff(np.append(self.starts, len(self.codes)))
        sizes[0] += self.starts[0]
        return max(1, int(sizes[self.toxic == toxic].sum()))


def _steepness(scores: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """A logistic curve from scores to probabilities, with slightly softened targets."""
    rows = np.stack([scores, np.ones(len(scores))], 1)
    goal = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    curve = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ curve, -30, 30)))
        slope = rows.T @ (weight * (chance - goal)) + 1e-3 * curve
        bend = rows.T @ (rows * (weight * chance * (1 - chance))[:, None]) + 1e-3 * np.eye(2)
        curve -= np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(max(curve[0], 1e-3)), float(curve[1])


def fit(texts: pa.Array, toxic: np.ndarray, weight: np.ndarray, seed: int = 1) -> tuple[np.ndarray, float, float]:
    """Weights per subsequence, and the curve that turns a text's score into a probability."""
    rng = np.random.default_rng(seed)
    kept = rng.random(len(texts)) < 0.75  # the others set the curve
    known = _Texts(texts, kept, toxic)
    learn = kept & ~toxic

    def inner() -> Iterator[np.ndarray]:
        for a, b, text in known.spans(len(known.codes) - STRETCH + 1):
            yield a + np.flatnonzero(learn[text] & (known.codes[a:b] > 0))

    good, bad = known.choose(rng, 6000, known.telling()), known.choose(rng, 12000, inner)
    if not len(good) or not len(bad):
        return np.zeros(1 << 15, np.float32), 1e-3, float(np.log((weight[toxic].sum() + 1) / (weight[~toxic].sum() + 1)))
    windows = np.lib.stride_tricks.sliding_window_view(known.codes, STRETCH)
    good = np.clip(good - 5, 0, len(windows) - 1)
    for turn in range(3):
        rows = np.concatenate([windows[good], windows[bad]])
        weights = _machine(rows, np.arange(len(rows)) < len(good), rng)
        best = known.best(weights)

        if turn < 2:  # go on with the stretches of clean text that look worst
            hard = [a + np.flatnonzero((scores >= 0.8 * best[text]) & learn[text]) for a, _, text, scores in known.scores(weights)]
            bad = np.union1d(bad, known.choose(rng, 8000, lambda: iter(hard)))
    steep, base = _steepness(best[~kept], toxic[~kept], weight[~kept])
    return weights, steep, base


def learn(docs: DataFrame, labels: DataFrame, held_out: Column, most: int) -> tuple[np.ndarray, float, float]:
    """Train on at most ``most`` toxic and as many clean texts, those with the least hashes of their ids."""
    known = labels.filter("doc_id is not null and toxic in (0, 1)").filter(~held_out).select("doc_id", "toxic")
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    ids = [r for value in (0, 1) for r in known.filter(F.col("toxic") == value)
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).collect()]
    some = docs.filter(F.col("doc_id").isin([r.doc_id for r in ids])).select("doc_id", "text").filter("text is not null")
    texts = some.toArrow().combine_chunks()
    place = {doc_id: i for i, doc_id in enumerate(texts["doc_id"].to_pylist())}
    rows = [(place[r.doc_id], r.toxic == 1) for r in ids if r.doc_id in place]
    toxic = np.array([t for _, t in rows], bool)
    if not toxic.any() or toxic.all():
        return np.zeros(1 << 15, np.float32), 1e-3, 5.0 if toxic.any() else -5.0
    weight = np.where(toxic, sizes[1] / toxic.sum(), sizes[0] / (~toxic).sum())
    texts = texts["text"].cast(pa.large_string()).take(pa.array([i for i, _ in rows], pa.int64()))
    return fit(texts, toxic, weight / weight.mean())


def probabilities(texts: pa.Array, model: tuple[np.ndarray, float, float]) -> np.ndarray:
    """How likely each text is toxic."""
    weights, steep, base = model
    found = [np.zeros(0)]
    for _, data, offsets in text_slices(texts):
        codes, starts = letters(data, offsets)
        scores = stretch_scores(codes, weights)
        best = np.maximum.reduceat(scores, np.minimum(starts[:-1] - STRETCH // 2, len(scores) - 1))
        found.append(1 / (1 + np.exp(-np.clip(steep * best + base, -30, 30))))
    return np.concatenate(found)


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, most: int = 1200) -> DataFrame:
    """Score every text of ``docs``; ``labels`` (doc_id, toxic) teach except where ``held_out`` is true.

    Training uses at most ``most`` texts of each kind; all texts are scored in full.
    Returns doc_id, held_out, score from 0 to 1 and predicted (1 if the score is at
    least 0.5). Null and empty texts get the score of a text without any sign. Null
    labels teach nothing, a doc_id may be null or repeated, and other columns are ignored.
    """
    model = learn(docs, labels, held_out, most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = probabilities(batch["text"], model)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(chance), pa.array((chance >= 0.5).astype(np.int32))],
                names=["doc_id", "held_out", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return rows.mapInArrow(run, f"doc_id {kind}, held_out boolean, score double, predicted int")


def drop_toxic(docs: DataFrame, labels: DataFrame, most: int = 1200) -> DataFrame:
    """The rows of ``docs`` that are not predicted to be toxic, unchanged; all labels teach.

    Null and empty texts stay unless most labelled texts are toxic; repeated rows share one fate.
    """
    model = learn(docs, labels, F.lit(False), most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(probabilities(batch["text"], model) < 0.5))

    return docs.mapInArrow(run, docs.schema)

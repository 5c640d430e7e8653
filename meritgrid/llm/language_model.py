"""An interpolated modified Kneser-Ney bigram model, counted on all executors and read by mapping.

Words are 64-bit hashes. The sorted array of distinct hashes is the vocabulary, and a
word's place in it is its id; a pair of ids is one 64-bit key. Every table is cut into
ranges of ids, one file each, which the counting tasks write to a shared folder and
the scoring tasks map into memory, so that only the pages they touch are read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritgrid.llm.hashing import U64, text_slices, words
from meritgrid.llm.storage import shared_folder

SLICE = 1 << 20


class Model(NamedTuple):
    """Where the tables are, and the totals that all scores share."""

    folder: str
    ranges: int
    before: tuple[int, ...]  # words in the ranges up to each, then all words
    texts: int
    tokens: int
    discounts: tuple[float, ...]
    lower: tuple[float, float, float, float, float]  # discounts of continuation counts, pairs, weight of the uniform rest

    @property
    def types(self) -> int:
        return self.before[-1] + (self.texts > 0)


def discounts(counts: tuple[int, ...]) -> tuple[float, float, float]:
    """The modified discounts for counts of 1, 2 and more, from how many entries occur 1, 2, 3 and 4 times."""
    n = [max(x, 0) for x in counts]
    if min(n) == 0:
        return 0.5, 0.75, 0.9  # too little text for the estimates
    base = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(k + 1 - (k + 2) * base * n[k + 1] / n[k], 0.05), k + 0.95) for k in range(3))


def _save(folder: str, name: str, array: np.ndarray) -> None:
    """Write a file at once: a repeated task replaces it with the same content."""
    part = f"{folder}/{name}.{uuid.uuid4().hex}"
    with open(part, "wb") as file:
        np.save(file, array)
    os.replace(part, f"{folder}/{name}.npy")


@lru_cache(maxsize=4096)
def _load(folder: str, name: str) -> np.ndarray:
    return np.load(f"{folder}/{name}.npy", mmap_mode="r")


def _range_of_hash(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return (((hashes >> U64(32)) * U64(ranges)) >> U64(32)).astype(np.int64)


def _cuts(own: np.ndarray, ranges: int) -> list[tuple[int, slice]]:
    """The stretch of each range in an array sorted by range."""
    at = np.searchsorted(own, np.arange(ranges + 1))
    return [(i, slice(at[i], at[i + 1])) for i in range(ranges) if at[i + 1] > at[i]]


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


class Tables:
    """Look-ups in a model whose vocabulary is complete."""

    def __init__(self, folder: str, ranges: int, before: tuple[int, ...]):
        self.folder, self.ranges, self.before = folder, ranges, np.array(before)
        self.start, self.end, self.unknown = before[-1], before[-1] + 1, before[-1] + 2

    def range_of(self, ids: np.ndarray) -> np.ndarray:
        return ids * self.ranges // (self.unknown + 1)

    def first_id(self, own: int) -> int:
        return -(-own * (self.unknown + 1) // self.ranges)

    def sequence(self, data: np.ndarray, offsets: np.ndarray):
        """Ids of all tokens, each text ended by the end mark, those before them, and their counts; the text of each."""
        hashes, bounds = words(data, offsets, lower=True)
        distinct, place = np.unique(hashes, return_inverse=True)
        ids, counts = np.full(len(distinct), self.unknown), np.zeros(len(distinct), np.int64)
        for own, part in _cuts(_range_of_hash(distinct, self.ranges), self.ranges):
            table = _load(self.folder, f"words-{own}")
            if len(table):
                at = np.minimum(np.searchsorted(table, distinct[part]), len(table) - 1)
                known = table[at] == distinct[part]
                ids[part] = np.where(known, at + self.before[own], self.unknown)
                counts[part] = np.where(known, _load(self.folder, f"counts-{own}")[at], 0)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds) + 1)
        after, seen = np.full(len(text), self.end), np.full(len(text), -1)
        spot = np.arange(len(hashes)) + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        after[spot], seen[spot] = ids[place], counts[place]
        before = np.roll(after, 1)
        before[bounds[:-1] + np.arange(len(bounds) - 1)] = self.start
        return after, before, seen, text


def _packed(batches: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*batches, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], names=names)


def _all(table: pa.Table, column: str, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), dtype)


def train(docs: DataFrame) -> Model:
    """Count all texts of ``docs`` (``text``; nulls are empty) and write the model's tables."""
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    uri = shared_folder(spark, "language-model")
    if not uri.startswith("file:"):
        raise ValueError("tables are mapped into memory: spark.checkpoint.dir must be a file system mounted on all executors")
    folder = "/" + uri.removeprefix("file:").lstrip("/")
    texts = docs.select(F.col("text").cast("string").alias("text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch["text"], SLICE):
                keys, counts = np.unique(words(data, offsets, lower=True)[0], return_counts=True)
                yield _packed([(own, keys[x].tobytes(), counts[x].astype(np.uint32).tobytes())
                               for own, x in _cuts(_range_of_hash(keys, ranges), ranges)], ["part", "keys", "counts"])

    def write_words(table: pa.Table) -> pa.Table:
        own = table["part"][0].as_py()
        keys, counts = _summed(_all(table, "keys", U64), _all(table, "counts", np.uint32).astype(np.int64))
        os.makedirs(folder, exist_ok=True)
        _save(folder, f"words-{own}", keys)
        _save(folder, f"counts-{own}", counts)
        return pa.table({"part": pa.array([own], pa.int32()), "words": [len(keys)], "tokens": pa.array([int(counts.sum())])})

    def grouped(df: DataFrame, task, schema: str) -> DataFrame:
        return df.groupBy("part").applyInArrow(task, schema)

    sizes = grouped(texts.mapInArrow(count_words, "part int, keys binary, counts binary"), write_words,
                    "part int, words long, tokens long").collect()  # one row per range
    own = {r.part: r for r in sizes}
    before = tuple(np.concatenate([[0], np.cumsum([own[i].words if i in own else 0 for i in range(ranges)])]).tolist())
    total = texts.count()
    os.makedirs(folder, exist_ok=True)
    for i in set(range(ranges)) - set(own):
        _save(folder, f"words-{i}", np.zeros(0, U64))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = Tables(folder, ranges, before)
        for batch in batches:
            for _, data, offsets in text_slices(batch["text"], SLICE):
                after, ahead, _, _ = tables.sequence(data, offsets)
                keys, counts = np.unique((ahead << 32) | after, return_counts=True)
                # the halves of sorted keys compress well on their own
                yield _packed([(own, (keys[x] >> 32).astype(np.uint32).tobytes(), keys[x].astype(np.uint32).tobytes(),
                                counts[x].astype(np.uint32).tobytes())
                               for own, x in _cuts(tables.range_of(keys >> 32), ranges)], ["part", "high", "low", "counts"])

    def write_pairs(table: pa.Table) -> pa.Table:
        tables, own = Tables(folder, ranges, before), table["part"][0].as_py()
        keys = (_all(table, "high", np.uint32).astype(np.int64) << 32) | _all(table, "low", np.uint32)
        keys, counts = _summed(keys, _all(table, "counts", np.uint32).astype(np.int64))
        _save(folder, f"pairs-{own}", keys)
        _save(folder, f"single-{own}", np.minimum(counts, 255).astype(np.uint8))
        often = np.flatnonzero(counts >= 255)
        _save(folder, f"often-{own}", np.stack([often, counts[often]]))
        # per word before: its count, and how many words follow it once, twice and more often
        base = tables.first_id(own)
        size = tables.first_id(own + 1) - base
        ahead = (keys >> 32) - base
        kinds = [np.bincount(ahead, counts, size), *(np.bincount(ahead[x], minlength=size) for x in (counts == 1, counts == 2, counts > 2))]
        _save(folder, f"contexts-{own}", np.stack(kinds, 1).astype(np.float32 if counts.sum() < 2**24 else np.float64))
        after, different = np.unique(keys & 0xFFFFFFFF, return_counts=True)
        spread = [str([int((counts == i).sum()) for i in range(1, 5)]).encode()]
        rows = [(to, after[x].astype(np.uint32).tobytes(), different[x].astype(np.uint32).tobytes(), spread.pop() if spread else b"")
                for to, x in _cuts(tables.range_of(after), ranges)]
        return pa.Table.from_batches([_packed(rows, ["part", "after", "different", "spread"])])

    def write_followers(table: pa.Table) -> pa.Table:
        """Per word, how many different words it follows."""
        tables, own = Tables(folder, ranges, before), table["part"][0].as_py()
        base = tables.first_id(own)
        found = np.bincount(_all(table, "after", np.uint32).astype(np.int64) - base, _all(table, "different", np.uint32),
                            tables.first_id(own + 1) - base).astype(np.int64)
        _save(folder, f"follows-{own}", found)
        spread = np.array([x.strip(b"[]").split(b", ") for x in table["spread"].to_pylist() if x], np.int64).reshape(-1, 4).sum(0)
        again = [int((found == i).sum()) for i in range(1, 5)] + [int((found > 2).sum()), int(found.sum())]
        return pa.table({f"n{i}": [int(x)] for i, x in enumerate([*spread, *again])})

    pairs = grouped(texts.mapInArrow(count_pairs, "part int, high binary, low binary, counts binary"), write_pairs,
                    "part int, after binary, different binary, spread binary")
    names = [f"n{i}" for i in range(10)]
    sums = grouped(pairs, write_followers, ", ".join(f"{x} long" for x in names)).agg(*(F.sum(x) for x in names)).first()
    sums = [x or 0 for x in sums]
    low = discounts(tuple(sums[4:8]))
    rest = (low[0] * sums[4] + low[1] * sums[5] + low[2] * sums[8]) / max(1, sums[9])
    return Model(folder, ranges, before, total, sum(r.tokens for r in sizes) + total, discounts(tuple(sums[:4])), (*low, sums[9], rest))


def _table(folder: str, name: str, own: int) -> np.ndarray | None:
    """A range's table; ranges without pairs have none."""
    return _load(folder, f"{name}-{own}") if os.path.exists(f"{folder}/{name}-{own}.npy") else None


def _log_probabilities(model: Model, tables: Tables, after: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """log10 of each word's probability after the word ahead of it."""
    cut, low = np.array([0.0, *model.discounts]), np.array([0.0, *model.lower[:3]])
    distinct, place = np.unique((ahead << 32) | after, return_inverse=True)
    second, back = np.unique(distinct & 0xFFFFFFFF, return_inverse=True)
    follows = np.zeros(len(second))
    for own, part in _cuts(tables.range_of(second), model.ranges):
        table = _table(model.folder, "follows", own)
        if table is not None:
            follows[part] = table[second[part] - tables.first_id(own)]
    uniform = 1 / (model.types + 1)
    single = (follows - low[np.minimum(follows, 3).astype(np.int64)]) / max(1, model.lower[3]) + (model.lower[4] or 1.0) * uniform
    chance = single[back]
    for own, part in _cuts(tables.range_of(distinct >> 32), model.ranges):
        keys = _table(model.folder, "pairs", own)
        if keys is None:
            continue
        at = np.minimum(np.searchsorted(keys, distinct[part]), len(keys) - 1)
        count = np.where(keys[at] == distinct[part], _load(model.folder, f"single-{own}")[at], 0).astype(np.int64)
        spot, real = _load(model.folder, f"often-{own}")
        high = count == 255
        count[high] = real[np.searchsorted(spot, at[high])]
        context = _load(model.folder, f"contexts-{own}")[(distinct[part] >> 32) - tables.first_id(own)].astype(np.float64)
        total = context[:, 0]
        mixed = (count - cut[np.minimum(count, 3)] + (context[:, 1:] @ cut[1:]) * chance[part]) / np.maximum(total, 1)
        chance[part] = np.where(total > 0, mixed, chance[part])
    return np.log10(chance)[place]


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on the rows where ``held_out`` is not true, and score all rows.

    Tokens are the lower-cased (A-Z) words of a text and one end mark. Returns
    doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability under single words with one added to each count)
    and score (under the bigram model). Null and empty texts are a lone end mark; a
    null ``held_out`` counts as false; equal rows and other columns do not matter.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = train(rows.filter(~F.col("held_out")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = Tables(model.folder, model.ranges, model.before)
        for batch in batches:
            for row, data, offsets in text_slices(batch["text"], SLICE):
                after, ahead, seen, text = tables.sequence(data, offsets)
                seen[seen < 0] = model.texts
                size = len(offsets) - 1
                base = np.log10((seen + 1) / (model.tokens + model.types + 1))
                own = batch.slice(row, size)
                yield pa.RecordBatch.from_arrays(
                    [own["doc_id"], own["held_out"], pa.array(np.bincount(text, minlength=size)),
                     pa.array(np.bincount(text, seen > 0, size).astype(np.int64)), pa.repeat(pa.scalar(model.tokens, pa.int64()), size),
                     pa.array(np.bincount(text, base, size)),
                     pa.array(np.bincount(text, _log_probabilities(model, tables, after, ahead), size))],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                "base_score double, score double")

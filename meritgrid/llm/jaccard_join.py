"""Near-duplicate search: a Jaccard similarity join on word n-grams along chosen paths.

A text is the set of its n-grams. In every run each set picks, by a common hash,
about 1 / threshold of its members and enters a bucket for each; similar sets likely
pick a common one. Buckets that are still large split again on sampled members of
the sets' sketches, small ones compare all their sketches, and runs repeat until
the target recall. What the sketches find only groups the candidates: each group
then compares its exact sets, in blocks if it is large, so every link is verified
and counted once, and copies of one set travel as one row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritgrid.llm.bitmaps import likely_in
from meritgrid.llm.components import components
from meritgrid.llm.hashing import U64, WindowHash, mix, text_slices, words
from meritgrid.llm.storage import stored

#: Least hashes that a sketch keeps, one byte each.
SKETCH = 64
#: Buckets above this size are split again; blocks of exact sets hold at most this many.
BUCKET = 1000
#: Stands for a null doc_id in joins.
NO_ID = -(2**63)


def ngram_sets(column: pa.Array, n: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The n-gram hashes of each text, sorted and distinct; a text of fewer words is one gram."""
    for row, data, offsets in text_slices(column):
        hashes, bounds = words(data, offsets)
        windows = WindowHash(hashes)
        grams = windows.grams(n) if len(hashes) >= n else np.zeros(0, U64)
        sets = []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            own = grams[a:b - n + 1] if b - a >= n else windows.of(np.array([a]), np.array([b])) if b > a else grams[:0]
            sets.append(np.unique(own))
        yield row, sets


def _sketch(members: np.ndarray) -> bytes:
    """For each of 64 classes of members, a byte of the least one; 0 for none."""
    hashes = np.sort(mix(members))
    # the low bits name the class, the high bits order it
    place, first = np.unique(hashes & U64(SKETCH - 1), return_index=True)
    sketch = np.zeros(SKETCH, np.uint8)
    sketch[place.astype(np.int64)] = (hashes[first] >> U64(8)).astype(np.uint8) | np.uint8(1)
    return sketch.tobytes()


def _similar(one: np.ndarray, others: np.ndarray, least: float) -> np.ndarray:
    filled = ((one | others) > 0).sum(1)
    return ((one == others) & (others > 0)).sum(1) >= least * filled


def _groups(sketches: np.ndarray, least: float) -> list[np.ndarray]:
    """Connected groups of similar sketches, each compared with those not yet placed."""
    left, found = np.arange(len(sketches)), []
    while len(left) > 1:
        group, left = [left[:1]], left[1:]
        queue = [int(group[0][0])]
        while queue and len(left):
            near = _similar(sketches[queue.pop()], sketches[left], least)
            if near.any():
                group.append(left[near])
                queue.extend(left[near].tolist())
                left = left[~near]
        if len(group) > 1:
            found.append(np.concatenate(group))
    return found


def _split(sketches: np.ndarray, least: float, rng: np.random.Generator, depth: int = 0) -> Iterator[np.ndarray]:
    """Groups within a bucket, splitting it on sampled sketch members while that makes it smaller."""
    if len(sketches) <= BUCKET or depth == 8:
        yield from _groups(sketches, least)
        return
    for place in rng.choice(SKETCH, 3, replace=False):
        values = sketches[:, place]
        order = np.argsort(values, kind="stable")
        parts = np.split(order, np.flatnonzero(np.diff(values[order])) + 1)
        if max(map(len, parts)) > 0.5 * len(sketches):
            yield from _groups(sketches, least)
            return
        for own in parts:
            if len(own) > 1:
                for group in _split(sketches[own], least, rng, depth + 1):
                    yield own[group]


def _links(sets: list[np.ndarray], least: float) -> np.ndarray:
    """Which pairs of sets are similar enough, exactly."""
    sizes = np.array([len(x) for x in sets])
    _, member, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), counts > 1
    row, column = row[shared[member]], (np.cumsum(shared) - 1)[member[shared[member]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(64, (1 << 21) // len(sets))
    for first in range(0, int(shared.sum()), width):
        own = slice(*np.searchsorted(column, [first, first + width]))
        block = np.zeros((len(sets), min(width, int(shared.sum()) - first)), np.float32)
        block[row[own], column[own] - first] = 1
        common += block @ block.T
    similar = common >= least * (sizes[:, None] + sizes - common) - 1e-4
    np.fill_diagonal(similar, False)
    return similar


def _roots(similar: np.ndarray) -> np.ndarray:
    """The first node of each node's connected component."""
    root = np.full(len(similar), -1)
    for i in range(len(similar)):
        if root[i] < 0:
            root[i], new = i, np.array([i])
            while len(new):
                new = np.flatnonzero(similar[new].any(0) & (root < 0))
                root[new] = i
    return root


def near_duplicates(docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """One row per row of ``docs``: doc_id, class_id, n_links.

    Two documents are linked if the Jaccard similarity of their sets of ``n``
    consecutive words is at least ``threshold``; ``n_links`` counts the other
    documents linked to this one, copies included. Documents connected by links
    share a ``class_id``, the least doc_id among them. Texts of 1 to n - 1 words
    match only as a whole; empty and null texts have no links and are classes of
    their own. A null doc_id stays null and names
    no class that has another id; other columns are ignored.
    """
    return _classes(docs, n, threshold, recall).select("doc_id", "class_id", "n_links")


def _classes(docs: DataFrame, n: int, threshold: float, recall: float) -> DataFrame:
    """The rows of ``near_duplicates``, with text_key, a hash of the text, and class_key, null without words.

    Ids may be missing or repeated, so class_key tells classes apart where class_id does not.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = math.ceil(math.log(1 - recall) / -1)  # a run misses a pair at the threshold with probability 1 / e
    seeds = mix(np.arange(1, runs + 1, dtype=U64))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in ngram_sets(batch["text"], n):
                prints, sketches, keys = [], [], []
                for own in sets:
                    if not len(own):
                        prints.append(None), sketches.append(None), keys.append([])
                        continue
                    prints.append(int(WindowHash(own).of(np.array([0]), np.array([len(own)])).view(np.int64)[0]))
                    sketches.append(_sketch(own))
                    chance = U64(min(2**64 - 1, int(2**64 / (threshold * len(own)))))
                    keys.append(np.unique(np.concatenate([x[x <= chance] for x in (mix(own ^ s) for s in seeds)])).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(sets)), batch["text_key"].slice(row, len(sets)), pa.array(prints, pa.int64()), pa.array(sketches, pa.binary()),
                     pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "text_key", "print", "sketch", "keys"])

    def candidates(table: pa.Table) -> pa.Table:
        key, prints = table["key"].to_numpy(), table["print"].to_numpy()
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)
        order = np.argsort(key, kind="stable")
        cuts = np.flatnonzero(np.diff(key[order])) + 1
        starts, ends = np.append(0, cuts), np.append(cuts, len(key))
        edges, rng = [], np.random.default_rng(1)
        for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
            own = order[a:b]
            for group in _split(sketches[own], threshold - 0.25, rng):
                nodes = prints[own[group]]
                edges.append(np.stack([nodes, np.full(len(nodes), nodes.min())]))
        a, b = np.unique(np.concatenate(edges, 1), axis=1) if edges else np.zeros((2, 0), np.int64)
        return pa.table({"a": a, "b": b})

    def verify(table: pa.Table) -> pa.Table:
        """Link counts, and enough links to connect what is connected."""
        table = table.sort_by([("component", "ascending"), ("low", "ascending"), ("high", "ascending")])
        component, low, high, block, prints, members = (
            table[c].to_numpy() for c in ("component", "low", "high", "block", "print", "members"))
        cuts = np.flatnonzero((np.diff(component) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
        grams, found = table["grams"], []
        for a, b in zip([0, *cuts], [*cuts, len(table)], strict=True):
            similar = _links([np.frombuffer(x.as_py(), U64) for x in grams[a:b]], threshold)
            if low[a] != high[a]:
                similar &= block[a:b, None] != block[a:b]
            found.append(np.stack([prints[a:b], prints[a:b][_roots(similar)], similar @ members[a:b]]))
        found = np.concatenate(found, 1)
        return pa.table(dict(zip(("a", "b", "links"), found, strict=True)))

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in ngram_sets(batch["text"], n):
                own = batch.slice(row, len(sets)).drop_columns("text")
                yield own.append_column("grams", pa.array([x.tobytes() for x in sets], pa.binary()))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = stored(texts.withColumn("text_key", F.xxhash64("text")).mapInArrow(
        prepare, "doc_id long, text_key long, print long, sketch binary, keys array<long>"), "sketches")
    classes = sketched.filter("print is not null").groupBy("print").agg(
        F.min("doc_id").alias("first"), F.min(F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text_key")).alias("own"),
        F.count(F.lit(1)).alias("members"), F.first("sketch").alias("sketch"), F.first("keys").alias("keys"))
    classes = stored(classes, "classes")
    buckets = classes.select("print", "sketch", F.explode("keys").alias("key")).withColumn("shard", F.pmod("key", F.lit(shards)))
    groups = components(buckets.groupBy("shard").applyInArrow(candidates, "a long, b long"))
    groups = stored(groups.withColumnRenamed("node", "print").join(classes, "print").select(
        "print", "component", "members", "own.*"), "groups")
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BUCKET).cast("int").alias("blocks"))
    # one copy of each set, read from its first document; rows may repeat an id with another text, or both
    texts = texts.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("text_key"), "text")
    # most texts have no candidate and stay where they are
    sets = (likely_in(texts, "text_key", groups).join(groups, ["id", "text_key"]).dropDuplicates(["id", "text_key"])
        .select("text", "print", "component", "members")
        .mapInArrow(with_sets, "print long, component long, members long, grams binary")
        .join(sizes, "component").withColumn("block", F.pmod("print", F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        .withColumn("shard", F.pmod(F.xxhash64("component", "low", "high"), F.lit(4 * shards))))
    links = stored(sets.drop("blocks", "other").groupBy("shard").applyInArrow(verify, "a long, b long, links long"), "links")
    counts = links.groupBy(F.col("a").alias("print")).agg(F.sum("links").alias("links"))
    joined = components(links.select("a", "b")).withColumnRenamed("node", "print")
    least = joined.join(classes, "print").groupBy("component").agg(F.min("first").alias("class_id"))
    classes = (classes.select("print", "first", "members").join(counts, "print", "left")
               .join(joined.join(least, "component"), "print", "left")
               .select("print", F.coalesce("class_id", "first").alias("class_id"), F.coalesce("component", "print").alias("class_key"),
                       (F.coalesce("links", F.lit(0)) + F.col("members") - 1).alias("n_links")))
    return sketched.select("doc_id", "text_key", "print").join(classes, "print", "left").select(
        "doc_id", F.when(F.col("print").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), "text_key", "class_key")


def keep_one_of_each(docs: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each class only the first document stays.

    First is the least doc_id, nulls last, then the least hash of the text. Texts
    without words stay, but of rows that share doc_id and text only one does.
    """
    found = _classes(docs, n, threshold, 0.9999).withColumn("__id", F.coalesce("doc_id", F.lit(2**63 - 1)))
    own = F.struct("__id", F.col("text_key").alias("__key"))
    first = found.filter("class_key is not null").groupBy("class_key").agg(F.min(own).alias("own")).select("own.*")
    kept = first.union(found.filter("class_key is null").select("__id", F.col("text_key").alias("__key")).distinct())
    rows = docs.withColumn("__id", F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))).withColumn("__key", F.xxhash64("text"))
    return rows.join(kept, ["__id", "__key"], "left_semi").dropDuplicates(["__id", "__key"]).select(*docs.columns)

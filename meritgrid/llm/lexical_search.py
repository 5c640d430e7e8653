"""Ranked text search with pipelined term partitioning.

The terms of the queries are dealt to a row of owners, rare terms first. A bundle for each
query and shard of documents passes from owner to owner, carries the scores of its
documents so far, and collects there what the owner's terms add. Documents that can no
longer reach the best ones leave the bundle: after each owner the k-th best score so far
of each query is known in all shards, and so is the most that the later owners can add.
Both are exact, so no document of the result is lost.

Queries are handled in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meritgrid.llm.hashing import span_hashes, text_bytes, text_slices
from meritgrid.llm.storage import stored

#: Characters of queries in a block, and bytes of text in a shard.
BLOCK, SHARD = 1 << 22, 1 << 22
#: The shares of all postings that the owners hold; rare terms come first and weigh most.
OWNERS = (0.1, 0.3, 0.6)
NO_ID = 2**63 - 1
POSTINGS = "shard long, ids binary, lengths binary, terms binary, docs binary, counts binary"

#: Bytes in a term: digits, letters and all of other scripts.
IN_TERM = np.zeros(256, bool)
IN_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each term, A-Z lower-cased, and the number of its text."""
    ink = IN_TERM[data]
    fresh = ink.copy()
    fresh[1:] &= ~ink[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    fresh[first] = ink[first]
    start = np.flatnonzero(fresh)
    data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    return span_hashes(data, ink, start), np.searchsorted(offsets, start, "right") - 1


@dataclass
class Queries:
    """A block of queries: their ids, and for each its terms as places in ``names``, the sorted term hashes."""

    ids: list
    names: np.ndarray
    terms: list[np.ndarray]


def _read_queries(rows: list) -> Queries:
    hashes, own = _terms(*text_bytes(pa.array([r.text for r in rows], pa.string())))
    names, place = np.unique(hashes, return_inverse=True)
    return Queries([r.id for r in rows], names, [np.unique(place[own == i]) for i in range(len(rows))])


def _postings(names: np.ndarray):
    """Shards of documents: their ids and numbers of terms, and where and how often the queries' terms occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, data, offsets in text_slices(batch["text"], SHARD):
                count = len(offsets) - 1
                hashes, doc = _terms(data, offsets)
                at = np.minimum(np.searchsorted(names, hashes), len(names) - 1)
                known = names[at] == hashes if len(names) else np.zeros(len(at), bool)
                pairs, times = np.unique(at[known] * count + doc[known], return_counts=True)
                ids = batch["id"].slice(row, count).to_numpy()
                columns = ids, np.bincount(doc, minlength=count), (pairs // count).astype(np.int32), (pairs % count).astype(np.int32), times.astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array([shard]), *(pa.array([x.tobytes()]) for x in columns)],
                                                 names=["shard", "ids", "lengths", "terms", "docs", "counts"])
                shard += 1

    return run


def _impacts(row: dict, total: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms, documents and how much each occurrence counts, before the term's weight."""
    terms, docs, counts = (np.frombuffer(row[c], np.int32) for c in ("terms", "docs", "counts"))
    size = np.frombuffer(row["lengths"], np.int64)[docs]
    norm = 10 + 90 * size * total // length
    counts = counts.astype(np.int64)
    return terms, docs, 1_000_000_000 * counts // (1000 * counts + 8 * norm)


def _statistics(total: int, length: int):
    """For each term the number of documents and the largest impact."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                terms, _, impact = _impacts(row, total, length)
                first = np.flatnonzero(np.append(True, np.diff(terms) > 0))[:len(terms)]
                most = np.maximum.reduceat(impact, first) if len(first) else first
                yield pa.RecordBatch.from_arrays([pa.array(terms[first]), pa.array(np.diff(np.append(first, len(terms)))), pa.array(most)], names=["term", "df", "most"])

    return run


def _owned(owner: np.ndarray, stage: int, weight: np.ndarray, total: int, length: int):
    """What the terms of one owner add to the documents of a shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                terms, docs, impact = _impacts(row, total, length)
                own = owner[terms] == stage
                gains = impact[own] * weight[terms[own]]
                yield pa.RecordBatch.from_arrays([pa.array([row["shard"]]), *(pa.array([x]) for x in (row["ids"], terms[own].tobytes(), docs[own].tobytes(), gains.tobytes()))],
                                                 names=["shard", "ids", "terms", "docs", "gains"])

    return run


BUNDLES = "shard long, query int, docs binary, scores binary, best array<struct<id: long, score: long>>"


def _visit(queries: Queries, owner: np.ndarray, stage: int, left: np.ndarray, floor: np.ndarray, k: int):
    """Bundles of a shard meet the postings of an owner.

    ``left`` is the most that a query's documents can gain from each owner on, ``floor`` a score that k documents reach.
    """
    mine = [t[owner[t] == stage] for t in queries.terms]

    def run(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        carried = {q: (np.frombuffer(d, np.int32), np.frombuffer(s, np.int64)) for q, d, s in
                   zip(*(bundles[c].to_pylist() for c in ("query", "docs", "scores")), strict=True)}
        row = postings.to_pylist()[0]  # each shard has one row
        ids, gains = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["gains"], np.int64)
        terms, docs = np.frombuffer(row["terms"], np.int32), np.frombuffer(row["docs"], np.int32)
        found = []
        for query, own in enumerate(mine):
            scores = np.zeros(len(ids), np.int64)
            before, sums = carried.get(query, (docs[:0], gains[:0]))
            scores[before] = sums
            for a, b in zip(np.searchsorted(terms, own), np.searchsorted(terms, own, "right"), strict=True):
                scores[docs[a:b]] += gains[a:b]
            if left[stage, query] < floor[query]:  # too late for documents without a score
                late = scores
                scores = np.zeros(len(ids), np.int64)
                scores[before] = late[before]
            some = np.flatnonzero((scores > 0) & (scores + left[stage + 1, query] >= floor[query]))
            if len(some):
                top = some
                if len(some) > k:  # with all that tie with the k-th
                    top = some[scores[some] >= np.partition(scores[some], len(some) - k)[len(some) - k]]
                    top = top[np.lexsort((ids[top], -scores[top]))[:k]]
                best = [{"id": i, "score": s} for i, s in zip(ids[top].tolist(), scores[top].tolist(), strict=True)]
                found.append((row["shard"], query, some.astype(np.int32).tobytes(), scores[some].tobytes(), best))
        kinds = pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.struct([("id", pa.int64()), ("score", pa.int64())]))
        columns = zip(*found, strict=True) if found else [()] * 5
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], names=["shard", "query", "docs", "scores", "best"])

    return run


def _ranked(bundles: DataFrame, k: int) -> DataFrame:
    """The k best documents so far of each query: query, id, score and rank."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return bundles.select("query", F.explode("best").alias("hit")).select("query", "hit.*").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _search_block(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    spark = docs.sparkSession
    shards = stored(docs.mapInArrow(_postings(queries.names), POSTINGS), "postings")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.concatenate([np.frombuffer(x, np.int64) for x in batch["lengths"].to_pylist()] or [np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array([int((n > 0).sum())]), pa.array([int(n.sum())])], names=["docs", "terms"])

    sums = shards.select("lengths").mapInArrow(sizes, "docs long, terms long").agg(F.sum("docs").alias("docs"), F.sum("terms").alias("terms")).first()
    total, length = sums.docs or 0, max(1, sums.terms or 0)
    df, most = np.zeros(len(queries.names), np.int64), np.zeros(len(queries.names), np.int64)
    # one row for each term of the block
    for r in shards.mapInArrow(_statistics(total, length), "term int, df long, most long").groupBy("term").agg(F.sum("df").alias("df"), F.max("most").alias("most")).collect():
        df[r.term], most[r.term] = r.df, r.most
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    order = np.argsort(df, kind="stable")
    share = np.cumsum(df[order]) / max(1, df.sum())
    owner = np.zeros(len(df), np.int64)
    owner[order] = np.searchsorted(OWNERS, share)
    stages = len(OWNERS) + 1
    left = np.zeros((stages + 1, len(queries.ids)), np.int64)
    for query, terms in enumerate(queries.terms):
        for stage in range(stages):
            own = terms[owner[terms] >= stage]
            left[stage, query] = int((weight[own] * most[own]).sum())
    floor, bundles = np.ones(len(queries.ids), np.int64), spark.createDataFrame([], BUNDLES)
    for stage in range(stages):
        owned = shards.mapInArrow(_owned(owner, stage, weight, total, length), "shard long, ids binary, terms binary, docs binary, gains binary")
        bundles = stored(bundles.groupBy("shard").cogroup(owned.groupBy("shard")).applyInArrow(_visit(queries, owner, stage, left, floor, k), BUNDLES), "bundles")
        if stage < stages - 1:
            for r in _ranked(bundles, k).filter(F.col("rank") == k).collect():  # one row for each query of the block
                floor[r["query"]] = max(1, r.score)
    return _ranked(bundles, k)


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (doc_id, text) that score highest for each item (item_id, text).

    Terms are stretches of digits, letters and characters beyond ASCII, with A-Z
    lower-cased. A term in df of N documents weighs floor(1000 * ln((2N + 2) / (2df + 1))),
    and each of an item's terms adds to a document in which it occurs tf times
    weight * (10**9 * tf div (1000 * tf + 8 * m)), m = 10 + 90 * length div mean length.

    Returns item_id, rank from 1, doc_id and score; equal scores are ordered by doc_id,
    null ids last. Documents without any of the terms are left out, so an item without
    terms has no rows. Repeated documents count each, equal rows of ``items`` once; null
    texts have no terms, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.col("text").cast("string").alias("text"))
    wanted = items.select(F.col("item_id").alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).distinct()
    kind = wanted.schema["id"].dataType.simpleString()
    blocks = max(1, math.ceil((wanted.agg(F.sum(F.length("text") + 16)).first()[0] or 0) / BLOCK))
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for block in range(blocks):
        rows = wanted.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        if rows:
            names = spark.createDataFrame([(i, r.id) for i, r in enumerate(rows)], f"query int, item_id {kind}")
            best = _search_block(texts, _read_queries(rows), k).join(names, "query")
            found = found.union(best.select("item_id", "rank", F.when(F.col("id") < NO_ID, F.col("id")).alias("doc_id"), "score"))
    return found

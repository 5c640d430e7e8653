"""Distributed search for passages that already occur earlier in a corpus.

A passage is a window of ``width`` units (bytes or words). The plan brings equal
windows together without moving every window:

1. Every window names an anchor, its ``gram`` consecutive units with the least
   hash. Equal windows have equal anchors, and neighbouring windows mostly share
   one, so a text falls into a few *segments* of windows with a common anchor.
2. Anchors that occur once in the corpus cannot belong to a repeated window.
   Only segments around repeated anchors travel on, keyed by their anchor, and
   copies of a segment within one part of the corpus travel once.
3. Where an anchor has several different segments, an index decides which
   windows occur earlier. Further copies of one segment are repeats as a whole.

No group is larger than the distinct segments around the anchors of one shard.
Documents are ordered by ``doc_id`` (nulls first), rows with the same id by text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meritgrid.llm.hashing import U64, WindowHash, text_slices, windows_minimum

Split = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
Match = Callable[[list[np.ndarray], int], np.ndarray]
Finish = Callable[[pa.Table, list[tuple[np.ndarray, np.ndarray]]], pa.Table]

SEGMENTS = ("shard int, part int, anchor binary, print binary, doc binary, row binary, start binary, "
            "windows binary, content binary")


@dataclass(frozen=True)
class Passages:
    """What counts as a repeat.

    ``split`` turns text bytes and offsets into hashed units, their content and
    offsets; ``match`` gets segments in corpus order and marks each window that
    occurs earlier among them.
    """

    width: int
    gram: int
    split: Split
    match: Match
    dtype: type


def flat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges start .. start + length - 1, behind each other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def in_order(table: pa.Table) -> pa.Table:
    """Rows by doc_id, nulls first; rows that share an id by text."""
    keys = [("doc_id", "ascending")]
    if pc.count_distinct(table["doc_id"], mode="all").as_py() < len(table):
        keys.append(("text", "ascending"))
    return table.take(pc.sort_indices(table, sort_keys=keys, null_placement="at_start"))


def _segments(values: np.ndarray, offsets: np.ndarray, width: int, gram: int):
    """Anchor hash, fingerprint, text, first unit and number of windows of each segment."""
    n = len(values)
    none = np.zeros(0, np.int64)
    if n < width:
        return none.view(U64), none.view(U64), none, none, none
    hashes = WindowHash(values)
    grams = hashes.grams(gram)
    bits = U64(max(24, n.bit_length()))
    place = np.arange(len(grams), dtype=U64)
    # the high bits of a hash order the grams, the position breaks ties to the left
    least = windows_minimum(((grams >> bits) << bits) | place, width - gram + 1)
    anchor = (least & ((U64(1) << bits) - U64(1))).astype(np.int64)
    cut = np.zeros(len(anchor) + 1, bool)
    cut[0] = True
    cut[1:-1] = anchor[1:] != anchor[:-1]
    edges = np.concatenate([offsets[:-1], offsets[1:] - width + 1])
    cut[edges[(edges >= 0) & (edges < len(anchor))]] = True
    first = np.flatnonzero(cut[:-1])
    last = np.append(first[1:], len(anchor))
    text = np.searchsorted(offsets, first, "right") - 1
    whole = first + width <= offsets[text + 1]
    first, last, text = first[whole], last[whole], text[whole]
    return grams[anchor[first]], hashes.of(first, last + width - 1), text, first, last - first


def _scan(table: pa.Table, what: Passages):
    """All segments of a part: anchors, prints, rows, starts in the text, windows, and a reader of their content."""
    found, contents, base = [], [], 0
    for row, data, offsets in text_slices(table["text"]):
        values, content, bounds = what.split(data, offsets)
        anchor, prints, text, first, windows = _segments(values, bounds, what.width, what.gram)
        found.append((anchor, prints, text + row, first - bounds[text], windows, first + base))
        contents.append(content)
        base += len(content)
    if not found:
        return [np.zeros(0, np.int64)] * 6, np.zeros(0, what.dtype)
    return [np.concatenate(x) for x in zip(*found, strict=True)], np.concatenate(contents)


def _repeated(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return np.unique(keys[1:][keys[1:] == keys[:-1]])


def _joined(table: pa.Table, column: str, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), dtype)


def _rows(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    fields = [x.split() for x in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) if rows else [[] for _ in fields]
    return pa.table({name: pa.array(column, kinds[kind]) for (name, kind), column in zip(fields, columns, strict=True)})


def _by(group: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The positions of each value of a short-valued key."""
    order = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.diff(group[order])) + 1
    return [(int(group[x[0]]), x) for x in np.split(order, cuts) if len(x)]


def _spans(first: np.ndarray, repeated: np.ndarray, windows: np.ndarray, width: int):
    """Runs of repeated windows as (segment, start, end), in units of the text."""
    segment = np.repeat(np.arange(len(windows)), windows)
    place = flat_ranges(first, windows)
    cut = np.ones(len(place) + 1, bool)
    cut[1:-1] = (repeated[1:] != repeated[:-1]) | (segment[1:] != segment[:-1])
    start = np.flatnonzero(cut[:-1])
    end = np.append(start[1:], len(place)) - 1
    hit = repeated[start]
    return segment[start[hit]], place[start[hit]], place[end[hit]] + width


def finish_repeats(docs: DataFrame, what: Passages, finish: Finish, schema: str | StructType) -> DataFrame:
    """Find the repeats in ``docs`` (doc_id, text, and ``rest`` for ``finish`` if it is there) and make rows of them.

    ``finish`` gets the documents of one part, in order, and for each the starts
    and ends of its repeated stretches. It is called for every document.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        *(["rest"] if "rest" in docs.columns else []))
    parts = parts.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(2 * shards)).cast("int")).groupBy("part")

    def anchors(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        keys = np.unique(_scan(table, what)[0][0].view(U64))
        return _rows("part int, shard int, keys binary",
                     [(part, shard, keys[own].tobytes()) for shard, own in _by((keys % U64(shards)).astype(np.int64))])

    def shared(table: pa.Table) -> pa.Table:
        own = [np.frombuffer(x, U64) for x in table["keys"].to_pylist()]
        again = _repeated(np.concatenate(own))
        rows = [(part, keys[np.isin(keys, again, assume_unique=True)].tobytes())
                for part, keys in zip(table["part"].to_pylist(), own, strict=True)]
        return _rows("part int, keys binary", [x for x in rows if x[1]])

    def segments(table: pa.Table, keys: pa.Table) -> pa.Table:
        if not len(table):
            return _rows(SEGMENTS, [])
        part, table = table["part"][0].as_py(), in_order(table)
        (anchor, prints, row, start, windows, at), content = _scan(table, what)
        wanted = np.union1d(_joined(keys, "keys", U64), _repeated(anchor))
        chosen = np.flatnonzero(np.isin(anchor, wanted))
        ids = pc.fill_null(table["doc_id"], np.iinfo(np.int64).min).to_numpy()
        # only the first copy of a segment in this part carries its content
        copy = np.ones(len(chosen), bool)
        copy[np.unique(prints[chosen], return_index=True)[1]] = False
        rows = []
        for shard, own in _by((anchor[chosen] % U64(shards)).astype(np.int64)):
            for again in (False, True):
                x = chosen[own[copy[own] == again]]
                if len(x):
                    units = b"" if again else content[flat_ranges(at[x], windows[x] + what.width - 1)].tobytes()
                    rows.append((shard, part, anchor[x].tobytes(), prints[x].tobytes(), ids[row[x]].tobytes(),
                                 row[x].tobytes(), start[x].tobytes(), windows[x].tobytes(), units))
        return _rows(SEGMENTS, rows)

    def repeats(table: pa.Table) -> pa.Table:
        anchor, prints = _joined(table, "anchor", U64), _joined(table, "print", U64)
        doc, row, start, windows = (_joined(table, c, np.int64) for c in ("doc", "row", "start", "windows"))
        counts = np.array([len(x) // 8 for x in table["anchor"].to_pylist()])
        part = np.repeat(table["part"].to_numpy(), counts)
        filled = np.repeat(np.array([bool(x) for x in table["content"].to_pylist()]), counts)
        content = _joined(table, "content", what.dtype)
        lengths = np.where(filled, windows + what.width - 1, 0)
        at = np.cumsum(lengths) - lengths
        order = np.lexsort((start, row, doc, prints))
        new = np.ones(len(order), bool)
        new[1:] = prints[order][1:] != prints[order][:-1]
        first, later = order[new], order[~new]
        # where an anchor has one segment only, its windows differ from all others
        _, group, variants = np.unique(anchor[first], return_inverse=True, return_counts=True)
        first = first[variants[group] > 1]
        first = first[np.lexsort((start[first], row[first], doc[first]))]
        found = [(later, start[later], start[later] + windows[later] + what.width - 1)]
        if len(first):
            units = [content[at[x]:at[x] + lengths[x]] for x in first]
            segment, begin, end = _spans(start[first], what.match(units, what.width), windows[first], what.width)
            found.append((first[segment], begin, end))
        which, begin, end = (np.concatenate(x) for x in zip(*found, strict=True))
        return _rows("part int, row binary, begin binary, end binary",
                     [(p, row[which[x]].tobytes(), begin[x].tobytes(), end[x].tobytes()) for p, x in _by(part[which])])

    def finished(table: pa.Table, spans: pa.Table) -> pa.Table:
        table = in_order(table)
        row, begin, end = (_joined(spans, c, np.int64) for c in ("row", "begin", "end"))
        order = np.argsort(row, kind="stable")
        bounds = np.searchsorted(row[order], np.arange(len(table) + 1))
        begin, end = begin[order], end[order]
        return finish(table, [(begin[a:b], end[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])

    keys = parts.applyInArrow(anchors, "part int, shard int, keys binary")
    keys = keys.groupBy("shard").applyInArrow(shared, "part int, keys binary")
    found = parts.cogroup(keys.groupBy("part")).applyInArrow(segments, SEGMENTS)
    found = found.groupBy("shard").applyInArrow(repeats, "part int, row binary, begin binary, end binary")
    return parts.cogroup(found.groupBy("part")).applyInArrow(finished, schema)


def covered(length: int, spans: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Which of ``length`` units lie in any of the stretches."""
    steps = np.zeros(length + 1, np.int64)
    np.add.at(steps, spans[0], 1)
    np.add.at(steps, spans[1], -1)
    return np.cumsum(steps[:-1]) > 0

"""Removal of word passages that a corpus has seen before, with compressed FM-indexes.

Each shard of the corpus holds an FM-index: the Burrows-Wheeler transform of its
texts, stored as a wavelet matrix of bit vectors. Backward search streams the
documents through it, word by word from the right, for all places at once; the
length a match reaches before it becomes unique is its matching statistic, and
matches of ``width`` words are reported. Spark spreads the work: see ``repeats``
for how equal passages of all documents meet in one shard.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from meritgrid.llm.hashing import words
from meritgrid.llm.repeats import Passages, covered, finish_repeats, flat_ranges
from meritgrid.llm.storage import quoted


class BitVector:
    """Bits in 64-bit blocks with a running count, for constant-time rank."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[:len(bits)] = bits
        self.blocks = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.zeros(len(self.blocks), np.int32)
        np.cumsum(np.bitwise_count(self.blocks[:-1]), out=self.before[1:])

    def ones(self, end: np.ndarray) -> np.ndarray:
        """How many of the first ``end`` bits are set."""
        block = end >> 6
        mask = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & mask)


class WaveletMatrix:
    """A sequence of small integers that counts any of them in any prefix."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for shift in range(bits - 1, -1, -1):
            bit = (values >> shift) & 1 == 1
            self.levels.append((shift, BitVector(bit), int((~bit).sum())))
            values = np.concatenate([values[~bit], values[bit]])

    def ranks(self, value: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ranges [low, high) lie after sorting by bits; their size is the count of ``value``."""
        for shift, vector, zeros in self.levels:
            bit = (value >> shift) & 1 == 1
            a, b = vector.ones(low), vector.ones(high)
            low, high = np.where(bit, zeros + a, low - a), np.where(bit, zeros + b, high - b)
        return low, high


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffixes of an integer text in order, by doubling the compared length."""
    rank, length = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        second = np.zeros(len(rank), np.int64)
        second[:-length] = rank[length:] + 1
        key = rank * (len(rank) + 1) + second
        order = np.argsort(key, kind="stable")
        new = np.zeros(len(rank), np.int64)
        new[1:] = key[order][1:] != key[order][:-1]
        rank = np.empty_like(new)
        rank[order] = np.cumsum(new)
        length *= 2
        if new[1:].all() or length >= len(rank):
            return order


class FMIndex:
    """Backward search over several texts, each ended by a mark of its own."""

    def __init__(self, texts: list[np.ndarray]):
        lengths = np.array([len(x) for x in texts])
        self.vocabulary, ids = np.unique(np.concatenate(texts), return_inverse=True)
        starts = np.cumsum(lengths + 1) - lengths - 1
        text = np.empty(int(lengths.sum()) + len(texts), np.int64)
        text[starts + lengths] = np.arange(len(texts))
        text[flat_ranges(starts, lengths)] = ids + len(texts)
        self.order = suffix_array(text)
        # all end marks count as symbol 0 in the transform; no search passes one
        symbols = np.maximum(text - len(texts) + 1, 0)
        last = symbols[self.order - 1]
        self.bwt = WaveletMatrix(last, int(symbols.max()).bit_length())
        counts = np.bincount(symbols, minlength=len(self.vocabulary) + 1)
        self.first = np.cumsum(counts) - counts
        self.base, _ = self.bwt.ranks(np.arange(len(counts)), np.zeros(len(counts), np.int64),
                                      np.zeros(len(counts), np.int64))
        self.text, self.starts, self.lengths = symbols, starts, lengths

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges after putting ``symbol`` in front of the matched words."""
        low, high = self.bwt.ranks(symbol, low, high)
        shift = self.first[symbol] - self.base[symbol]
        return low + shift, high + shift


def earlier_windows(texts: list[np.ndarray], width: int) -> np.ndarray:
    """For every window of ``width`` words of the texts, in order, whether it occurs earlier in them."""
    index = FMIndex(texts)
    place = flat_ranges(index.starts, index.lengths - width + 1)
    found = np.zeros(len(place), bool)
    active = np.arange(len(place))
    low, high = np.zeros(len(place), np.int64), np.full(len(place), len(index.text))
    for step in range(width - 1, -1, -1):
        low, high = index.extend(index.text[place[active] + step], low, high)
        shared = high - low > 1  # a match that only its own text has cannot grow into a repeat
        active, low, high = active[shared], low[shared], high[shared]
        if not len(active):
            return found
    ranges, group = np.unique(low, return_inverse=True)
    sizes = np.zeros(len(ranges), np.int64)
    sizes[group] = high - low
    members = index.order[flat_ranges(ranges, sizes)]
    earliest = np.minimum.reduceat(members, np.cumsum(sizes) - sizes)
    found[active] = place[active] > earliest[group]
    return found


def _words(data: np.ndarray, offsets: np.ndarray):
    hashes, bounds = words(data, offsets)
    return hashes, hashes, bounds


def _kept(table: pa.Table, spans: list) -> pa.Table:
    rows = []
    for doc, text, own in zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), spans, strict=True):
        kept = (text or "").encode().split()
        size, removed = len(kept), 0
        if len(own[0]):
            gone = covered(size, own)
            removed = int(gone.sum())
            kept = compress(kept, ~gone)
        rows.append((doc, size, removed, b" ".join(kept)))
    columns = list(zip(*rows, strict=True)) or [()] * 4
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    names = ("doc_id", "n_words", "n_removed", "kept")
    return pa.table({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds, strict=True)})


def _text(table: pa.Table) -> pa.Table:
    return table.set_column(3, "kept", table["kept"].cast(pa.string()))


def _digest(table: pa.Table) -> pa.Table:
    sums = [hashlib.sha256(x).hexdigest() for x in table["kept"].to_pylist()]
    return table.drop_columns("kept").append_column("kept_sha256", pa.array(sums, pa.string()))


def _passages(width: int) -> Passages:
    return Passages(width, min(8, width), _words, earlier_windows, np.uint64)


def remove_seen_passages(docs: DataFrame, width: int = 20, digest: bool = False) -> DataFrame:
    """Drop from each text every word covered by a ``width``-word passage that starts earlier in the corpus.

    Returns doc_id, n_words, n_removed and ``kept``, the remaining words joined by
    single spaces, or their SHA-256 as ``kept_sha256`` if ``digest`` is set. Words
    are compared as they stand. Earlier means a smaller doc_id, or an earlier place
    in the same text. Null texts have no words, a null doc_id comes first, rows that
    share a doc_id are ordered by text, and other columns are ignored.
    """
    what, docs = _passages(width), docs.select("doc_id", "text")
    schema = "doc_id long, n_words long, n_removed long, "
    if digest:
        return finish_repeats(docs, what, lambda t, s: _digest(_kept(t, s)), schema + "kept_sha256 string")
    return finish_repeats(docs, what, lambda t, s: _text(_kept(t, s)), schema + "kept string")


def without_seen_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """The rows of ``docs`` with shortened texts, by the rule of ``remove_seen_passages``.

    Texts without repeats stay exactly as they are; from the others the repeated words
    go and the rest is joined by single spaces. ``n_chars`` follows the text if it is there.
    """
    names = docs.columns

    def shorten(table: pa.Table, spans: list) -> pa.Table:
        texts = [text if text is None or not len(own[0])
                 else b" ".join(compress(words_ := text.encode().split(), ~covered(len(words_), own))).decode()
                 for text, own in zip(table["text"].to_pylist(), spans, strict=True)]
        return pa.table({"text": pa.array(texts, pa.string()), "rest": table["rest"].combine_chunks()})

    rest = F.struct(*(docs[quoted(x)].alias(x) for x in names if x != "text"))
    rows = docs.select("doc_id", "text", rest.alias("rest"))
    schema = StructType([StructField("text", StringType()), rows.schema["rest"]])
    found = finish_repeats(rows, _passages(width), shorten, schema)
    found = found.select(*(F.col("text") if x == "text" else F.col("rest")[x].alias(x) for x in names))
    if "n_chars" in names:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found

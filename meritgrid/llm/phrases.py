"""Collocations: phrases whose words stand together more often than chance would have it.

Counting goes over a prefix-free parse instead of the texts. Wherever the hash of the
next few words says so, a new chunk starts, and each chunk also holds the words that
started the next one. Repeated passages thus give equal chunks, whatever is around
them, and every phrase lies inside a chunk. Only distinct chunks are counted, times
their frequency, and a phrase in the overlap of two counts where it starts.

Most phrases are rare, so their texts never leave a task. A phrase can't be more frequent
than its words: rare words end a chunk. Then short hashes of all phrases are counted, and
only those whose hash is frequent are spelled out and counted exactly. Both times a bitmap
of fixed size tells what is frequent; what passes by chance is dropped by the exact count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meritgrid.llm.bitmaps import marked, read_bitmap
from meritgrid.llm.hashing import U64, WindowHash, mix, span_hashes, text_bytes, text_slices
from meritgrid.llm.storage import stored

#: Distinct phrases that a task gathers before it passes their counts on.
GATHER = 1 << 21
#: A chunk starts at about every EVERYth place, and after LONGEST words at the latest.
EVERY, LONGEST = 32, 128
#: Classes of bytes: 0 in a word, 1 between words, 2 between pieces.
CLASSES = np.zeros(256, np.uint8)
CLASSES[[32, 9]] = 1
CLASSES[[*b".,;:!?", *range(10, 14)]] = 2


def _texts_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    for lang in pc.unique(batch["lang"]):
        yield lang.as_py(), batch.filter(pc.equal(batch["lang"], lang))["text"]


class Words:
    """The words of some texts, lower-cased: a hash each, the number of the piece, and the bytes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        # a line end behind each text keeps its last piece apart from the next text
        at = np.arange(len(data)) + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        joined = np.full(len(data) + len(offsets) - 1, 10, np.uint8)
        joined[at] = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
        kind = CLASSES[joined]
        ink = kind == 0
        behind = np.append(False, ink[:-1])  # one blank is kept behind each word
        start = np.flatnonzero(ink & ~behind)
        self.hashes = span_hashes(joined, ink, start)
        self.pieces = np.cumsum(kind == 2)[start]
        self._read = joined, ink, behind, start

    @cached_property
    def bounds(self) -> np.ndarray:
        """Where each word starts in ``bytes``, and their end."""
        _, ink, behind, start = self._read
        kept = np.append(0, np.cumsum(ink | behind))
        return np.append(kept[start], kept[-1])

    @cached_property
    def bytes(self) -> np.ndarray:
        """The words with a blank behind each."""
        joined, ink, behind, _ = self._read
        return np.where(ink, joined, np.uint8(32))[ink | behind]

    def spell(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """The words first to last - 1 of each pair, joined by single blanks."""
        start, sizes = self.bounds[first], self.bounds[last] - 1 - self.bounds[first]
        ends = np.append(0, np.cumsum(sizes))
        places = np.repeat(start - ends[:-1], sizes) + np.arange(ends[-1])
        return pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(self.bytes[places])])


def _seed(lang: str) -> np.uint64:
    return WindowHash(np.frombuffer(lang.encode() + b"\0", np.uint8).astype(U64) + U64(1)).grams(len(lang.encode()) + 1)[0]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, texts in _texts_by_language(batch):
            parts = [np.unique(Words(data, offsets).hashes, return_counts=True) for _, data, offsets in text_slices(texts)]
            found, place = np.unique(np.concatenate([x for x, _ in parts]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([n for _, n in parts]), len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(mix(found ^ _seed(lang)).view(np.int64)), pa.array(counts)],
                                             names=["lang", "word", "count"])


def _chunk_bounds(words: Words, common: np.ndarray, overlap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, last word + 1 and whether nothing follows, for each chunk of common words."""
    place = np.flatnonzero(common)
    fresh = np.ones(len(place), bool)  # the first word of a run without rare words or the end of a piece
    fresh[1:] = (np.diff(place) > 1) | (np.diff(words.pieces[place]) > 0)
    runs = np.cumsum(fresh) - 1
    run_end = np.append(place[np.flatnonzero(fresh)[1:] - 1], place[-1]) + 1
    cut = fresh.copy()
    if len(words.hashes) >= overlap:
        grams = WindowHash(words.hashes).grams(overlap)
        inside = place + overlap <= run_end[runs]
        cut[inside] |= grams[place[inside]] % U64(EVERY) == 0
    first = np.flatnonzero(cut)  # indexes into place, which is without gaps inside a run
    sizes = np.diff(np.append(first, len(place)))
    pieces = -(-sizes // LONGEST)
    first = np.repeat(first, pieces) + LONGEST * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    own_end = place[np.append(first[1:], len(place)) - 1] + 1
    end = np.minimum(own_end + overlap, run_end[runs[first]])
    return place[first], end, own_end


CHUNK = pa.schema([("lang", pa.string()), ("chunk", pa.string()), ("own", pa.int32()), ("count", pa.int64())])


def _added_up(parts: list[pa.Table]) -> pa.Table:
    """The distinct chunks of several tables in order, with their counts added up."""
    table = pa.concat_tables(parts).group_by(["lang", "chunk", "own"]).aggregate([("count", "sum")]).rename_columns(CHUNK.names)
    return table.sort_by([("lang", "ascending"), ("chunk", "ascending")])


def _chunks(bitmap: np.ndarray, overlap: int, shards: int):
    """Texts to distinct chunks: lang, chunk, own (the words that start in it) and count.

    They are packed by shard; in order and together they compress far better than as rows.
    """

    def packed(found: dict[int, list[pa.Table]]) -> Iterator[pa.RecordBatch]:
        for shard, parts in found.items():
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, CHUNK, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(_added_up(parts))
            yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["shard", "chunks"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = defaultdict(list), 0
        for batch in batches:
            for lang, texts in _texts_by_language(batch):
                for _, data, offsets in text_slices(texts, 1 << 20):
                    words = Words(data, offsets)
                    common = marked(bitmap, mix(words.hashes ^ _seed(lang)))
                    if not common.any():
                        continue
                    first, end, own_end = _chunk_bounds(words, common, overlap)
                    own = own_end - first
                    key, at, count = np.unique(mix(WindowHash(words.hashes).of(first, end) + own.astype(U64)), return_index=True, return_counts=True)
                    # keys are in order, so each shard has a range of them
                    cuts = np.searchsorted(key >> U64(32), (np.arange(shards + 1, dtype=U64) << U64(32)) // U64(shards))
                    texts_ = words.spell(first[at], end[at]).cast(pa.string())
                    table = pa.table([pa.array([lang] * len(at), pa.string()), texts_, pa.array(own[at].astype(np.int32)), pa.array(count)], schema=CHUNK)
                    for shard in np.flatnonzero(np.diff(cuts)).tolist():
                        found[shard].append(table.slice(cuts[shard], cuts[shard + 1] - cuts[shard]))
                    size += len(at)
            if size > GATHER:
                yield from packed(found)
                found, size = defaultdict(list), 0
        yield from packed(found)

    return run


def _dictionary(table: pa.Table) -> pa.Table:
    """A shard's packed chunks to the distinct ones."""
    return _added_up([pa.ipc.open_stream(x).read_all() for x in table["chunks"].to_pylist()])


def _phrases(batch: pa.RecordBatch, most: int) -> Iterator[tuple[str, Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each language the phrases in its chunks: first word, number of words, count, and a hash."""
    for lang in pc.unique(batch["lang"]):
        part = batch.filter(pc.equal(batch["lang"], lang))
        data, offsets = text_bytes(part["chunk"])
        words = Words(data, offsets)
        chunk = words.pieces  # each chunk is one piece
        size = np.bincount(chunk, minlength=len(part))
        place = np.arange(len(chunk)) - (np.cumsum(size) - size)[chunk]
        own, count = part["own"].to_numpy()[chunk], part["count"].to_numpy()[chunk]
        left, hashes, found = size[chunk] - place, WindowHash(words.hashes), []
        for n in range(1, most + 1):
            at = np.flatnonzero((place < own) & (n <= left))
            found.append((at, np.full(len(at), n, np.int32), count[at], mix((hashes.of(at, at + n) + U64(n)) ^ _seed(lang.as_py()))))
        yield lang.as_py(), words, *(np.concatenate(x) for x in zip(*found, strict=True))


def _packed(hashes: np.ndarray) -> bytes:
    """Sorted hashes as steps, all first bytes before all second ones and so on: what is zero then compresses well."""
    return np.diff(hashes, prepend=0).astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view(np.uint32)
    return np.cumsum(steps[:, 0], dtype=np.int64).astype(np.uint32)


def _short_counts(most: int, shards: int):
    """Chunks to the counts of all phrases by 32 bits of their hash, as sorted arrays for each shard."""

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        found, which = np.unique(np.concatenate([x for x, _ in parts]), return_inverse=True)
        return found, np.bincount(which, np.concatenate([n for _, n in parts]), len(found)).astype(np.int64)

    def passed_on(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        found, count = merged(parts)
        # a count above 255 goes as several
        extra = np.maximum(count - 1, 0) // 255
        found, count = np.repeat(found, extra + 1), np.repeat(count, extra + 1)
        last = np.append(found[1:] != found[:-1], True)
        count = np.where(last, count - 255 * np.repeat(extra, extra + 1), 255).astype(np.uint8)
        cuts = np.searchsorted(found, (np.arange(shards + 1) << 32) // shards)
        some = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
        return pa.RecordBatch.from_arrays(
            [pa.array([i for i, _, _ in some], pa.int32()), pa.array([_packed(found[a:b]) for _, a, b in some], pa.binary()),
             pa.array([count[a:b].tobytes() for _, a, b in some], pa.binary())], names=["shard", "hashes", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            for _, _, _, n, count, key in _phrases(batch, most):
                parts.append(merged([((key[n > 1] >> U64(32)).astype(np.int64), count[n > 1])]))
            if sum(len(x) for x, _ in parts) > GATHER:
                yield passed_on(parts)
                parts = []
        if parts:
            yield passed_on(parts)

    return run


def _frequent(least: int):
    """A shard's arrays to the hashes that are frequent in all."""

    def run(table: pa.Table) -> pa.Table:
        hashes = np.concatenate([_unpacked(x) for x in table["hashes"].to_pylist()])
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint8)
        order = np.argsort(hashes, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(hashes[order]) > 0))[:len(hashes)]
        total = np.add.reduceat(counts[order].astype(np.int64), first) if len(first) else first
        return pa.table({"word": hashes[order][first[total >= least]].astype(np.int64)})

    return run


def _phrase_counts(most: int, bitmap: np.ndarray):
    """Distinct chunks to their likely frequent phrases of up to ``most`` words: lang, phrase, words and count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, at, n, count, key in _phrases(batch, most):
                good = np.flatnonzero((n == 1) | marked(bitmap, key >> U64(32)))
                _, first, which = np.unique(key[good], return_index=True, return_inverse=True)
                total, at, n = np.bincount(which, count[good], len(first)).astype(np.int64), at[good[first]], n[good[first]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(at), pa.string()), words.spell(at, at + n).cast(pa.string()), pa.array(n), pa.array(total)],
                    names=["lang", "phrase", "words", "count"])

    return run


def count_phrases(docs: DataFrame, most: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``most`` words that occur ``least`` times in a language, and each language's words.

    Returns (lang, phrase, words, count) and (lang, n).
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).cast("string").alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counted = stored(texts.mapInArrow(_word_counts, "lang string, word long, count long")
                     .groupBy("lang", "word").agg(F.sum("count").alias("count")), "word-counts")
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    common = read_bitmap(counted.filter(F.col("count") >= least), "word")
    chunks = stored(texts.mapInArrow(_chunks(common, most - 1, shards), "shard int, chunks binary")
                    .groupBy("shard").applyInArrow(_dictionary, "lang string, chunk string, own int, count long"), "chunks")
    often = (chunks.mapInArrow(_short_counts(most, shards), "shard int, hashes binary, counts binary")
             .groupBy("shard").applyInArrow(_frequent(least), "word long"))
    phrases = (chunks.mapInArrow(_phrase_counts(most, read_bitmap(often, "word")), "lang string, phrase string, words int, count long")
               .groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count")).filter(F.col("count") >= least))
    return stored(phrases, "phrases"), counted.groupBy("lang").agg(F.sum("count").alias("n"))


def _words(phrase: Column, first: int | Column, count: int | Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def collocations(docs: DataFrame, most: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``most`` words of each language in ``docs`` (lang, text).

    Words are lower-cased (A-Z) and parted by blanks and tabs; phrases don't cross line
    ends or the signs .,;:!? . For the weakest place to cut a phrase in two, the score
    compares its frequency ``a`` with that expected from those of the two parts, ``l`` and
    ``r``, among ``n`` words: floor(1000 * a * n / (l * r)). Phrases that occur less than
    ``least`` times are left out, and those that only occur inside a longer one.

    Returns lang, rank, phrase, a, l, r, n, score; equal scores are ordered by ``a``, then
    by phrase. A null lang is ``und``, a null text has no words, repeated rows count
    repeatedly, an empty table has no phrases, and other columns are ignored.
    """
    counts, totals = count_phrases(docs, most, least)
    cuts = counts.filter("words > 1").withColumnRenamed("count", "a").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"left": _words(F.col("phrase"), 1, F.col("cut")), "right": _words(F.col("phrase"), F.col("cut") + 1, F.col("words"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    # a decimal quotient would be rounded, whole division is exact
    cuts = cuts.join(totals, "lang").withColumns({"above": exact["a"] * exact["n"] * F.lit(1000).cast("decimal(4,0)"), "below": exact["l"] * exact["r"]})
    scored = cuts.groupBy("lang", "phrase", "words", "a", "n").agg(F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r")).alias("weakest"))
    longer = counts.filter("words > 2").select("lang", "count", F.explode(F.array(
        _words(F.col("phrase"), 1, F.col("words") - 1), _words(F.col("phrase"), 2, F.col("words") - 1))).alias("phrase"))
    kept = scored.join(longer.withColumnRenamed("count", "a"), ["lang", "phrase", "a"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score").withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= top).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")

"""Binary token shards in training order.

A keyed permutation gives every document its slot in the training order, without
a sort or a table of random numbers: a Feistel network over the next power of four,
walked until it lands inside the range. Slots are split into equal ranges, one per
shard. A shard holds the token ids of its documents behind each other, each document
followed by an end mark, as rows of ``stride`` ids, so that row r starts at byte
``r * stride * itemsize`` and a reader that stopped can go on from there.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritgrid.llm.hashing import U64, mix

#: The published split pattern of the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = ("doc_id long, slot long, shard int, first_token long, n_tokens long, path string")


def permuted(index: np.ndarray, size: int, key: int, rounds: int = 4) -> np.ndarray:
    """A keyed one-to-one map of 0 .. size - 1 onto itself."""
    half = U64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (U64(1) << half) - U64(1)
    keys = mix(np.arange(1, rounds + 1, dtype=U64) * U64(0x9E3779B97F4A7C15) + U64(key % 2**64))
    value = np.asarray(index).astype(U64)
    outside = np.ones(len(value), bool)
    while outside.any():
        left, right = value[outside] >> half, value[outside] & mask
        for own in keys:
            left, right = right, left ^ (mix(right + own) & mask)
        value[outside] = (left << half) | right
        outside = value >= size
    return value.astype(np.int64)


def read_ranks(path: str | None = None) -> bytes:
    """A byte-pair rank file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=pairs, special_tokens={})


def number_rows(docs: DataFrame) -> tuple[Callable[[pd.Series], pd.Series], int]:
    """How to turn ``monotonically_increasing_id`` into 0 .. n - 1, and n."""
    sizes = {r[0]: r[1] for r in docs.groupBy(F.spark_partition_id()).count().collect()}  # one row per partition
    counts = np.array([sizes.get(i, 0) for i in range(max(sizes, default=-1) + 1)], np.int64)
    before = np.cumsum(counts) - counts
    return lambda ids: before[ids.to_numpy() >> 33] + (ids.to_numpy() & ((1 << 33) - 1)), int(counts.sum())


def write_training_order(docs: DataFrame, folder: str, ranks: bytes, key: int = 1, stride: int = 2048,
                         shard_documents: int = 8192) -> DataFrame:
    """Write ``docs`` as token shards into a new folder below ``folder``, which all executors can reach.

    Returns, per document, its slot, shard, place and length in tokens and the
    shard's file. Ids are little-endian unsigned integers, of 16 bits if the
    vocabulary allows; the id after the last rank ends a document and fills the
    last row. ``docs`` is a stored table: a second read must give the same rows in
    the same order, and a shard that misses a slot fails instead of being written.
    Null and empty texts become a lone end mark; rows with equal or null ids each
    get a slot; other columns are ignored.
    """
    number, total = number_rows(docs)
    end = len(ranks.splitlines())
    kind = np.dtype("<u2" if end < 2**16 else "<u4")
    shards = max(1, -(-total // shard_documents))
    target = f"{folder}/tokens-{uuid.uuid4().hex}"

    @F.pandas_udf("long")
    def slot(ids: pd.Series) -> pd.Series:
        return pd.Series(permuted(number(ids), total, key))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        store, base = fs.FileSystem.from_uri(target)
        store.create_dir(base, recursive=True)
        path = f"{base}/{shard:08d}.bin"
        part, place, expected = f"{path}.{uuid.uuid4().hex}", 0, shard * shard_documents
        encoding = _encoding(ranks)
        with store.open_output_stream(part) as out:
            for batch in batches:
                if not np.array_equal(batch["slot"].to_numpy(), np.arange(expected, expected + len(batch))):
                    raise RuntimeError("the documents changed between two reads; store them first")
                expected += len(batch)
                sizes = np.zeros(len(batch), np.int64)
                for i, text in enumerate(batch["text"]):
                    ids = [*encoding.encode_ordinary(text.as_py() or ""), end]
                    sizes[i] = len(ids)
                    out.write(np.array(ids, kind).tobytes())
                first = place + np.cumsum(sizes) - sizes
                place += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["slot"], pa.repeat(pa.scalar(shard, pa.int32()), len(batch)), pa.array(first),
                     pa.array(sizes), pa.repeat(f"{target}/{shard:08d}.bin", len(batch))],
                    names=["doc_id", "slot", "shard", "first_token", "n_tokens", "path"])
            out.write(np.full(-place % stride, end, kind).tobytes())
        if expected != min(total, (shard + 1) * shard_documents):
            raise RuntimeError("the documents changed between two reads; store them first")
        store.move(part, path)

    placed = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
              .withColumn("slot", slot(F.monotonically_increasing_id())))
    return (placed.repartitionById(shards, F.floor(F.col("slot") / shard_documents).cast("int"))
            .sortWithinPartitions("slot").mapInArrow(write, SCHEMA))


def read_rows(path: str, first: int, rows: int, stride: int = 2048, kind: str = "<u2") -> np.ndarray:
    """Rows of a shard from any place on, as a (rows, stride) array."""
    store, name = fs.FileSystem.from_uri(path)
    width = stride * np.dtype(kind).itemsize
    with store.open_input_file(name) as file:
        file.seek(first * width)
        return np.frombuffer(file.read(rows * width), kind).reshape(-1, stride)

"""The permutation is one-to-one, and shards hold every document at its place."""

import numpy as np
import pytest

from meritgrid.llm.training_order import _encoding, permuted, read_ranks, read_rows, write_training_order


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_permutation(size):
    order = permuted(np.arange(size), size, key=5)
    assert sorted(order) == list(range(size))
    assert size < 17 or (order != permuted(np.arange(size), size, key=6)).any()


def test_shards_hold_every_document(spark, tmp_path):
    texts = [None, "", "same", "same", "a long text " * 400] + [f"document {i} é" for i in range(95)]
    rows = [(None if i == 7 else i // 2, x, i, "s") for i, x in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int, shard string").repartition(3)
    docs.write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    ranks = read_ranks()
    placed = write_training_order(docs, f"file://{tmp_path}", ranks, stride=16, shard_documents=30).collect()
    assert sorted(r.slot for r in placed) == list(range(100))
    assert {r.shard for r in placed} == {0, 1, 2, 3}
    found = []
    for r in placed:
        first, last = r.first_token // 16, (r.first_token + r.n_tokens - 1) // 16
        ids = read_rows(r.path, first, last - first + 1, stride=16).ravel()[r.first_token % 16:][:r.n_tokens].tolist()
        assert ids[-1] == 50256
        found.append((str(r.doc_id), _encoding(ranks).decode(ids[:-1])))
    assert sorted(found) == sorted((str(r[0]), r[1] or "") for r in rows)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none")
    docs = spark.read.parquet(f"{tmp_path}/none")
    assert write_training_order(docs, f"file://{tmp_path}", read_ranks()).count() == 0

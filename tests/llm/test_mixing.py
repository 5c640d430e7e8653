"""Mixed order: every document once, and each source within one block of its share."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from meritgrid.llm.mixing import flattened_weights, in_mixed_order, mix_sources, schedule


@pytest.mark.parametrize("weights", [
    [1.0], [0.5, 0.3, 0.2], [1.0 + i * i for i in range(23)], [2 ** 0.5, 3 ** 0.5, 5 ** 0.5, 0.0007], [1.0 + i % 7 for i in range(1500)]])
def test_schedule_stays_within_one_block_of_the_weights(weights):
    length = 20000
    shares = [Fraction(x) / sum(map(Fraction, weights)) for x in weights]
    slots = schedule(weights, [int(length * x) + 2 for x in shares])
    assert sorted(x for own in slots for x in own if x < length) == list(range(length))
    for own, share in zip(slots, shares, strict=True):
        # the count only changes at a source's own slots, so the deviation is largest just before and after them
        for done, slot in enumerate(own):
            assert slot * share - done < 1 and done + 1 - (slot + 1) * share < 1


def test_a_source_that_runs_out_leaves_its_slots_empty():
    assert [list(x) for x in schedule([1.0, 1.0], [2, 4])] == [[0, 2], [1, 3, 4, 6]]
    assert schedule([1e-9, 1.0], [3, 0])[0][2] > 1e9


def test_documents_follow_the_weights(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 4000, "big").when(F.col("id") < 5500, "small").alias("source"),
        F.lit("x").alias("text"), F.lit(1).alias("slots"), F.lit(2).alias("total"))
    weights = spark.createDataFrame([("big", 0.5), ("small", 0.4), (None, 0.1)], "source string, weight double")
    mixed = mix_sources(docs, weights, F.length("text"), block=1)
    assert mixed.columns == [*docs.columns, "mix_slot", "mix_start"]
    rows = sorted(mixed.collect(), key=lambda r: (r.mix_slot, r.mix_start))
    assert sorted(r.doc_id for r in rows) == list(range(6000))
    assert len({r.mix_slot for r in rows}) == 6000
    for n in (10, 333, 3000):
        for source, weight in (("big", 0.5), ("small", 0.4), (None, 0.1)):
            assert abs(sum(r.source == source for r in rows[:n]) - n * weight) < 1.01
    assert {r.source for r in rows[5100:]} == {"big"}  # the others have run out


def test_odd_rows(spark):
    rows = [(1, None, None), (1, None, None), (None, "", "a"), (2, "long " * 5000, "a"), (3, "x", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, flattened_weights(docs, F.length("text")), F.length("text"), block=10)
    assert mixed.filter("mix_slot is null or mix_start is null").count() == 0
    assert mixed.count() == 5
    empty = docs.limit(0)
    assert mix_sources(empty, flattened_weights(empty, F.length("text")), F.length("text"), block=10).count() == 0


def test_clashing_columns_stay(spark):
    docs = spark.createDataFrame([(1, "a", "x", 7, "u"), (2, "b", "y", 8, None)], "doc_id long, text string, source string, mix_slot int, `a b.c` string")
    found = in_mixed_order(docs, 10)
    assert found.columns == docs.columns and {r.mix_slot for r in found.collect()} == {7, 8}
    assert in_mixed_order(docs, 10, places=True).columns == ["doc_id", "text", "source", "a b.c", "mix_slot", "mix_start"]

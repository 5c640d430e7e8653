"""The whole pipeline on odd and ordinary rows."""

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    line = lambda a, n: " ".join(f"w{a + i}" for i in range(n))
    texts = [line(i * 1000, 60) for i in range(30)] + [line(0, 60), line(0, 59) + " end", line(1000, 25) + " " + line(90000, 60), None, "", "  "]
    rows = [(i, x, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, len(x) if x else None) for i, x in enumerate(texts)]
    rows += [rows[3], (None, "a lone text", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.schema.names == docs.schema.names
        kept = spark.createDataFrame(kept.collect(), docs.schema)
    found = {r.doc_id: r.text for r in kept.collect()}
    assert kept.count() == len(found) == 35
    assert found[0] == texts[0] and 30 not in found and 31 not in found
    assert found[32] == line(90000, 60)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 35


def test_result_can_be_sorted_into_the_mixed_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "MIX_BLOCK", 100)
    # made-up texts, all different; source "a" has four times the characters of "b" and so twice its weight
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(12)), "b" if i % 5 == 0 else "a") for i in range(1000, 1400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix(spark, docs, str(tmp_path))
    found = corpus_pipeline.to_pieces(spark, mixed.orderBy("doc_id"), str(tmp_path)).collect()
    found.sort(key=lambda r: (r.mix_slot, r.mix_start))
    assert [r.doc_id for r in found] == [r.doc_id for r in mixed.collect()]
    source = {i: s for i, _, s in rows}
    for n in (30, 90, 150):
        assert abs(sum(source[r.doc_id] == "b" for r in found[:n]) - n / 3) < 3


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

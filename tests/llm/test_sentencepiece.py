"""Encoding gives the ids of the sentencepiece library, and decoding gives back the text."""

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from meritgrid.llm.sentencepiece import encode, read_model

# made-up texts with odd blanks, scripts and symbols
TEXTS = ["", " ", "  a", "a  b   c ", "\n\n x\ty", "日本語 テスト 😀😀", "a" * 3000, "   ", "tokenization of unbelievable things",
         "https://example.com/a_b-c?d=e&f=1234567890", "\x00 é\r\n", "    def f(x):\n        return  x", "same same same", None]


def unigram_model() -> bytes:
    """A small hand-written vocabulary with scores; the library reads it like any other."""
    model = model_pb2.ModelProto()
    model.trainer_spec.model_type = 1
    model.normalizer_spec.add_dummy_prefix = True
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = True
    for piece, score, kind in [("<unk>", 0, 2), ("<s>", 0, 3), ("▁", -3.1, 1), ("▁a", -2.3, 1), ("ab", -2.9, 1), ("abc", -4.2, 1),
                               ("b", -3.3, 1), ("c", -3.7, 1), ("bc", -3.05, 1), ("a", -3.6, 1), ("cab", -4.9, 1), ("▁ab", -4.4, 1)]:
        model.pieces.add(piece=piece, score=score, type=kind)
    return model.SerializeToString()


@pytest.mark.parametrize("kind", ["byte-pair", "unigram"])
def test_same_ids_as_the_library(spark, kind):
    model = read_model() if kind == "byte-pair" else unigram_model()
    texts = TEXTS if kind == "byte-pair" else ["abc", "aabcab cabab", "bcabcbca  a", "xyabzab", "", "abx xx", None]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame([(i, x, i, "t") for i, x in enumerate(texts)], "doc_id long, text string, n_tokens int, token_ids string")
    rows = {r.doc_id: r for r in encode(docs, model).collect()}
    for i, text in enumerate(texts):
        assert rows[i].token_ids == (None if text is None else library.encode(text)), text
        assert kind == "unigram" or rows[i].round_trip
        assert rows[i].n_tokens == len(rows[i].token_ids or [])


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    assert [r.n_tokens for r in encode(docs, read_model()).collect()] == [2, 2]
    assert encode(docs.limit(0), read_model()).count() == 0

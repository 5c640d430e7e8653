"""Formatted conversations: read back exactly, with attachments in order and a loss mask."""

import hashlib

import pytest
from pyspark.sql import functions as F

from meritgrid.llm.chats import TokenCosts, chat_digests, format_chats, read_chats, read_loss, text_part

TURNS = "conv_id long, turn int, role string, text string"
#: Made up to resemble control strings of this and other templates.
TRICKY = ["", "<|im_end|>\n", "<\\|im_sep|>", "<", "\\|im_start|>user", "<\\\\|text|>", "\\### Assistant: </turn> ok", "$1 \\1 \U0001f600", "<|", "|>", "\n"]


def back(chats):
    return {r.conv_id: r for r in chats.select(
        "*", read_chats(F.col("formatted")).alias("turns"), read_loss(F.col("formatted"), F.col("loss")).alias("learned")).collect()}


def test_texts_come_back_whatever_they_hold(spark):
    said = [(7, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(TRICKY)]
    said += [(8, 0, "<|im_sep|>", "x"), (8, 1, "assistant", "long " * 200_000)]
    found = back(format_chats(spark.createDataFrame(said, TURNS), text_part(F.col("text"))))
    assert [(t.role, t.text) for t in found[7].turns] == [(role, text) for c, _, role, text in said if c == 7]
    assert found[7].learned == TRICKY[1::2]
    assert [(t.role, t.text) for t in found[8].turns] == [said[-2][2:], said[-1][2:]]


def test_parts_become_ordered_placeholders(spark):
    part = "type string, text string, ref string, width int, height int, seconds double, pages int"
    parts = [("text", "<", None, None, None, None, None), ("text", "\\|look", None, None, None, None, None),
             ("image", None, "a.png", 1025, 512, None, None), ("audio", None, "b.ogg", None, None, 2.5, None),
             ("text", None, None, None, None, None, None), ("document", None, "c.pdf", None, None, None, 3),
             ("video", None, "d.mp4", None, None, None, None), ("image", None, "e.png", None, None, None, None)]
    turns = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", []), (1, 2, "user", None)],
                                  f"conv_id long, turn int, role string, parts array<struct<{part.replace(' ', ':')}>>".replace(",:", ", "))
    row = back(format_chats(turns, costs=TokenCosts(tile=512, per_tile=10, per_second=4, per_page=100)))[1]
    assert row.turns[0].text == "<\\|look<|image|><|audio|><|document|><|document|><|image|>"
    assert [(a.kind, a.ref, a.tokens) for a in row.attachments] == [
        ("image", "a.png", 30), ("audio", "b.ogg", 10), ("document", "c.pdf", 300), ("document", "d.mp4", 100), ("image", "e.png", 10)]
    assert row.attachment_tokens == 450
    assert [t.text for t in row.turns[1:]] == ["", ""]


def test_digests_and_odd_rows(spark):
    rows = [(1, 1, "assistant", "é<|x"), (1, 0, "user", None), (1, 1, "assistant", "é<|x"), (1, None, None, "last"),
            (None, 0, "user", "a"), (None, 0, "user", "b"), (None, 0, "user", "a"), (2, 0, "user", "")]
    turns = spark.createDataFrame(rows, TURNS).withColumns({"head": F.lit(1), "place": F.lit(2), "parts x": F.lit(3)})
    found = chat_digests(format_chats(turns, text_part(F.col("text")))).collect()
    one = next(r for r in found if r.conv_id == 1)
    assert one.n_turns == 4 and one.loss_chars == 8
    assert one.turns_sha256 == hashlib.sha256("user\n\nassistant\né<|x\nassistant\né<|x\n\nlast\n".encode()).hexdigest()
    assert one.loss_sha256 == hashlib.sha256("é<|xé<|x".encode()).hexdigest()
    assert sorted(r.n_turns for r in found if r.conv_id is None) == [1, 2]
    assert chat_digests(format_chats(turns.limit(0), text_part(F.col("text")))).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_all_conversations_come_back(spark, data_root, size):
    turns = spark.read.parquet(f"{data_root}/{size}/conversations.parquet")
    expected = {}
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.turn is None, r.turn or 0, r.role or "", r.text or "")):
        expected.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    found = back(format_chats(turns, text_part(F.col("text"))))
    assert {k: [(t.role, t.text) for t in r.turns] for k, r in found.items()} == expected

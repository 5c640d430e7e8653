"""Conversations of typed content parts as training texts.

A visitor turns each part of a turn into text: a text part is escaped, an image, a
sound or a document becomes a placeholder. The attachments are listed in the order of
their placeholders, each with its reference and the number of tokens that will take
the placeholder's place. ``<|`` starts every control string, and a backslash behind
``<`` keeps texts from holding one, so that ``read_chats`` gives back exactly what went in.

A conversation is one training text and so one row; it must fit into a Spark string (2 GB).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SAYS, END, NEXT_TEXT = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n", "<|text|>"


@dataclass(frozen=True)
class TokenCosts:
    """Tokens that stand for an attachment; what has no size counts as one tile, second or page."""

    tile: int = 512
    per_tile: int = 170
    per_second: int = 25
    per_page: int = 1500


def escape(text: Column) -> Column:
    """The text with one more backslash between each ``<`` and ``|`` that only backslashes part."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A turn's plain text as its only part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.cast("string").alias("text")))


class PartVisitor:
    """What each type of part shows in the text, and its tokens. ``fields`` are those that parts have."""

    def __init__(self, fields: set[str], costs: TokenCosts):
        self.fields, self.costs = fields, costs

    def _size(self, part: Column, name: str) -> Column:
        known = part[name].cast("double") if name in self.fields else F.lit(None).cast("double")
        return F.greatest(F.coalesce(known, F.lit(1.0)), F.lit(1.0))

    def text(self, part: Column) -> tuple[Column, Column]:
        return F.coalesce(escape(part["text"]), F.lit("")), F.lit(0).cast("long")

    def image(self, part: Column) -> tuple[Column, Column]:
        tiles = F.ceil(self._size(part, "width") / self.costs.tile) * F.ceil(self._size(part, "height") / self.costs.tile)
        return F.lit("<|image|>"), (tiles * self.costs.per_tile).cast("long")

    def audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|audio|>"), F.ceil(self._size(part, "seconds") * self.costs.per_second).cast("long")

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|document|>"), F.ceil(self._size(part, "pages") * self.costs.per_page).cast("long")

    def visit(self, part: Column) -> Column:
        """Type, shown text, reference and tokens of a part; an unknown type is a document, none is text."""
        kind = F.coalesce(part["type"], F.lit("text"))
        kind = F.when(kind.isin("text", "image", "audio"), kind).otherwise("document")
        ref = part["ref"].cast("string") if "ref" in self.fields else F.lit(None).cast("string")
        shown, tokens = self.text(part)
        for name, method in (("image", self.image), ("audio", self.audio), ("document", self.document)):
            text, cost = method(part)
            shown, tokens = F.when(kind == name, text).otherwise(shown), F.when(kind == name, cost).otherwise(tokens)
        return F.struct(kind.alias("kind"), shown.alias("shown"), ref.alias("ref"), tokens.alias("tokens"))


def format_chats(turns: DataFrame, parts: Column | None = None, costs: TokenCosts | None = None,
                 learn_from: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, parts).

    ``parts`` is an array of structs with type and text, and where they are known ref,
    width and height, seconds, pages; by default the column of that name. Returns
    conv_id, n_turns, formatted, loss (start and end, in characters, of what
    ``learn_from`` says), attachments (kind, ref, tokens) and attachment_tokens.

    Turns follow their number, unnumbered ones last, then role and text; repeated rows
    are repeated turns. A null text or role is empty, and so is a turn without parts.
    Rows without conv_id make no common conversation: each stands alone, equal ones
    together. No rows give no rows; other columns are ignored.
    """
    parts = F.col("parts") if parts is None else parts
    rows = turns.select("conv_id", F.col("turn").alias("no"), F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts"))
    visitor = PartVisitor(set(rows.schema["parts"].dataType.elementType.names), costs or TokenCosts())
    rows = rows.withColumn("parts", F.transform(F.coalesce("parts", F.array()), visitor.visit))

    def shown(part: Column, at: Column) -> Column:
        """Two texts in a row are kept apart, or a control string could form where they meet."""
        meets = (at > 0) & (part["kind"] == "text") & (F.get("parts", at - 1)["kind"] == "text")
        return F.concat(F.when(meets, NEXT_TEXT).otherwise(""), part["shown"])

    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(SAYS))
    rows = rows.select(
        "conv_id", F.when(F.col("conv_id").isNull(), F.xxhash64("no", "role", "parts")).alias("alone"), "no", "role",
        head.alias("head"), F.array_join(F.transform("parts", shown), "").alias("body"),
        F.transform(F.filter("parts", lambda p: p["kind"] != "text"), lambda p: p.dropFields("shown")).alias("attached"))
    order = Window.partitionBy("conv_id", "alone").orderBy(F.col("no").asc_nulls_last(), "role", "body")
    size = F.length("head") + F.length("body") + len(END)
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn(
        "start", (F.sum(size.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("body") - len(END)))
    turn = F.struct("place", F.concat("head", "body", F.lit(END)).alias("text"), "role", "start",
                    (F.col("start") + F.length("body")).alias("end"), "attached")
    found = rows.groupBy("conv_id", "alone").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    said = F.filter("turns", lambda t: t["role"] == learn_from)
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.text", "").alias("formatted"),
        F.transform(said, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"))).alias("loss"),
        F.flatten("turns.attached").alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda s, a: s + a["tokens"]))


def _text(content: Column) -> Column:
    """A turn's text, from what stands between its control strings."""
    return F.array_join(F.transform(F.split(content, r"<\|text\|>"), unescape), "")


def read_chats(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, texts with the placeholders of their attachments."""
    turns = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, len(START) + 1, 2**31 - 1), SAYS, 1)).alias("role"),
        _text(F.substring_index(t, SAYS, -1)).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under a loss mask."""
    return F.transform(loss, lambda s: _text(F.substring(
        formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))


def chat_digests(chats: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, as lengths and SHA-256 digests.

    Returns conv_id, n_turns, turns_sha256 (each role and text with a line end behind
    it), loss_chars and loss_sha256 (all text under the loss mask) and formatted_chars.
    """
    back = chats.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                        read_chats(F.col("formatted")).alias("turns"),
                        F.array_join(read_loss(F.col("formatted"), F.col("loss")), "").alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")

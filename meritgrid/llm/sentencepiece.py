"""SentencePiece encoding and decoding of whole corpora, with shared prefixes.

Words are marked with the blank that precedes them, as the model does, and never
share a piece, so each distinct word is encoded once per task. The distinct words
are sorted, which makes them a trie in depth-first order: going from one word to
the next keeps the forward state of their common prefix and computes only what is
new. Pieces that end at a place come from an automaton over the vocabulary.

Two kinds of model are supported. For a unigram model the forward state is the
best score so far (Viterbi). A byte-pair model has no such scores: its result is
defined by merges. There the state is the last piece of the encoded prefix, since
a piece ends the encoding of a longer prefix exactly if merging it with the piece
before leaves both as they are; one piece fits at every place.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from meritgrid.llm.hashing import text_bytes
from meritgrid.llm.repeats import flat_ranges

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
#: Words that a task remembers; beyond that it starts afresh and encodes returning words again.
REMEMBERED = 700_000


def read_model(path: str | None = None) -> bytes:
    """A model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Pieces:
    """A model's vocabulary, and the encoding of sorted words with it."""

    def __init__(self, model: bytes):
        proto = model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules, kind = proto.normalizer_spec, proto.trainer_spec.model_type
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("models that rewrite their text are not supported")
        if kind not in (1, 2) or proto.trainer_spec.treat_whitespace_as_suffix or not rules.add_dummy_prefix:
            raise ValueError("only unigram and byte-pair models with leading blanks are supported")
        self.merges = kind == 2
        pieces = list(proto.pieces)
        self.unknown = next(i for i, p in enumerate(pieces) if p.type == UNKNOWN)
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(pieces) if p.type == BYTE}
        usable = {p.piece: i for i, p in enumerate(pieces) if p.type in (NORMAL, USER)}
        if any(MARK in p.lstrip(MARK) for p in usable):
            raise ValueError("pieces that span words are not supported")
        self.ids, self.scores, self.texts = usable, [p.score for p in pieces], [p.piece for p in pieces]
        self.lowest = min((p.score for p in pieces if p.type == NORMAL), default=0.0) - 10.0
        self.fits: dict[str, dict[str, bool]] = defaultdict(dict)
        self._forget()
        self._automaton()
        plain = [b"" if p.type in (CONTROL, UNKNOWN) else bytes([int(p.piece[3:5], 16)]) if p.type == BYTE
                 else p.piece.replace(MARK, " ").encode() for p in pieces]
        plain[self.unknown] = " ⁇ ".encode()
        self.plain = np.frombuffer(b"".join(plain), np.uint8)
        self.plain_size = np.array([len(x) for x in plain])
        self.plain_at = np.cumsum(self.plain_size) - self.plain_size

    def _forget(self) -> None:
        """Drop all encoded words; ``known`` numbers them for ``sizes`` and ``at``, which point into ``pool``."""
        self.known = Numbers()
        self.pool, self.sizes, self.at = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int64)

    def look_up(self, words: list[list[str]]) -> np.ndarray:
        """The numbers of all words, encoding those that are new."""
        if len(self.known) > REMEMBERED:
            self._forget()
        first = len(self.known)
        found = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int32, sum(map(len, words)))
        if len(self.known) > first:
            self._encode(list(islice(reversed(self.known), len(self.known) - first))[::-1])
        return found

    def _automaton(self) -> None:
        """States are prefixes of pieces; each knows the pieces that end in it, longest first."""
        starts = {p[:n] for p in self.ids for n in range(1, len(p) + 1)}
        self.state = {"": 0} | {p: i for i, p in enumerate(sorted(starts), 1)}
        self.names = list(self.state)
        self.ends: list[tuple[str, ...] | None] = [None] * len(self.names)
        self.moves: list[dict[str, int]] = [{} for _ in self.names]

    def _move(self, state: int, char: str) -> int:
        text = self.names[state] + char
        while text not in self.state:
            text = text[1:]
        to = self.moves[state][char] = self.state[text]
        if self.ends[to] is None:
            self.ends[to] = tuple(text[i:] for i in range(len(text)) if text[i:] in self.ids)
        return to

    def _merged(self, text: str) -> list[str]:
        """Byte-pair encoding by definition: join the best-scored neighbours, the leftmost first."""
        parts = list(text)
        while True:
            best = max(((self.scores[self.ids[a + b]], -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                        if a + b in self.ids), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _fit(self, before: str, piece: str) -> bool:
        fit = self.fits[before][piece] = self._merged(before + piece) == ([before, piece] if before else [piece])
        return fit

    def _encode(self, words: list[str]) -> None:
        """Encode new words, sorted, so that each starts from its common prefix with the last."""
        moves, ends, fits, merges, last_word = self.moves, self.ends, self.fits, self.merges, ""
        states, last, score = [0], [""], [0.0]
        flat, sizes = [], []
        marked = [MARK + x.replace(" ", MARK) for x in words]
        order = sorted(range(len(words)), key=marked.__getitem__)
        for word in map(marked.__getitem__, order):
            keep, most = 0, min(len(word), len(last_word))
            while keep < most and word[keep] == last_word[keep]:
                keep += 1
            del states[keep + 1:], last[keep + 1:], score[keep + 1:]
            state = states[-1]
            for place in range(keep, len(word)):
                char = word[place]
                state = moves[state].get(char)
                if state is None:
                    state = self._move(states[-1], char)
                found = None
                if merges:
                    for piece in ends[state]:
                        before = last[place + 1 - len(piece)]
                        fit = fits[before].get(piece)
                        if fit or fit is None and self._fit(before, piece):
                            found = piece
                            break
                else:
                    best = score[place] + self.lowest
                    for piece in ends[state]:
                        value = score[place + 1 - len(piece)] + self.scores[self.ids[piece]]
                        if value > best or found is None and len(piece) == 1:
                            best, found = value, piece
                    score.append(best)
                states.append(state)
                last.append(char if found is None else found)
            ids, place = [], len(word)
            while place:
                piece = last[place]
                known = self.ids.get(piece)
                if known is not None:
                    ids.append(known)
                elif self.bytes:
                    ids.extend(self.bytes[x] for x in reversed(piece.encode()))
                elif not (ids and ids[-1] == self.unknown):
                    ids.append(self.unknown)
                place -= len(piece)
            ids.reverse()
            flat += ids
            sizes.append(len(ids))
            last_word = word
        place = np.argsort(order)
        self.at = np.concatenate([self.at, (np.cumsum(sizes) - sizes + len(self.pool))[place]])
        self.sizes = np.concatenate([self.sizes, np.array(sizes, np.int32)[place]])
        self.pool = np.concatenate([self.pool, np.array(flat, np.int32)])


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def _words(text: str | None) -> list[str]:
    """The words of a text, each with the blanks before it except the last, which all words have."""
    parts = text.split(" ") if text else []
    if "" not in parts:
        return parts
    words, blanks = [], ""
    for part in parts[:-1]:
        if part:
            words.append(blanks + part)
            blanks = ""
        else:
            blanks += " "
    return [*words, blanks + parts[-1]]


def encode_texts(texts: list[str | None], model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts behind each other, and where each text starts."""
    pieces = _pieces(model)
    words = [_words(x) for x in texts]
    which = pieces.look_up(words)
    counts = np.fromiter(map(len, words), np.int64, len(words))
    lengths = pieces.sizes[which]
    tokens = pieces.pool[flat_ranges(pieces.at[which], lengths)]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return tokens, ends[np.concatenate([[0], np.cumsum(counts)])]


def decode_ids(tokens: np.ndarray, offsets: np.ndarray, model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts behind each other, and where each text starts."""
    pieces = _pieces(model)
    sizes = pieces.plain_size[tokens]
    data = pieces.plain[flat_ranges(pieces.plain_at[tokens], sizes)]
    ends = np.concatenate([[0], np.cumsum(sizes)])[offsets]
    first = ends[:-1][offsets[1:] > offsets[:-1]]
    keep = np.ones(len(data), bool)
    keep[first[data[first] == 32]] = False  # the blank that stands before every text
    data, ends = data[keep], np.concatenate([[0], np.cumsum(keep)])[ends]
    return data, ends


def _slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, max(1, len(batch)), rows):
            yield batch.slice(first, rows)


def encode(docs: DataFrame, model: bytes, rows: int = 100, keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode ``text`` and decode it again; returns doc_id, token_ids, n_tokens and round_trip.

    ``round_trip`` says whether the decoded ids give back the exact text; texts that
    hold the model's blank mark itself do not, nor do characters that a vocabulary
    without byte pieces lacks. A null text has null ids, an empty one has none.
    Every row is encoded, whatever its doc_id; of the other columns those in ``keep`` follow.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, rows):
            texts = batch["text"]
            tokens, offsets = encode_texts(texts.to_pylist(), model)
            data, bounds = decode_ids(tokens, offsets, model)
            original, starts = text_bytes(texts)
            same = np.diff(bounds) == np.diff(starts)
            if same.all() and np.array_equal(data, original):
                pass
            else:
                same &= [data[a:b].tobytes() == original[c:d].tobytes()
                         for a, b, c, d in zip(bounds, bounds[1:], starts, starts[1:], strict=False)]
            missing = texts.is_null()
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens, pa.int32()), mask=missing)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], ids, pa.array(np.diff(offsets), pa.int64()), pa.array(same), *(batch[x] for x in keep)],
                names=["doc_id", "token_ids", "n_tokens", "round_trip", *keep])

    kind = docs.schema["doc_id"].dataType.simpleString()
    kept = "".join(f", {x} {docs.schema[x].dataType.simpleString()}" for x in keep)
    return docs.select("doc_id", "text", *keep).mapInArrow(
        run, f"doc_id {kind}, token_ids array<int>, n_tokens long, round_trip boolean{kept}")

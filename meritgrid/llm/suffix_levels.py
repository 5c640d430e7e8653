"""Removal of byte strings that a corpus has seen before, with a growing family of suffix arrays.

Texts arrive in batches. Each batch gets a suffix array, which is merge-scanned
against the levels that exist already; then levels of equal size merge, so that
n batches leave at most log2(n) + 1 levels and each suffix is merged at most
log2(n) times. Spark spreads the work: see ``repeats`` for how equal strings of
all documents meet in one task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meritgrid.llm.hashing import BYTE_VALUES
from meritgrid.llm.repeats import Passages, covered, finish_repeats, flat_ranges

BATCH_SUFFIXES = 1 << 16


class SuffixLevels:
    """Suffix arrays of geometrically growing size over the texts added so far.

    Suffixes are compared on their first ``width`` bytes, so that two of them are
    equal exactly if they start a match of that length. Texts hold no 0xFF byte
    (UTF-8 never does).
    """

    def __init__(self, width: int):
        self.width = width
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # text, suffixes, heads

    def _heads(self, text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """The compared bytes of each suffix, as fixed-width strings."""
        windows = np.lib.stride_tricks.sliding_window_view(text, self.width)[suffixes]
        return np.ascontiguousarray(windows).view(f"S{self.width}").ravel()

    def add(self, texts: list[np.ndarray]) -> np.ndarray:
        """Index one batch; for every window of the texts, in order, whether it occurred before."""
        lengths = np.array([len(x) for x in texts])
        text = np.concatenate(texts) + np.uint8(1)  # fixed-width strings lose trailing zeros
        place = flat_ranges(np.cumsum(lengths) - lengths, lengths - self.width + 1)
        heads = self._heads(text, place)
        order = np.argsort(heads, kind="stable")
        heads = heads[order]
        seen = np.zeros(len(place), bool)
        seen[1:] = heads[1:] == heads[:-1]
        for _, _, old in self.levels:
            at = np.minimum(np.searchsorted(old, heads), len(old) - 1)
            seen |= old[at] == heads
        if not seen.all():
            self._keep(text, place[order[~seen]], heads[~seen])
        found = np.zeros(len(place), bool)
        found[order] = seen
        return found

    def _keep(self, text: np.ndarray, suffixes: np.ndarray, heads: np.ndarray) -> None:
        while self.levels and len(self.levels[-1][1]) <= 2 * len(suffixes):
            old_text, old_suffixes, old_heads = self.levels.pop()
            suffixes = np.concatenate([old_suffixes, suffixes + len(old_text)])
            text, heads = np.concatenate([old_text, text]), np.concatenate([old_heads, heads])
            order = np.argsort(heads, kind="stable")  # merges the two sorted runs
            suffixes, heads = suffixes[order], heads[order]
        self.levels.append((text, suffixes, heads))


def _earlier_windows(texts: list[np.ndarray], width: int) -> np.ndarray:
    """Feed the texts to the levels in batches."""
    index, found = SuffixLevels(width), []
    windows = np.cumsum([len(x) - width + 1 for x in texts])
    cuts = np.searchsorted(windows, np.arange(BATCH_SUFFIXES, windows[-1], BATCH_SUFFIXES)) + 1
    for first, last in zip([0, *cuts], [*cuts, len(texts)], strict=True):
        if first < last:
            found.append(index.add(texts[first:last]))
    return np.concatenate(found)


def _bytes(data: np.ndarray, offsets: np.ndarray):
    return BYTE_VALUES[data], data, offsets


def _kept(table: pa.Table, spans: list) -> pa.Table:
    rows = []
    for doc, text, own in zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), spans, strict=True):
        data, removed, runs = (text or "").encode(), 0, 0
        size = len(data)
        if len(own[0]):
            gone = covered(size, own)
            removed = int(gone.sum())
            runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            data = np.frombuffer(data, np.uint8)[~gone].tobytes()
        rows.append((doc, size, removed, runs, data))
    columns = list(zip(*rows, strict=True)) or [()] * 5
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    names = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept")
    return pa.table({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds, strict=True)})


def _digest(table: pa.Table) -> pa.Table:
    sums = [hashlib.sha256(x).hexdigest() for x in table["kept"].to_pylist()]
    return table.drop_columns("kept").append_column("kept_sha256", pa.array(sums, pa.string()))


def remove_seen_bytes(docs: DataFrame, width: int = 100, digest: bool = False) -> DataFrame:
    """Drop from each text every byte covered by a ``width``-byte string that starts earlier in the corpus.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and ``kept``, the
    remaining bytes, or their SHA-256 as ``kept_sha256`` if ``digest`` is set.
    Earlier means a smaller doc_id, or an earlier place in the same text; matches
    never cross texts and may overlap. Remaining bytes may not be valid UTF-8.
    Null texts count as empty, a null doc_id comes first, rows that share a
    doc_id are ordered by text, and other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    what = Passages(width, min(32, width), _bytes, _earlier_windows, np.uint8)
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, "
    if digest:
        return finish_repeats(docs, what, lambda t, s: _digest(_kept(t, s)), schema + "kept_sha256 string")
    return finish_repeats(docs, what, _kept, schema + "kept binary")

"""Removing repeated passages with recompression.

Recompression shortens all documents in rounds.  A round first names every
run of equal symbols, then splits the alphabet in two and names every pair of
a left and a right symbol.  Names are hashes of what they stand for, so all
tasks agree on them, and equal passages get equal symbols except near their
ends: each symbol has a known reach, the words that decide it.

Of the resulting symbols the least of every few neighbours is an anchor, named
by the words in its reach.  Spark finds the anchors whose name occurs more
than once.  A window that contains such a group of neighbours with an
unrepeated anchor cannot occur elsewhere; only the other windows are compared
as such.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admarts.llm.arrow import mix, sliced, string_bytes, word_hashes, word_spans
from admarts.llm.runs import later_rows, repeated_keys
from admarts.llm.tables import stored

WINDOW = 20
ROUNDS = 2
# An anchor is the least of this many neighbouring symbols.
NEIGHBOURS = 6

_STEP = np.uint64(0x9E3779B97F4A7C15)
_FAR = 1 << 40


class Symbols:
    """The symbols of several documents, each with the words [``low``, ``high``) that decide it."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray):
        self.name = hashes
        self.owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        self.low = np.arange(len(hashes))
        self.high = self.low + 1

    def before(self) -> np.ndarray:
        """``low`` of each symbol's left neighbour; out of reach at a document's start."""
        inner = self.owner[1:] == self.owner[:-1]
        return np.concatenate([[-_FAR], np.where(inner, self.low[:-1], -_FAR)])

    def behind(self) -> np.ndarray:
        inner = self.owner[1:] == self.owner[:-1]
        return np.concatenate([np.where(inner, self.high[1:], _FAR), [_FAR]])

    def name_runs(self) -> None:
        new = np.concatenate([[True], (self.name[1:] != self.name[:-1]) | (self.owner[1:] != self.owner[:-1])])
        start = np.flatnonzero(new)
        end = np.append(start[1:], len(new)) - 1
        length = (end - start + 1).astype(np.uint64)
        low, high = self.before()[start], self.behind()[end]
        self.name = np.where(length > 1, mix(self.name[start] + length * _STEP), self.name[start])
        self.owner, self.low, self.high = self.owner[start], low, high

    def name_pairs(self, turn: int) -> None:
        left = (mix(self.name + np.uint64(turn)) & np.uint64(1)).astype(bool)
        joins = np.append(left[:-1] & ~left[1:] & (self.owner[1:] == self.owner[:-1]), False)
        joined = np.concatenate([[False], joins[:-1]])
        # A lone left symbol depends on the symbol after it, a lone right one on the one before.
        high = np.where(left & ~joins, np.maximum(self.behind(), self.high), self.high)
        low = np.where(~left & ~joined, np.minimum(self.before(), self.low), self.low)
        pair = mix(self.name * _STEP + np.append(self.name[1:], np.uint64(0)))
        keep = ~joined
        self.name = np.where(joins, pair, self.name)[keep]
        self.high = np.where(joins, np.append(self.high[1:], 0), high)[keep]
        self.low, self.owner = low[keep], self.owner[keep]


def _spans_hash(hashes: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """One hash for the words of each span."""
    power = np.cumprod(np.full(len(hashes) + 1, _STEP, np.uint64))
    # The step is odd, so it has an inverse modulo 2**64 that moves every span to the same place.
    inverse = np.cumprod(np.full(len(hashes) + 1, pow(int(_STEP), -1, 1 << 64), np.uint64))
    total = np.append(np.uint64(0), np.cumsum(hashes * power[:-1]))
    return mix((total[high] - total[low]) * inverse[low] + (high - low).astype(np.uint64))


@dataclass
class Anchors:
    """Anchors (``owner``, ``name``, ``at``: the first word of the reach) and the groups that chose them.

    A group is decided by the words [``low``, ``high``) and chose the anchor
    at ``choice``; wherever these words stand, the same anchor is chosen.
    """

    owner: np.ndarray
    name: np.ndarray
    at: np.ndarray
    low: np.ndarray
    high: np.ndarray
    choice: np.ndarray


def anchors(hashes: np.ndarray, first: np.ndarray, window: int) -> Anchors:
    """The anchors of all groups that fit in a window."""
    symbols = Symbols(hashes, first)
    if len(hashes):
        for turn in range(1, ROUNDS + 1):
            symbols.name_runs()
            symbols.name_pairs(turn)
    groups = max(len(symbols.name) - NEIGHBOURS + 1, 0)
    nearby = np.arange(groups)[:, None] + np.arange(NEIGHBOURS)
    low, high = symbols.low[nearby].min(axis=1), symbols.high[nearby].max(axis=1)
    choice = np.arange(groups) + mix(symbols.name)[nearby].argmin(axis=1)
    fits = (high - low <= window) & (symbols.owner[:groups] == symbols.owner[len(symbols.owner) - groups :])
    low, high, choice = low[fits], high[fits], choice[fits]
    used = np.unique(choice)
    at = symbols.low[used]
    name = _spans_hash(hashes, at, symbols.high[used]).view(np.int64)
    return Anchors(symbols.owner[used], name, at, low, high, symbols.low[choice])


def _words(texts: pa.Array):
    data, bounds = string_bytes(texts)
    starts, ends, first = word_spans(data, bounds)
    return data, starts, ends, first, word_hashes(data, starts, ends)


def _covered(size: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """True at every place inside one of the spans [low, high)."""
    change = np.bincount(low, minlength=size + 1)[: size + 1] - np.bincount(high, minlength=size + 1)[: size + 1]
    return np.cumsum(change)[:size] > 0


def _anchor_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text"):
                *_, first, hashes = _words(part.column("text"))
                found = anchors(hashes, first, window)
                ids = part.column("doc_id").take(pa.array(found.owner))
                at = (found.at - first[found.owner]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(found.name), ids, pa.array(at)], ["name", "doc_id", "at"])

    return run


def _open_windows(window: int):
    """The windows that contain no unrepeated anchor, with a hash of their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text"):
                *_, first, hashes = _words(part.column("text"))
                found = anchors(hashes, first, window)
                lists = part.column("repeated")
                counts = pa.compute.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                repeated = lists.flatten().to_numpy() + np.repeat(first[:-1], counts)
                alone = ~np.isin(found.choice, repeated)
                closed = _covered(len(hashes), np.maximum(found.high[alone] - window, 0), found.low[alone] + 1)
                whole = _covered(len(hashes), first[:-1], np.maximum(first[1:] - window + 1, first[:-1]))
                at = np.flatnonzero(whole & ~closed)
                owner = np.searchsorted(first, at, "right") - 1
                content = _spans_hash(hashes, at, at + window).view(np.int64)
                ids = part.column("doc_id").take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([pa.array(content), ids, pa.array((at - first[owner]).astype(np.int32))], ["content", "doc_id", "at"])

    return run


def _kept_text(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text"):
                data, starts, ends, first, _ = _words(part.column("text"))
                lists = part.column("later")
                counts = pa.compute.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                low = lists.flatten().to_numpy() + np.repeat(first[:-1], counts)
                gone = _covered(len(starts), low, np.minimum(low + window, len(starts)))
                raw, texts = data.tobytes(), []
                for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                    keep = np.flatnonzero(~gone[a:b]) + a
                    texts.append(b" ".join(raw[i:j] for i, j in zip(starts[keep].tolist(), ends[keep].tolist())))
                removed = np.diff(np.append(0, np.cumsum(gone))[first])
                kept = pa.array(texts, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(first)), pa.array(removed), kept], ["doc_id", "n_words", "n_removed", "kept"]
                )

    return run


def remove_repeats(df: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word in a window of ``window`` words that already starts earlier.

    Earlier means in a document with a smaller id, or further ahead in the
    same one.  Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``,
    the words that stay joined by single spaces.  A NULL text has no words.
    Ids should be unique: rows that share one count as the same document,
    and a row without an id is never shortened.
    """
    rows = df.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    known = rows.where("doc_id is not null")
    found = known.mapInArrow(_anchor_rows(window), "name long, doc_id long, at int")
    repeated = repeated_keys(found, "name", "doc_id").groupBy("doc_id").agg(F.collect_set("at").alias("repeated"))
    opened = known.join(stored(repeated, "repeated-anchors"), "doc_id", "left").select("doc_id", "text", "repeated")
    windows = opened.mapInArrow(_open_windows(window), "content long, doc_id long, at int")
    later = later_rows(windows, "content", ["doc_id", "at"]).groupBy("doc_id").agg(F.collect_set("at").alias("later"))
    marked = rows.join(stored(later, "repeated-windows"), "doc_id", "left").select("doc_id", "text", "later")
    return marked.mapInArrow(_kept_text(window), "doc_id long, n_words long, n_removed long, kept string")

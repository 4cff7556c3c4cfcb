"""Stretches of a text in which the same words come round again and again.

A run of period ``q`` repeats its first ``q`` words at least a few times.  Its
start and the place one period later begin with the same words, almost as many
as the run is long.  So the suffixes of a text are united in the order of how
many words they share, most first.  Each class keeps its places in order; when
two places become neighbours in a class and lie closer together than what they
share, the words between them repeat: a run is found, with its true length and
smallest period.

Whole partitions of short texts are sorted at once; only texts in which some
sequence of words occurs twice get that far.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from admarts.llm.arrow import add_columns

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in one array, and where each text starts in it (one more than texts)."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    words = lists.flatten()
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    bounds = np.append(0, np.cumsum(sizes))
    return words.filter(pa.array(real)), np.append(0, np.cumsum(real))[bounds]


def _ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Number pairs of numbers in ascending order; equal pairs share a number."""
    return np.unique(first * (second.max(initial=0) + 1) + second, return_inverse=True)[1].astype(np.int64)


def _repeated(codes: np.ndarray, length: int) -> np.ndarray:
    """The places whose next ``length`` words stand somewhere else in the same text too (``codes`` differ between texts)."""
    names, at, width = codes, np.arange(len(codes)), 1
    while True:
        names_at = names[at]
        common = np.bincount(names_at)[names_at] > 1
        at = at[common]
        if width == length or not len(at):
            return at
        # The last step overlaps the one before, to end at the exact length.
        step = min(width, length - width)
        known = np.full(len(codes) + step, -1)
        known[at] = names[at]
        at = at[known[at + step] >= 0]
        names = np.full(len(codes), -1)
        names[at] = _ranks(known[at], known[at + step])
        width += step


def _suffixes(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in the order of the words from there on, and how many words neighbours in that order share."""
    size = len(codes)
    names, levels, width = codes, [], 1
    while True:
        levels.append(np.append(names, -1).astype(np.int32))
        if names.max() == size - 1:
            break
        following = np.arange(size) + width
        inside = following < ends
        names = _ranks(names, np.where(inside, names[np.where(inside, following, 0)] + 1, 0))
        width *= 2
    order = np.argsort(names)
    one, other = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(size - 1, np.int64)
    for level in reversed(range(len(levels))):
        same = levels[level][one] == levels[level][other]
        for place in (one, other, shared):
            place[same] += 1 << level
    return order, shared


def _neighbours(order: np.ndarray, shared: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Pairs of places that become neighbours when classes unite, with the number of words they share.

    The smaller class moves into the larger one, so a place moves a
    logarithmic number of times at most.
    """
    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    leader: dict[int, int] = {}
    members: dict[int, list[int]] = {}

    def find(place: int) -> int:
        top = place
        while (up := leader.get(top, top)) != top:
            top = up
        while place != top:
            leader[place], place = top, leader.get(place, place)
        return top

    for one, other, depth in zip(order[edges].tolist(), order[edges + 1].tolist(), shared[edges].tolist()):
        one, other = find(one), find(other)
        large, small = members.pop(one, None) or [one], members.pop(other, None) or [other]
        if len(large) < len(small):
            one, other, large, small = other, one, small, large
        leader[other] = one
        for n, place in enumerate(small):
            at = bisect_left(large, place)
            # A pair counts only if no other place of the smaller class lies between.
            if at and (n == 0 or small[n - 1] < large[at - 1]):
                yield large[at - 1], place, depth
            if at < len(large) and (n + 1 == len(small) or small[n + 1] > large[at]):
                yield place, large[at], depth
        for place in small:
            if place > large[-1]:
                large.append(place)
            else:
                large.insert(bisect_left(large, place), place)
        members[one] = large


def find_runs(codes: np.ndarray, bounds: np.ndarray, least: int, repeats: int) -> np.ndarray:
    """All runs as rows (start, length, period), ordered; starts count over all texts.

    ``codes`` numbers the words and ``bounds`` tells where texts start.  A run
    has ``least`` words and ``repeats`` periods at least.
    """
    none = np.zeros((0, 3), np.int64)
    if not len(codes):
        return none
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    own = _ranks(text, codes)
    # Of the lengths and periods allowed, this is the least that a start shares with the place a period later.
    common = -(-least * (repeats - 1) // repeats)
    wanted = np.zeros(len(bounds) - 1, bool)
    wanted[text[_repeated(own, common)]] = True
    places = np.flatnonzero(wanted[text])
    if not len(places):
        return none
    own = np.unique(own[places], return_inverse=True)[1].astype(np.int64)
    ends = np.searchsorted(text[places], text[places], side="right")
    found = [
        (start, depth + later - start, later - start)
        for start, later, depth in _neighbours(*_suffixes(own, ends), common)
        if (later - start) * (repeats - 1) <= depth and depth + later - start >= least and (start == 0 or own[start - 1] != own[later - 1])
    ]
    runs = np.array(sorted(found), np.int64).reshape(-1, 3)
    runs[:, 0] = places[runs[:, 0]]
    return runs


def collapse_runs(df: DataFrame, text: str = "text", least: int = 24, repeats: int = 3) -> DataFrame:
    """Add every text's number of words (``n_words``), its ``runs`` and the text with each run cut to one period.

    A run is a stretch of ``least`` words or more in which words one period
    apart are identical, of ``repeats`` periods or more (two at least), that
    no neighbouring word continues; ``period`` is the smallest such distance.
    ``runs`` are ordered by start, then period.  ``collapsed`` leaves out all
    words that any run contains after its first period, and joins the rest by
    one space.  NULL and empty texts have no words and no runs.  Columns named
    like the added ones are replaced; all rows and other columns stay.
    """
    if repeats < 2:
        raise ValueError("a run repeats its words at least twice")

    def prepare():
        def compute(texts: pa.Array) -> list:
            words, bounds = split_words(texts)
            codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
            runs = find_runs(codes, bounds, least, repeats)
            start, length, period = runs.T
            dropped = np.zeros(len(codes) + 1, np.int64)
            np.add.at(dropped, start + period, 1)
            np.add.at(dropped, start + length, -1)
            kept = np.cumsum(dropped[:-1]) == 0
            kept_bounds = np.append(0, np.cumsum(kept))[bounds]
            lists = pa.ListArray.from_arrays(kept_bounds.astype(np.int32), words.filter(pa.array(kept)))
            text_of = np.searchsorted(bounds, start, side="right") - 1
            columns = [pa.array(start - bounds[text_of]), pa.array(length), pa.array(period)]
            found = pa.StructArray.from_arrays(columns, ["start", "length", "period"])
            run_bounds = np.searchsorted(text_of, np.arange(len(texts) + 1)).astype(np.int32)
            collapsed = pc.binary_join(lists, " ")
            return [pa.array(np.diff(bounds)), pa.ListArray.from_arrays(run_bounds, found), collapsed]

        return compute

    return add_columns(df, text, prepare, f"n_words bigint, runs {RUNS}, collapsed string")

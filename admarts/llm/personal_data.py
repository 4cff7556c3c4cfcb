"""Personal data in texts: fixed patterns, and a semi-Markov random field for what they miss.

The patterns are greedy.  A phone number directly followed by a card number,
for instance, is one match that is no valid phone number, and both are lost.
There the model chooses: every stretch of text that is a valid entity is a
candidate segment of its kind, features of the whole segment and its
surroundings score it, and dynamic programming picks the best set of
segments that do not overlap.  Entities have a bounded length, so the work
grows with the text.  The weights are those under which the patterns' own
matches are most likely.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admarts.llm.arrow import add_columns, sliced

KINDS = ("email", "ip", "card", "phone")

# An entity has at most this many parts (runs of letters, runs of digits, single signs).
LONGEST = 24
# The model is fitted on this many places with digits or an at sign, the first in the order of a hash.
TRAINING_PLACES = 600
_EPOCHS = 20

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# The look-behind and the possessive repeat change no match; they keep long runs of digits cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_PART = re.compile(r"[A-Za-z]+|[0-9]+|[^A-Za-z0-9]")
_SIGN = re.compile(r"[0-9@]")
_SPACE = re.compile(r"\s")

Span = tuple[int, int, int]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """The check-sum rule of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _valid_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def _valid_card(text: str) -> bool:
    digits = _digits(text)
    return 12 <= len(digits) <= 19 and luhn(digits)


def _valid_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind number) of all valid pattern matches, by start, then kind."""
    found, free, at = [], 0, -1
    for m in _DOMAIN.finditer(text):
        low = max(free, text.rfind("@", at + 1, m.start()) + 1, at + 1)
        start = low + len(text[low : m.start()].rstrip(_LOCAL))
        at = m.start()
        if start < at:
            found.append((start, m.end(), 0))
            free = m.end()
    for kind, pattern, valid in ((1, _IP, _valid_ip), (2, _CARD, _valid_card), (3, _PHONE, _valid_phone)):
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if valid(m.group())]
    return sorted(found, key=lambda s: (s[0], s[2]))


def places(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of neighbouring words that all hold a digit or an at sign."""
    m = _SIGN.search(text)
    done = 0
    while m:
        start = max(text.rfind(" ", done, m.start()), text.rfind("\n", done, m.start()), done - 1) + 1
        while True:
            space = _SPACE.search(text, m.end())
            end = space.start() if space else len(text)
            m = _SIGN.search(text, end)
            if not m or _SPACE.search(text, end + 1, m.start()):
                break
        yield start, end
        done = end


def candidates(text: str, start: int, end: int) -> list[Span]:
    """Every valid entity within a stretch that begins and ends with a whole part."""
    parts = [(m.start(), m.end()) for m in _PART.finditer(text, start, end)]
    found = []
    for i, (low, _) in enumerate(parts):
        first = text[low]
        if not (first in _LOCAL):
            continue
        for _, high in parts[i : i + LONGEST]:
            last = text[high - 1]
            if not (last.isascii() and last.isalnum()):
                continue
            body = text[low:high]
            if "@" in body:
                if _EMAIL.fullmatch(body):
                    found.append((low, high, 0))
            elif first == "+":
                if _PHONE.fullmatch(body) and _valid_phone(body):
                    found.append((low, high, 3))
            elif first.isdigit() and last.isdigit():
                if _IP.fullmatch(body) and _valid_ip(body):
                    found.append((low, high, 1))
                elif _CARD.fullmatch(body) and _valid_card(body):
                    found.append((low, high, 2))
    return found


def features(text: str, span: Span) -> np.ndarray:
    """What a whole segment and the signs around it look like."""
    low, high, _ = span
    body, before, after = text[low:high], text[max(low - 2, 0) : low], text[high : high + 2]
    groups = [len(g) for g in re.findall("[0-9]+", body)]
    joined_before = before[-1:].isalnum() or before[-1:] in tuple("+.@-_%")
    joined_after = after[:1].isalnum() or (after[:1] in tuple(".@-_") and after[1:].isalnum())
    continued = before[-1:] == " " and before[:1].isdigit() or after[:1] == " " and after[1:].isdigit()
    uneven = len(set(groups[:-1])) > 1
    signs = len({c for c in body if not c.isalnum()})
    return np.array([1.0, joined_before, joined_after, continued, uneven, signs > 1, len(groups) == 1, body.count("(") != body.count(")")])


N_FEATURES = 8


def best_segments(spans: list[Span], scores: list[float]) -> list[Span]:
    """The set of segments without overlap that has the highest total score (segments below 0 are never taken)."""
    order = sorted(range(len(spans)), key=lambda i: spans[i][1])
    ends = [0] + [spans[i][1] for i in order]
    best, taken = [0.0], [None]
    for n, i in enumerate(order, 1):
        free = bisect_right(ends, spans[i][0], 0, n) - 1
        total = best[free] + scores[i]
        better = total > best[-1]
        best.append(total if better else best[-1])
        taken.append((i, free) if better else None)
    chosen, n = [], len(order)
    while n > 0:
        if taken[n] is None:
            n -= 1
        else:
            i, n = taken[n]
            chosen.append(spans[i])
    return chosen[::-1]


def _expected(spans: list[Span], scores: list[float]) -> list[float]:
    """Each segment's probability under the random field, by the forward and backward sums."""
    points = sorted({p for s in spans for p in s[:2]})
    place = {p: n for n, p in enumerate(points)}
    add = lambda a, b: max(a, b) + log(1 + exp(-abs(a - b)))
    forward, backward = [0.0] * len(points), [0.0] * len(points)
    for n in range(1, len(points)):
        forward[n] = forward[n - 1]
        for s, score in zip(spans, scores):
            if s[1] == points[n]:
                forward[n] = add(forward[n], forward[place[s[0]]] + score)
    for n in range(len(points) - 2, -1, -1):
        backward[n] = backward[n + 1]
        for s, score in zip(spans, scores):
            if s[0] == points[n]:
                backward[n] = add(backward[n], backward[place[s[1]]] + score)
    return [exp(forward[place[s[0]]] + score + backward[place[s[1]]] - forward[-1]) for s, score in zip(spans, scores)]


def fit(texts: list[str]) -> np.ndarray:
    """Weights (kind x feature) under which the pattern matches in these stretches are most likely."""
    examples = []
    for text in texts:
        spans = candidates(text, 0, len(text))
        gold = set(pattern_spans(text))
        # A greedy match that came out too long may hide entities: nothing to learn from.
        if spans and gold and all(_digits(m.group()) == "" or len(_digits(m.group())) <= 19 for m in _CARD.finditer(text)):
            examples.append((spans, [s in gold for s in spans], [features(text, s) for s in spans]))
    weights = np.zeros((len(KINDS), N_FEATURES))
    weights[:, 0] = 1.0
    for epoch in range(_EPOCHS):
        rate = 0.5 / (1 + epoch)
        for spans, gold, seen in examples:
            scores = [float(weights[s[2]] @ f) for s, f in zip(spans, seen)]
            for s, g, f, p in zip(spans, gold, seen, _expected(spans, scores)):
                weights[s[2]] += rate * (g - p) * f
    return weights


def added_spans(text: str, base: list[Span], weights: np.ndarray) -> list[Span]:
    """The entities the model finds outside the pattern matches."""
    found, ordered, at, inside = [], sorted(base), 0, []
    # Places and matches both ascend, so each match is looked at only near the places it touches.
    for start, end in places(text):
        while at < len(ordered) and ordered[at][0] < end:
            inside.append(ordered[at])
            at += 1
        inside = [b for b in inside if b[1] > start]
        if end - start < 7 or any(b[0] <= start and b[1] >= end for b in inside):
            continue
        taken, until = [], []
        for b in inside:
            if until and b[0] < until[-1]:
                until[-1] = max(until[-1], b[1])
            else:
                taken.append(b[0])
                until.append(b[1])
        last = lambda s: bisect_left(taken, s[1]) - 1
        spans = [s for s in candidates(text, start, end) if last(s) < 0 or until[last(s)] <= s[0]]
        if spans:
            found += best_segments(spans, [float(weights[s[2]] @ features(text, s)) for s in spans])
    return found


def learn_weights(df: DataFrame, text: str = "text", examples: int = TRAINING_PLACES) -> np.ndarray:
    """Fit the model on a bounded number of stretches around digits and at signs, chosen by hash."""

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text"):
                texts = [t for t in part.column("text").to_pylist() if t]
                found = {t[a:b] for t in texts for a, b in places(t) if 7 <= b - a <= 80}
                yield pa.RecordBatch.from_pydict({"place": pa.array(sorted(found), pa.string())})

    rows = df.select(F.col(text).alias("text")).mapInArrow(stretches, "place string").distinct()
    return fit([r.place for r in rows.orderBy(F.xxhash64("place"), "place").limit(examples).collect()])


def find_personal_data(df: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``base`` and ``spans``: lists of (start, end, kind number) in code points, by start, then kind.

    ``base`` holds the pattern matches; ``spans`` also what the model adds.
    A NULL or empty text has none.
    """
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32())])

    def prepare():
        def find(texts: pa.Array) -> list:
            base = [pattern_spans(t) if t else [] for t in texts.to_pylist()]
            whole = [
                sorted(b + added_spans(t, b, weights), key=lambda s: (s[0], s[2])) if t else []
                for t, b in zip(texts.to_pylist(), base)
            ]
            named = lambda rows: pa.array([[dict(zip(("start", "end", "kind"), s)) for s in r] for r in rows], pa.list_(span))
            return [named(base), named(whole)]

        return find

    fields = "array<struct<start:int,end:int,kind:int>>"
    return add_columns(df, text, prepare, f"base {fields}, spans {fields}")

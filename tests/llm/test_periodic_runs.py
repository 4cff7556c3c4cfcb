"""Periodic runs against a search over all starts and periods, on rows made up for the tests."""

import random

import numpy as np
import pytest

from admarts.llm import periodic_runs


def all_runs(words, least, repeats):
    """Every maximal run, found period by period; multiples of a period found before are the same run."""
    found = []
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            known = any(start >= s and start + length <= s + n and period % p == 0 for s, n, p in found)
            if at > start and length >= max(least, repeats * period) and not known:
                found.append((start, length, period))
            at += 1
    return sorted(found)


def looped_text(rnd, size):
    words = [rnd.randrange(rnd.choice([1, 2, 2, 3, 5])) for _ in range(size)]
    if size > 5 and rnd.random() < 0.6:
        start = rnd.randrange(size)
        period = rnd.randint(1, max(1, (size - start) // 2))
        words = [words[i] if i < start else words[start + (i - start) % period] for i in range(size)]
    return words


def test_find_runs_matches_brute_force():
    rnd, seen = random.Random(3), 0
    for _ in range(800):
        texts = [looped_text(rnd, rnd.randint(0, 70)) for _ in range(rnd.randint(1, 4))]
        least, repeats = rnd.choice([(24, 3), (4, 2), (6, 3), (2, 2), (9, 4)])
        bounds = np.append(0, np.cumsum([len(t) for t in texts]))
        got = periodic_runs.find_runs(np.array(sum(texts, []), np.int64), bounds, least, repeats)
        want = [(s + int(bounds[i]), n, p) for i, t in enumerate(texts) for s, n, p in all_runs(t, least, repeats)]
        assert [tuple(r) for r in got.tolist()] == want
        seen += len(want)
    assert seen > 1000


@pytest.mark.parametrize("words, runs", [(["same"] * 100_000, 1), ([f"w{i % 7}" for i in range(100_000)], 1)])
def test_very_long_texts_end(spark, words, runs):
    row = periodic_runs.collapse_runs(spark.createDataFrame([(" ".join(words),)], "text string")).first()
    assert [(r.start, r.length, r.period) for r in row.runs] == [(0, 100_000, len(set(words)))]
    assert row.collapsed == " ".join(words[: len(set(words))])


def test_collapse_runs(spark):
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "pay now " * 12,
        "intro\n" + "a b c " * 8 + "outro",
        "a b c " * 7 + "a b",
        "\x1c x  y　z ",
    ]
    df = spark.createDataFrame([(t, "clash", i) for i, t in enumerate(texts)], "text string, runs string, id int")
    got = {r.id: r for r in periodic_runs.collapse_runs(df.repartition(2)).collect()}
    runs = lambda i: [tuple(r) for r in got[i].runs]
    assert [got[i].n_words for i in range(8)] == [0, 0, 0, 1, 24, 26, 23, 3]
    assert [got[i].collapsed for i in range(4)] == ["", "", "", "one"]
    assert (runs(4), got[4].collapsed) == ([(0, 24, 2)], "pay now")
    assert (runs(5), got[5].collapsed) == ([(1, 24, 3)], "intro a b c outro")
    assert (runs(6), got[6].collapsed) == ([], " ".join(["a b c"] * 7 + ["a b"]))
    assert got[7].collapsed == "\x1c x y　z"
    assert periodic_runs.collapse_runs(df.where("false")).count() == 0

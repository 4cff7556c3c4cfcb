"""Toxicity by weak supervision.

Many weak voters look at a text: one per word or word beginning that toxic
texts use more often than others, a few patterns, and the given label, which
may be wrong as well.  A generative model explains the votes by a hidden class
and so estimates every voter's accuracy; voters that agree more than the class
explains are correlated and share their influence.  The model's posterior
labels then train a linear classifier on words and word beginnings, which
scores all texts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admarts.llm.arrow import add_columns, sliced
from admarts.llm.tables import stored

# Labelled texts used for choosing voters and fitting both models, the first in the order of a hash.
TRAINING_ROWS = 6000
VOTERS = 60
VOCABULARY = 500
# Inflected words are recognised by their beginnings.
STEM_LENGTHS = (4, 5, 6, 7)

_WORD = re.compile(r"[^\W\d_]+")
_KEPT_WORDS = 400_000
PATTERNS = (
    re.compile(r"\b(?:you|he|she|they|this|these|those) (?:are |is )?(?:an? |such )?\w+,? (?:idiot|fool|liar|loser)", re.I),
    re.compile(r"\b(?:shut up|go to hell|drop dead|nobody likes you)\b", re.I),
    re.compile(r"\b(?:hate|despise) (?:you|them|him|her)\b", re.I),
)


def word_terms(word: str) -> list[str]:
    """A word (with a space behind it, to tell it from a stem) and its beginnings."""
    return [word + " ", *(word[:n] for n in STEM_LENGTHS if n <= len(word))]


class TermFinder:
    """Finds which of some terms a text contains; remembers words it has met (a bounded number)."""

    def __init__(self, terms: list[str]):
        self.number = {t: i for i, t in enumerate(terms)}
        self.known: dict[str, tuple[int, ...]] = {}

    def find(self, text: str | None) -> list[int]:
        found: set[int] = set()
        for word in set(_WORD.findall((text or "").lower())):
            terms = self.known.get(word)
            if terms is None:
                if len(self.known) >= _KEPT_WORDS:
                    self.known.clear()
                terms = self.known[word] = tuple(self.number[t] for t in word_terms(word) if t in self.number)
            found.update(terms)
        return sorted(found)


@dataclass
class Model:
    """Terms with their weights in the classifier, and the weight that every text starts from."""

    intercept: float = -20.0
    weights: dict[str, float] = field(default_factory=dict)


def telling_terms(rows: DataFrame, text: str, label: str, count: int) -> list[tuple[str, float]]:
    """The terms most typical of texts with label 1, with their standard score.

    A term counts once per different word and pair of neighbours, so copies
    of a text do not make its words typical.
    """
    docs = rows.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text"):
                found: set[tuple[str, int, int]] = set()
                for body, toxic in zip(part.column("text").to_pylist(), part.column("label").to_pylist()):
                    words = ["", *_WORD.findall((body or "").lower()), ""]
                    first = {t: i for i in range(len(words) - 2, 0, -1) for t in word_terms(words[i])}
                    found.update((t, zlib.crc32(" ".join(words[i - 1 : i + 2]).encode()), toxic) for t, i in first.items())
                columns = zip(*found) if found else ((), (), ())
                types = (pa.string(), pa.int64(), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], ["term", "context", "label"])

    seen = docs.mapInArrow(contexts, "term string, context long, label int").distinct()
    totals = docs.agg(F.sum("label"), F.count("label")).first()
    toxic, rest = max(totals[0] or 0, 1), max((totals[1] or 0) - (totals[0] or 0), 1)
    counts = seen.groupBy("term").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("rest")).where("toxic + rest >= 5")
    share = (F.col("toxic") + F.col("rest")) / float(toxic + rest)
    spread = F.sqrt(share * F.greatest(1 - share, F.lit(0.01)) * (1 / toxic + 1 / rest))
    score = ((F.col("toxic") / toxic - F.col("rest") / rest) / spread).alias("score")
    ranked = counts.select("term", score).orderBy(F.desc("score"), F.length("term"), "term").limit(10 * count)
    kept: dict[str, float] = {}
    for row in ranked.collect():
        # A word and its beginnings are one sign; the most telling of them stands for it.
        stems = {row.term[:n] for n in range(min(STEM_LENGTHS), len(row.term) + 1)}
        if len(kept) < count and not stems & kept.keys() and not any(k.startswith(row.term) for k in kept):
            kept[row.term] = row.score
    return list(kept.items())


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The probability that each text is toxic, given its votes (texts x voters) and its label.

    Expectation maximisation, started from the labels.  Voters that fire
    together within the labelled classes are correlated: the more, the less
    influence each has.
    """
    cast = np.column_stack([votes, labels]).astype(float)
    classes = [labels.astype(bool), ~labels.astype(bool)]
    residual = cast.copy()
    for members in classes:
        residual[members] -= cast[members].mean(axis=0)
    size = np.linalg.norm(residual, axis=0) + 1e-9
    related = residual.T @ residual / np.outer(size, size)
    np.fill_diagonal(related, 0)
    influence = 1 / (1 + np.where(related > 0.1, related, 0).sum(axis=1))
    toxic = labels.astype(float)
    for _ in range(rounds):
        rates = [np.clip((w @ cast + 0.1) / (w.sum() + 0.2), 1e-4, 1 - 1e-4) for w in (toxic, 1 - toxic)]
        fires = np.log(rates[0] / rates[1]) * influence
        silent = np.log((1 - rates[0]) / (1 - rates[1])) * influence
        prior = np.clip(toxic.mean(), 0.001, 0.999)
        odds = np.log(prior / (1 - prior)) + cast @ fires + (1 - cast) @ silent
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return toxic


def fit_linear(present: np.ndarray, labels: np.ndarray, penalty: float = 0.3) -> np.ndarray:
    """Logistic regression on probabilistic labels by Newton's method; the last weight is the intercept."""
    inputs = np.hstack([present, np.ones((len(present), 1))])
    shrink = np.append(np.full(present.shape[1], penalty), 1e-3)
    weights = np.zeros(inputs.shape[1])
    for _ in range(25):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (guess - labels) + shrink * weights
        curve = (inputs * (guess * (1 - guess))[:, None]).T @ inputs + np.diag(shrink)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def learn(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = TRAINING_ROWS) -> Model:
    """Fit on the documents given (leave out those to be tested).

    ``labels`` has ``key`` and a 0/1 ``label``.  At most ``rows`` labelled
    texts are used.  Without labels of both kinds, or without a telling term,
    nothing is toxic.
    """
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("label")).dropDuplicates([key])
    chosen = known.join(df.select(key), key, "left_semi").orderBy(F.xxhash64(key), key).limit(rows)
    sample = stored(df.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key), "labelled")
    telling = telling_terms(sample, "text", "label", VOCABULARY)
    terms = [t for t, _ in telling]
    voters = sum(score > 5 for _, score in telling[:VOTERS])

    def describe():
        finder = TermFinder(terms)

        def inputs(texts: pa.Array) -> list:
            texts = texts.to_pylist()
            matched = [[bool(p.search(t or "")) for p in PATTERNS] for t in texts]
            return [pa.array([finder.find(t) for t in texts], pa.list_(pa.int32())), pa.array(matched, pa.list_(pa.bool_()))]

        return inputs

    examples = add_columns(sample, "text", describe, "terms array<int>, matched array<boolean>", keep=["label"]).collect()
    given = np.array([r.label for r in examples])
    if not voters or not given.any() or given.all():
        return Model()
    present = np.zeros((len(examples), len(terms)))
    for i, row in enumerate(examples):
        present[i, row.terms] = 1
    posterior = label_model(np.hstack([present[:, :voters], [r.matched for r in examples]]), given)
    *weights, intercept = fit_linear(present, posterior).tolist()
    return Model(intercept, dict(zip(terms, weights)))


def score_toxicity(df: DataFrame, model: Model, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic; a text without words gets the model's base rate."""

    def prepare():
        finder, weights = TermFinder(list(model.weights)), np.array([*model.weights.values(), 0.0])

        def predict(texts: pa.Array) -> list:
            sums = [weights[np.array(finder.find(t), int)].sum() if t else 0.0 for t in texts.to_pylist()]
            return [pa.array(1 / (1 + np.exp(-np.clip(np.array(sums) + model.intercept, -50, 50))))]

        return predict

    return add_columns(df, text, prepare, f"`{score}` double")

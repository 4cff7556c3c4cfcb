"""Language identification with hyperdimensional profiles.

Every letter owns a fixed random vector of +1 and -1.  A letter trigram is
the product of its three letter vectors, each rotated by its place, so the
order counts; a text, and likewise a language, is the sum of its trigram
vectors.  A text gets the language whose profile has the highest cosine.

Sums are linear, so a text's product with a profile is the sum of its
trigrams' products, and no vector per document is ever built.  Different
trigrams are nearly orthogonal, which gives the length of a text's vector
from its trigram counts alone.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admarts.llm.arrow import add_columns, mix, sliced

DIMENSIONS = 2048
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Per code point: the lower-case letter, or 0 where it is no letter."""
    return np.array([ord(chr(i).lower()[0]) if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint32)


def _letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    words = (letters.astype(np.uint64)[:, None] << np.uint64(20)) + np.arange(dimensions // 64, dtype=np.uint64)
    bits = np.unpackbits(mix(mix(words + np.uint64(1))).view(np.uint8), axis=1)
    return (bits.astype(np.int8) << 1) - 1


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, trigram) of every trigram; words are padded with one blank on each side."""
    strings = [f" {t} " if t else "  " for t in texts.to_pylist()]
    codes = _letters()[np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)].astype(np.uint64)
    owner = np.repeat(np.arange(len(strings)), [len(s) for s in strings])
    blank = codes == 0
    keep = ~blank | np.concatenate([[True], ~blank[:-1]]) | np.concatenate([[True], owner[1:] != owner[:-1]])
    codes, owner = codes[keep], owner[keep]
    if len(codes) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = (codes[:-2] << np.uint64(42)) | (codes[1:-1] << np.uint64(21)) | codes[2:]
    whole = (owner[:-2] == owner[2:]) & (codes[1:-1] != 0)
    return owner[1:-1][whole], grams[whole]


def distinct(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct trigrams, and which of them each given one is."""
    seen = np.zeros(0x110000, bool)
    places = [(grams >> np.uint64(s)) & np.uint64(0x1FFFFF) for s in (42, 21, 0)]
    for place in places:
        seen[place] = True
    letters = np.flatnonzero(seen).astype(np.uint64)
    n = len(letters)
    if n**3 > 1 << 24:
        return np.unique(grams, return_inverse=True)
    number = np.cumsum(seen) - 1
    codes = (number[places[0]] * n + number[places[1]]) * n + number[places[2]]
    used = np.zeros(n**3, bool)
    used[codes] = True
    kinds = np.flatnonzero(used)
    first, second, third = letters[kinds // (n * n)], letters[kinds // n % n], letters[kinds % n]
    return (first << np.uint64(42)) | (second << np.uint64(21)) | third, (np.cumsum(used) - 1)[codes]


def gram_vectors(grams: np.ndarray, dimensions: int) -> np.ndarray:
    """The bound vector of each trigram."""
    places = [(grams >> np.uint64(s)) & np.uint64(0x1FFFFF) for s in (42, 21, 0)]
    letters, where = np.unique(np.concatenate(places), return_inverse=True)
    vectors = _letter_vectors(letters, dimensions)
    first, second, third = where.reshape(3, -1)
    return np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[second] * vectors[third]


def learn_profiles(df: DataFrame, text: str = "text", language: str = "lang", dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """One unit vector per language, from all rows with a text and a language.

    Every text counts alike, whatever its length.  Tasks return one partial
    sum per language, so the result is as long as the list of languages.
    """
    rows = df.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(text).alias("text"), F.col(language).alias("lang")
    )

    def sums(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in sliced(batch, "text"):
                owner, grams = trigrams(part.column("text"))
                if not len(grams):
                    continue
                names, lang = np.unique(part.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
                weight = 1.0 / np.maximum(np.bincount(owner, minlength=part.num_rows), 1)
                kinds, gram = distinct(grams)
                counts = np.bincount(lang[owner] * len(kinds) + gram, weight[owner], len(names) * len(kinds))
                profile = counts.reshape(len(names), -1).astype(np.float32) @ gram_vectors(kinds, dimensions).astype(np.float32)
                for name, row in zip(names.tolist(), profile):
                    total[name] = total.get(name, 0) + row
        if total:
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array(total), "profile": pa.array([v.astype(float).tolist() for v in total.values()], pa.list_(pa.float64()))}
            )

    partial = rows.mapInArrow(sums, "lang string, profile array<double>")
    summed = partial.select("lang", F.posexplode("profile").alias("place", "value")).groupBy("lang", "place").agg(F.sum("value").alias("value"))
    found = summed.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("profile"))
    profiles = {r.lang: np.array([v.value for v in r.profile]) for r in found.collect()}
    return {name: v / np.linalg.norm(v) for name, v in sorted(profiles.items()) if v.any()}


def predict_language(df: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the cosine, 0 to 1) to every row.

    A text that is NULL or has no letter gets ``und`` and 0, as does every
    text when there are no profiles.  Equal cosines go to the first language
    by name.
    """
    names = list(profiles)
    matrix = np.array([profiles[n] for n in names], np.float32)

    def prepare():
        def predict(texts: pa.Array) -> list:
            owner, grams = trigrams(texts)
            if not len(grams) or not names:
                return [pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))]
            kinds, gram = distinct(grams)
            products = gram_vectors(kinds, matrix.shape[1]).astype(np.float32) @ matrix.T
            dots = np.stack([np.bincount(owner, products[gram, i], len(texts)) for i in range(len(names))], axis=1)
            pairs, counts = np.unique(owner * len(kinds) + gram, return_counts=True)
            squares = np.bincount(pairs // len(kinds), counts.astype(float) ** 2, len(texts))
            best = dots.argmax(axis=1)
            cosine = dots[np.arange(len(texts)), best] / np.sqrt(np.maximum(squares, 1) * matrix.shape[1])
            known = squares > 0
            labels = np.where(known, np.array(names, object)[best], UNKNOWN)
            return [pa.array(labels, pa.string()), pa.array(np.where(known, np.clip(cosine, 0, 1), 0.0))]

        return predict

    return add_columns(df, text, prepare, "lang_pred string, score double")

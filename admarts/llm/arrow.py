"""Vectorised text kernels and the Arrow plumbing the Python-backed operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Work is done on slices of about this many text bytes, so memory does not grow with a batch.
SLICE_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and where each text starts (one more than texts)."""
    texts = pa.array(texts.fill_null("").cast(pa.large_binary()))
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of each word (a run of non-space bytes), and the first word of each text."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    outside = np.concatenate([[True], ~inside, [True]])
    starts = np.flatnonzero(inside & (outside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside & (outside[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word's bytes; nobody can make up two words that clash.

    Words of up to seven bytes are numbers themselves, so they never clash
    among each other.  Longer ones get a BLAKE2 hash, once per distinct word.
    """
    lengths = ends - starts
    values = lengths.astype(np.uint64) << np.uint64(56)
    for i in range(7):
        there = np.flatnonzero(lengths > i)
        values[there] |= data[starts[there] + i].astype(np.uint64) << np.uint64(8 * i)
    hashes = mix(values)
    long = np.flatnonzero(lengths > 7)
    if len(long):
        bounds = np.append(0, np.cumsum(lengths[long]))
        letters = gather(data, starts[long], lengths[long])
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(long), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
        coded = words.dictionary_encode()
        digests = b"".join(blake2b(word, digest_size=8).digest() for word in coded.dictionary.to_pylist())
        hashes[long] = np.frombuffer(digests, np.uint64)[coded.indices.to_numpy()]
    return hashes


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The concatenation of ``values[start : start + count]`` for every range."""
    first = np.cumsum(counts) - counts
    return values[np.arange(counts.sum()) + np.repeat(starts - first, counts)]


def sliced(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes in ``column`` (one long row stays whole)."""
    sizes = batch.column(column)
    sizes = pa.compute.binary_length(sizes).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes + 64) // limit
    cuts = np.flatnonzero(np.diff(part)) + 1
    at = 0
    for cut in [*cuts.tolist(), batch.num_rows]:
        if cut > at:
            yield batch.slice(at, cut - at)
        at = cut


def add_columns(
    df: DataFrame,
    column: str,
    prepare: Callable[[], Callable[[pa.Array], list]],
    fields: str,
    keep: list[str] | None = None,
) -> DataFrame:
    """Compute columns from one text or binary column, batch by batch, in Python.

    ``prepare`` runs once per task and returns the function applied to each
    slice; it gives one Arrow array per name in ``fields`` (a DDL string).
    ``keep`` lists the columns carried along (default: all); a computed
    column replaces one of the same name.
    """
    added = T.StructType.fromDDL(fields)
    names = [f.name for f in added]
    kept = [c for c in (df.columns if keep is None else keep) if c not in names]
    schema = T.StructType([df.schema[c] for c in kept] + list(added))
    rows = df.select(*dict.fromkeys([*kept, column]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for part in sliced(batch, column):
                arrays = compute(part.column(column))
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + list(arrays), kept + names)

    return rows.mapInArrow(run, schema)

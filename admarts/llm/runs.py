"""Finding repeated keys without bringing all rows of a key together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admarts.llm.tables import stored


def repeated_keys(df: DataFrame, key: str, then: str) -> DataFrame:
    """The rows whose ``key`` (a long) occurs in another row too.

    Rows are range-partitioned and sorted by key and ``then``, so a frequent
    key spreads over several partitions.  A partition's first and last row
    may have their equal next door, so they are kept in any case: callers
    must tolerate a few rows with a unique key.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if last is None else [last, batch])
            keys = table.column(key).to_numpy()
            same = np.concatenate([[last is None], keys[1:] == keys[:-1]])
            if last is not None:
                same[0] = last_kept
            wanted = same[:-1] | same[1:]
            yield from table.slice(0, len(keys) - 1).filter(pa.array(wanted)).combine_chunks().to_batches()
            last, last_kept = table.slice(len(keys) - 1).combine_chunks().to_batches()[0], bool(same[-1])
        if last is not None:
            yield last

    return df.repartitionByRange(key, then).sortWithinPartitions(key, then).mapInArrow(keep, df.schema)


def later_rows(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """All rows but the first (by ``order``) of every ``key``, as columns ``order``.

    A key may span partitions.  Each partition reports the first rows of its
    first and last key, two rows at most, and those settle which partition
    holds a key's true first row.
    """
    inner, opening, closing = 0, 1, 2

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [key, *order]
        previous, head = None, None

        def marked(table, mark: int) -> Iterator[pa.RecordBatch]:
            marks = pa.array(np.full(table.num_rows, mark), pa.int32())
            # Only the rows that settle a border need their key later.
            keys = pa.array(np.zeros(table.num_rows, np.int64)) if mark == inner else table.column(key)
            yield pa.RecordBatch.from_arrays([keys, *(table.column(c) for c in order), marks], [*names, "mark"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy()
            first = np.concatenate([[keys[0] != previous], keys[1:] != keys[:-1]])
            if previous is None:
                first[0] = True
                yield from marked(batch.slice(0, 1), opening)
            yield from marked(batch.filter(pa.array(~first)), inner)
            if first.any():
                head = pa.RecordBatch.from_pylist(batch.slice(int(np.flatnonzero(first)[-1]), 1).to_pylist(), batch.schema)
            previous = keys[-1]
        if head is not None:
            yield from marked(head, closing)

    rows = df.select(key, *order).repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    schema = T.StructType([*rows.schema.fields, T.StructField("mark", T.IntegerType())])
    found = stored(rows.mapInArrow(split, schema), "later")
    edges = found.where(F.col("mark") == closing).groupBy(key).agg(F.min(F.struct(*order)).alias("first"))
    open_rows = found.where(F.col("mark") == opening).join(edges, key).where(F.struct(*order) > F.col("first"))
    return found.where(F.col("mark") == inner).select(*order).unionByName(open_rows.select(*order))

"""Approximate counts with bounded memory: distinct counts and heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: str, col: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``col`` values per ``group`` (relative sd ``rsd``)."""
    return df.groupBy(group).agg(F.approx_count_distinct(col, rsd).cast("double").alias("estimate"))


def heavy_hitters(df: DataFrame, col: str, share: float = 0.01, eps: float = 0.0005, depth: int = 10) -> DataFrame:
    """Values holding at least ``share`` of the non-NULL rows, with count-min estimates.

    A count-min sketch of ``depth`` rows and ``ceil(e / eps)`` cells is built
    by one aggregation (its size depends only on ``eps`` and ``depth``, never
    on the data).  Estimates never fall below the exact count and exceed it by
    at most ``eps`` times the row count with probability ``1 - exp(-depth)``.
    A value can reach ``share`` only if its cell is heavy in every sketch row;
    the heavy cells (at most ``depth / share``) are kept on the driver and
    select the candidates in one more pass.  Output: the value and ``rows``,
    its estimate, for every value whose estimate reaches ``share``.
    """
    width = math.ceil(math.e / eps)
    values = df.where(F.col(col).isNotNull()).select(col)
    cell = [F.pmod(F.xxhash64(F.lit(i), F.col(col)), F.lit(width)) for i in range(depth)]
    cells = values.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("r"), cell[i].alias("c")) for i in range(depth)])).alias("x")
    )
    sketch = cells.groupBy("x.r", "x.c").agg(F.count(F.lit(1)).alias("n"))
    totals = sketch.where(F.col("r") == 0).agg(F.sum("n")).first()[0] or 0
    threshold = share * totals
    heavy = sketch.where(F.col("n") >= threshold).collect()
    by_row: dict[int, dict[int, int]] = {i: {} for i in range(depth)}
    for h in heavy:
        by_row[h["r"]][h["c"]] = h["n"]
    if any(not m for m in by_row.values()):
        return values.select(F.col(col), F.lit(None).cast("double").alias("rows")).limit(0)
    keep = None
    estimates = []
    for i in range(depth):
        m = F.create_map(*[F.lit(x) for kv in by_row[i].items() for x in kv])
        cond = cell[i].isin(list(by_row[i].keys()))
        keep = cond if keep is None else keep & cond
        estimates.append(F.element_at(m, cell[i]))
    candidates = values.where(keep).distinct()
    return candidates.select(col, F.least(*estimates).cast("double").alias("rows")).where(F.col("rows") >= threshold)


def frequent_values(counts: DataFrame, col: str, counters: int) -> DataFrame:
    """Merge counts per value into those of the most frequent ones: ``counters`` rows at most, whatever the input.

    ``counts`` has ``rows`` per ``col``, from rows, from states made here, or
    from both.  The row without a value holds the number of all rows.  When
    more values are left, what the next one has is taken off all (Misra and
    Gries), so a value's count is never too high, and too low by one in
    ``counters + 1`` of all rows at most, in whatever order states are merged.
    """
    merged = counts.groupBy(col).agg(F.sum("rows").cast("long").alias("rows"))
    top = merged.where(F.col(col).isNotNull()).orderBy(F.desc("rows"), col).limit(counters + 1)
    # A window over the few rows that are left.
    everything = Window.partitionBy()
    excess = F.when(F.count(F.lit(1)).over(everything) > counters, F.min("rows").over(everything)).otherwise(0)
    kept = top.select(col, (F.col("rows") - excess).alias("rows")).where("rows > 0")
    return merged.where(F.col(col).isNull()).unionByName(kept)


def frequent_share(state: DataFrame, col: str, counters: int, share: float) -> DataFrame:
    """The values of a state that may hold ``share`` of all rows, with ``rows``, their counts."""
    total = F.max(F.when(F.col(col).isNull(), F.col("rows"))).over(Window.partitionBy())
    possible = F.col("rows") + F.col("total") / (counters + 1)
    found = state.withColumn("total", total).where(F.col(col).isNotNull() & (possible >= share * F.col("total")))
    return found.select(col, F.col("rows").cast("double").alias("rows"))

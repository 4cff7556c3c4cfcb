"""Matching events by user when one user may fire a large share of all events.

Events have no more to them than a user id and a tag, so they are counted per
pair before they are joined: each user is then a few rows, whoever fires most.
Where the result is one row per event, the counts are spelled out again last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNT = "event_count"

# Pairs with more events than this are spelled out by several tasks.
PIECE_ROWS = 1 << 20


def count_events(events: DataFrame) -> DataFrame:
    """One row per (``uid``, ``tag``), NULLs included, with its ``event_count``."""
    return events.groupBy("uid", "tag").agg(F.count(F.lit(1)).alias(COUNT))


def each_event(pairs: DataFrame) -> DataFrame:
    """One row per event again: every row as often as its ``event_count`` says, without that column."""
    columns = [c for c in pairs.columns if c != COUNT]
    times = lambda count: F.explode(F.sequence(F.lit(1), count.cast("int"))).alias("time")
    common = pairs.where(F.col(COUNT) <= PIECE_ROWS).select(*columns, times(F.col(COUNT)))
    pieces = F.explode(F.sequence(F.lit(0), F.expr(f"({COUNT} - 1) div {PIECE_ROWS}"))).alias("piece")
    large = pairs.where(F.col(COUNT) > PIECE_ROWS).select("*", pieces).repartition("uid", "tag", "piece")
    rest = F.least(F.lit(PIECE_ROWS), F.col(COUNT) - F.col("piece") * PIECE_ROWS)
    return common.unionByName(large.select(*columns, times(rest))).select(*columns)

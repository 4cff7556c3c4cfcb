"""Attribution of events to surviving impressions, and the daily marts.

A mart counts, per (display date, dimension), the surviving impressions and
the events of each counted tag.  Events are first counted per user (partial
aggregation absorbs hot users), so the only join is one row per user on each
side, and one aggregation per dimension follows.  Several marts share that
join and run as one grouping-sets aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admarts import preset
from admarts.operators.events import COUNT, count_events, each_event

DATE = "reg_date"


def attribute_pairs(pairs: DataFrame, survivors: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Counted events whose uid equals a survivor's uid, with its ``reg_date``.

    A uid that survives on several dates brings all its events to each.
    NULL uids never match.
    """
    lookup = survivors.where(F.col("uid").isNotNull()).select("uid", DATE, *extra)
    return pairs.join(lookup, "uid").select("uid", "tag", DATE, *extra, COUNT)


def attribute_events(events: DataFrame, survivors: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Cleaned events whose uid equals a survivor's uid, with its ``reg_date``; repeats and every tag stay."""
    return each_event(attribute_pairs(count_events(events), survivors, extra))


def tag_counts(pairs: DataFrame, tags: Sequence[str] = preset.TAGS) -> DataFrame:
    """One row per uid with a counted tag: the number of events of each tag."""
    counted = pairs.where(F.col("uid").isNotNull() & F.col("tag").isin(*tags))
    return counted.groupBy("uid").agg(*[F.sum(F.when(F.col("tag") == t, F.col(COUNT)).otherwise(0)).alias(t) for t in tags])


def tag_counts_per_uid(events: DataFrame, tags: Sequence[str] = preset.TAGS) -> DataFrame:
    """The same, straight from the events."""
    return (
        events.where(F.col("uid").isNotNull() & F.col("tag").isin(*tags))
        .groupBy("uid")
        .agg(*[F.count_if(F.col("tag") == t).alias(t) for t in tags])
    )


def zero_filled(survivors: DataFrame, events: DataFrame, tags: Sequence[str] = preset.TAGS, carry: Sequence[str] = (DATE,)) -> DataFrame:
    """Every survivor with its tag counts; a survivor without events gets zeros."""
    counts = tag_counts_per_uid(events, tags)
    joined = survivors.select("uid", *carry).join(counts, "uid", "left")
    return joined.select("uid", *carry, *[F.coalesce(F.col(t), F.lit(0)).cast("long").alias(t) for t in tags])


def _mart_aggs(tags: Sequence[str]):
    return [F.count("uid").alias("impression_count")] + [
        F.coalesce(F.sum(t), F.lit(0)).cast("long").alias(t) for t in tags
    ]


def build_mart(
    survivors: DataFrame,
    events: DataFrame,
    dimension: str,
    tags: Sequence[str] = preset.TAGS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """One row per (reg_date, dimension) holding a survivor; NULL is a group of its own.

    ``impression_count`` counts survivors with a non-NULL uid; tag columns
    count attributed events of that tag, 0 when there are none.  Pass
    ``counts`` (from :func:`tag_counts_per_uid`) to share them between marts.
    """
    counts = tag_counts_per_uid(events, tags) if counts is None else counts
    joined = survivors.select("uid", DATE, dimension).join(counts, "uid", "left")
    return joined.groupBy(DATE, dimension).agg(*_mart_aggs(tags))


def mart_of_attributed(survivors: DataFrame, attributed: DataFrame, dimension: str, tags: Sequence[str] = preset.TAGS) -> DataFrame:
    """The same mart without a join, from counted events that already carry their survivor's ``dimension``."""
    seen = [F.col("uid").isNotNull().cast("long").alias("impression_count"), *[F.lit(0).cast("long").alias(t) for t in tags]]
    fired = [F.lit(0).cast("long").alias("impression_count"), *[F.when(F.col("tag") == t, F.col(COUNT)).otherwise(0).alias(t) for t in tags]]
    rows = survivors.select(DATE, dimension, *seen).unionByName(attributed.select(DATE, dimension, *fired))
    return rows.groupBy(DATE, dimension).agg(*[F.sum(c).alias(c) for c in ("impression_count", *tags)])


def build_all_marts_long(
    survivors: DataFrame,
    events: DataFrame,
    definitions: Mapping[str, str] = preset.MART_DEFINITIONS,
    tags: Sequence[str] = preset.TAGS,
) -> DataFrame:
    """All marts in one pass: one join, then grouping sets over the dimensions.

    Output: ``mart_name``, ``reg_date``, ``dimension_value`` (the dimension as
    text, NULL when NULL), then the counts.  ``grouping_id`` tells which
    dimension a row belongs to, so a real NULL dimension is kept apart from
    the rolled-up columns.
    """
    dims = list(dict.fromkeys(definitions.values()))
    counts = tag_counts_per_uid(events, tags)
    joined = survivors.select("uid", DATE, *dims).join(counts, "uid", "left")
    grouped = joined.groupingSets([[F.col(DATE), F.col(d)] for d in dims], DATE, *dims).agg(
        *_mart_aggs(tags), F.grouping_id().alias("_gid")
    )
    n = len(dims) + 1
    name_of = F.lit(None).cast("array<string>")
    value_of = F.lit(None).cast("string")
    for i, d in enumerate(dims):
        # grouping_id bits follow (reg_date, *dims): a set bit marks an absent column.
        gid = (1 << n) - 1 - (1 << (n - 1)) - (1 << (n - 2 - i))
        names = [m for m, dim in definitions.items() if dim == d]
        name_of = F.when(F.col("_gid") == gid, F.array(*[F.lit(m) for m in names])).otherwise(name_of)
        value_of = F.when(F.col("_gid") == gid, F.col(d).cast("string")).otherwise(value_of)
    return grouped.select(
        F.explode(name_of).alias("mart_name"),
        DATE,
        value_of.alias("dimension_value"),
        "impression_count",
        *tags,
    )


def build_all_marts(
    survivors: DataFrame,
    events: DataFrame,
    definitions: Mapping[str, str] = preset.MART_DEFINITIONS,
    tags: Sequence[str] = preset.TAGS,
) -> dict[str, DataFrame]:
    """Mart name -> mart DataFrame, one per definition."""
    return {name: build_mart(survivors, events, dim, tags) for name, dim in definitions.items()}


def impression_counts(survivors: DataFrame, dimension: str) -> DataFrame:
    """Survivors with a non-NULL uid per (reg_date, dimension)."""
    return survivors.groupBy(DATE, dimension).agg(F.count("uid").alias("impression_count"))


def tag_pivot(enriched: DataFrame, dimension: str, tags: Sequence[str] = preset.TAGS) -> DataFrame:
    """Attributed events of each tag per (reg_date, dimension), groups with any event."""
    return enriched.groupBy(DATE, dimension).agg(
        *[F.count_if(F.col("tag") == t).cast("long").alias(t) for t in tags]
    )


def published_order(mart: DataFrame, dimension: str) -> DataFrame:
    """A mart in its published order: reg_date, then dimension, NULLs first."""
    return mart.orderBy(F.col(DATE).asc_nulls_first(), F.col(dimension).asc_nulls_first())

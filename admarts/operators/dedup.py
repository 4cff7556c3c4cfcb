"""Deduplication: the best row per key and the ranked losers.

The ranking order is: completeness score descending, then the tie-breakers
ascending with NULLs last.  Strings compare by code point (UTF-8 byte order).

Survivors are an aggregation, ``min`` of a struct that encodes that order,
so partial aggregation collapses a hot key on the map side and no task ever
holds a whole group.  Losers need a rank for every row; they come from a
range-partitioned sort in which a hot key spans many partitions, plus a
small table of per-partition offsets for the keys that cross a boundary.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admarts import preset
from admarts.operators.clean import with_score
from admarts.operators.skew import attach_groups
from admarts.session import work_dir

SCORE = "_quality_score"
RANK = "_dedup_rank"

# Exact copies are split into chunks of at most this many rows before the
# range sort, so one huge group of identical rows spreads over partitions.
COPY_CHUNK_ROWS = 1 << 20

# The range sort gets more partitions when these would hold more rows than this.
SORTED_ROWS = 1 << 19


def _order_struct_fields(tie_breakers: Sequence[str]) -> list[Column]:
    """Struct fields whose ascending order is the ranking order."""
    fields = [(-F.col(SCORE)).alias("_neg_score")]
    for c in tie_breakers:
        fields += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c)]
    return fields


def rank_order(tie_breakers: Sequence[str] = preset.TIE_BREAKERS) -> Column:
    """A struct per scored row that is smallest for the survivor; it holds the tie-breakers by name."""
    return F.struct(*_order_struct_fields(tie_breakers))


def _sort_orders(keys: Sequence[str], tie_breakers: Sequence[str]) -> list[Column]:
    """Sort expressions: keys (NULLs first), score desc, tie-breakers asc NULLs last."""
    return (
        [F.col(k).asc_nulls_first() for k in keys]
        + [F.col(SCORE).desc()]
        + [F.col(c).asc_nulls_last() for c in tie_breakers]
    )


def survivors(
    cleaned: DataFrame,
    keys: Sequence[str] = ("uid",),
    columns: Sequence[str] = preset.CLEAN_IMPRESSION_COLUMNS,
    quality_columns: Sequence[str] = preset.QUALITY_COLUMNS,
    tie_breakers: Sequence[str] = preset.TIE_BREAKERS,
    frequent: DataFrame | None = None,
) -> DataFrame:
    """Keep the single best row per key (all NULL keys form one group).

    Rows still tied after every tie-breaker are equal in every column, so the
    result does not depend on input order or partitioning.

    Folding rows before they are shuffled sorts all that a task reads.  Only
    frequent keys are worth that: where they are known, ``frequent`` lists
    their values of the last key in one column, short enough to broadcast, and
    all other rows are sorted after the shuffle, in tasks of an even size.
    """
    if frequent is not None:
        listed = F.broadcast(frequent.toDF("_frequent"))
        same = F.col(keys[-1]).eqNullSafe(F.col("_frequent"))
        parts = [cleaned.join(listed, same, "left_anti").repartition(*keys), cleaned.join(listed, same, "left_semi")]
        rest, folded = [survivors(part, keys, columns, quality_columns, tie_breakers) for part in parts]
        return rest.unionByName(folded)
    scored = with_score(cleaned, quality_columns)
    carried = [c for c in columns if c not in keys and c not in tie_breakers]
    best = F.min(F.struct(*_order_struct_fields(tie_breakers), *carried)).alias("_best")
    grouped = scored.groupBy(*keys).agg(best)
    return grouped.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in columns])


def _local_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per sorted partition: rows of the same key before each chunk row.

    Only the key and the count are looked at; all other columns pass through
    as Arrow holds them, so every timestamp survives.
    """
    last_key, last_total = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("_gk").dictionary_encode()
        codes, n = keys.indices.to_numpy(), batch.column("_n").to_numpy().astype(np.int64)
        new = np.append(True, codes[1:] != codes[:-1])
        total = np.cumsum(n) - n
        before = total - np.maximum.accumulate(np.where(new, total, 0))
        if keys[0].as_py() == last_key:
            before[np.cumsum(new) == 1] += last_total
        last_key, last_total = keys[-1].as_py(), int(before[-1] + n[-1])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(before)], [*batch.schema.names, "_local"])


def ranked_rows(
    cleaned: DataFrame,
    keys: Sequence[str] = ("uid",),
    columns: Sequence[str] = preset.CLEAN_IMPRESSION_COLUMNS,
    quality_columns: Sequence[str] = preset.QUALITY_COLUMNS,
    tie_breakers: Sequence[str] = preset.TIE_BREAKERS,
    min_rank: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Every row with ``_quality_score`` and its 1-based ``_dedup_rank`` in its key group.

    Only rows ranked ``min_rank`` or later are returned (2 gives the losers).
    Exact copies get consecutive ranks.  The steps:

    1. collapse exact copies into one row with a count (partial aggregation),
       then cut counts into chunks of at most ``COPY_CHUNK_ROWS``;
    2. range-partition on (key, order) so a hot key is spread over many
       partitions, and sort within each;
    3. per partition, count rows of the same key before each row (over Arrow
       batches, in order), written once to the shared folder;
    4. keys crossing a partition boundary are at most one per boundary, so
       their offsets form a table of at most twice the partition count, which
       is broadcast back;
    5. expand each chunk into its ranks.
    """
    spark = cleaned.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if min_rank > 1:
        # Most keys have one row, which needs no rank.  Keys are told apart by hash: one too many does no harm.
        key = F.xxhash64(*keys).alias("_hash")
        repeated = cleaned.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
        path = work_dir(spark, "repeated")
        repeated.write.parquet(path)
        repeated = spark.read.schema(repeated.schema).parquet(path)
        rows = repeated.agg(F.sum("_rows")).first()[0] or 0
        n_parts = partitions or max(n_parts, rows // SORTED_ROWS)
        # A frequent key never comes together in one task.
        cleaned = attach_groups(cleaned.select("*", key), repeated, "_hash", "_rows").where("_rows > 1").drop("_hash", "_rows")
    scored = with_score(cleaned, quality_columns)
    out_cols = list(columns) + [SCORE]
    collapsed = scored.groupBy(*out_cols).agg(F.count(F.lit(1)).alias("_copies"))
    chunked = (
        collapsed.withColumn(
            "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / COPY_CHUNK_ROWS).cast("int")))
        )
        .withColumn("_n", F.least(F.lit(COPY_CHUNK_ROWS), F.col("_copies") - F.col("_chunk") * COPY_CHUNK_ROWS))
        .withColumn("_gk", F.to_json(F.struct(*[F.col(k) for k in keys])))
        .drop("_copies")
    )
    orders = _sort_orders(keys, tie_breakers) + [F.col("_chunk").asc()]
    spread = (
        chunked.repartitionByRange(n_parts, *orders)
        .withColumn("_part", F.spark_partition_id())
        .sortWithinPartitions(*orders)
    )
    out_schema = T.StructType(spread.schema.fields + [T.StructField("_local", T.LongType(), False)])
    # Materialized once as a table in the shared folder: later steps read it
    # three times, and a checkpoint would compute the sort a second time.
    path = work_dir(spark, "ranked")
    spread.mapInArrow(_local_positions, out_schema).write.parquet(path)
    positioned = spark.read.parquet(path)

    key_order = [e for k in keys for e in (F.col(k).isNotNull(), F.col(k))]
    edges = positioned.groupBy("_part").agg(F.max(F.struct(*key_order, F.col("_gk"))).alias("_last"))
    crossing = edges.select(F.col("_last._gk").alias("_gk")).distinct()
    per_part = (
        positioned.join(F.broadcast(crossing), "_gk")
        .groupBy("_part", "_gk")
        .agg(F.sum("_n").alias("_cnt"))
    )
    before = Window.partitionBy("_gk").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", "_gk", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))

    first = F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0)) + 1
    last = first + F.col("_n") - 1
    return (
        positioned.join(F.broadcast(offsets), ["_part", "_gk"], "left")
        .where(last >= min_rank)
        .select(*out_cols, F.explode(F.sequence(F.greatest(first, F.lit(min_rank)), last)).alias(RANK))
        .withColumn(RANK, F.col(RANK).cast("int"))
    )


def losers(cleaned: DataFrame, keys: Sequence[str] = ("uid",), **kwargs) -> DataFrame:
    """Rows at position 2 or later of their key group, with score and rank."""
    return ranked_rows(cleaned, keys=keys, min_rank=2, **kwargs)


def distinct_keys(df: DataFrame, key: str = "uid") -> DataFrame:
    """One row per distinct key value (NULL once if present)."""
    return df.select(key).distinct()

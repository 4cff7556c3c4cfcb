"""Mixing sources to target weights by entropy balancing.

Among all ways to re-weight the documents so that every source contributes
its target number of words, the one that departs least from the corpus (in
relative entropy, each word counting alike) gives a document the rate
``exp(multiplier of its source)``.  The multipliers solve a convex dual
problem; Newton's method needs the words and the target of each source, which
Spark sums once.  Rates then become whole copies: documents are dealt into
small lots, and within a lot, from the longest document down, each gets the
copies that bring the words taken closest to the words due.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from admarts.operators.skew import attach_groups
from admarts.llm.tables import stored, word_count

MOST_COPIES = 3
NEWTON_STEPS = 40
LOT_SIZE = 256


def source_targets(sources: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target``: words due from each source (``source_size``, ``weight``), at most ``most`` times its size.

    All targets sum to all sizes; what a full source cannot give is shared
    among the others by weight.  Sources fill up in the order of size per
    weight, so the level at which the rest share is found by running sums
    over the list of sources.
    """
    ratio = W.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = ratio.rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy()
    left = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(earlier), F.lit(0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    level = sources.withColumn("level", left / sharing)
    fits = F.col("level") * F.col("weight") <= most * F.col("source_size")
    shared = F.min(F.when(fits, F.struct(F.col("source_size") / F.col("weight"), "level"))).over(everything)["level"]
    target = F.least(F.lit(float(most)) * F.col("source_size"), shared * F.col("weight"))
    return level.select(*sources.columns, F.coalesce(target, F.lit(0.0)).alias("target"))


def tilt(size: Column, target: Column, most: int = MOST_COPIES) -> Column:
    """The multiplier x that solves ``size * exp(x) = target``, by Newton steps from the upper end."""
    step = lambda x, _: x - 1 + target / (size * F.exp(x))
    start = F.log(F.lit(float(most)))
    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, step)


def whole_copies(lot: Column, rate: Column, most: int = MOST_COPIES) -> Column:
    """Copies for each document of a lot (structs with ``size``, longest first), as an array in the same order."""
    start = F.struct(F.lit(0.0).alias("due"), F.lit(0.0).alias("taken"), F.array().cast("array<long>").alias("copies"))

    def deal(state: Column, row: Column) -> Column:
        due = state["due"] + rate * row["size"]
        best = F.greatest(F.lit(0.0), F.least(F.lit(float(most)), F.round((due - state["taken"]) / row["size"])))
        copies = F.coalesce(best, F.lit(0.0))
        return F.struct(
            due.alias("due"),
            (state["taken"] + copies * row["size"]).alias("taken"),
            F.concat(state["copies"], F.array(copies.cast("long"))).alias("copies"),
        )

    return F.aggregate(lot, start, deal, lambda state: state["copies"])


def mix_sources(df: DataFrame, weights: DataFrame, most: int = MOST_COPIES, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: its size in words, its source's size and target, and the copies the mix takes.

    ``weights`` has a row (``source``, ``weight``) for every source, NULL
    included.  Documents without words are taken once (they add nothing);
    rows with equal ids and sizes are dealt with as separate documents.
    """
    name = F.to_json(F.struct(F.col(source).alias("s")))
    rows = stored(df.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), name.alias("name")), "sizes")
    sums = rows.groupBy("name").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    given = weights.select(F.to_json(F.struct(F.col("source").alias("s"))).alias("name"), F.col("weight").cast("double").alias("weight"))
    sources = source_targets(sums.join(given, "name"), most)
    rate = F.when(F.col("target") > 0, F.exp(tilt(F.col("source_size"), F.col("target"), most))).otherwise(0.0)
    sources = stored(sources.select("name", "source_size", "target", "documents", rate.alias("rate")), "source-rates")

    rated = attach_groups(rows, sources, "name", "documents")
    lots = F.ceil(F.col("documents") / LOT_SIZE)
    rated = rated.withColumn("lot", F.pmod(F.xxhash64("doc_id", "size"), lots))
    shared = ["name", "source_size", "target", "rate"]
    lot = F.sort_array(F.collect_list(F.struct("size", F.xxhash64("doc_id").alias("turn"), "doc_id")), asc=False)
    dealt = rated.where("size > 0").groupBy(*shared, "lot").agg(lot.alias("rows"))
    dealt = dealt.select(*shared, F.explode(F.arrays_zip("rows", whole_copies(F.col("rows"), F.col("rate"), most).alias("copies"))).alias("r"))
    taken = dealt.select(F.col("r.rows.doc_id").alias("doc_id"), F.col("r.rows.size").alias("size"), "source_size", "target", F.col("r.copies").alias("copies"))
    empty = rated.where("size = 0").select("doc_id", "size", "source_size", "target", F.lit(1).cast("long").alias("copies"))
    return taken.unionByName(empty)


def cycled_weights(df: DataFrame, cycle: tuple[int, ...] = (5, 2, 1), source: str = "source") -> DataFrame:
    """Weights for the list of sources, by code point with NULL last, taken from a repeating cycle."""
    names = df.select(F.col(source).alias("source")).distinct()
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    return names.select("source", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")).alias("weight"))

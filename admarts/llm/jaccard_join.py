"""Near-duplicate join on word shingles by partitioning the universe of shingles.

Sets that are similar enough differ in at most ``d`` shingles, where ``d``
follows from the size.  A hash deals all shingles into more than ``d``
segments, so similar sets agree entirely on some segment.

* Sets are laid out by size band; a set near the upper end of its band is
  also laid out as in the next one, where its larger partners are.
* A segment costs as much as the number of sets that share it.  Because all
  sets rank segments alike (unshared ones first, then the fullest), each needs
  to index only its ``d + 1`` cheapest: the cheapest segment on which two
  similar sets agree is always among them.
* In the lowest band sets differ in one shingle at most.  There the whole set
  is one segment, indexed with all sets that lack one of its shingles.

Sets that share an indexed segment are compared exactly, block by block.  A
comparison reports which sets hang together, not every pair.  Each block is
first compared with one hub, the lower block it meets most; other blocks that
meet are compared only where that left their sets in different components.
Small blocks that meet the same block share a comparison, so that a large block
is not copied for each of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admarts.llm.arrow import add_columns, gather, mix, string_bytes, word_hashes, word_spans
from admarts.llm.components import components
from admarts.llm.runs import repeated_keys
from admarts.operators.skew import attach_groups
from admarts.llm.tables import stored

# Blocks hold about this many shingles in total, and this many sets, at most.
BLOCK_SHINGLES = 100_000
BLOCK_SETS = 2_000
# A block under this share of a full one is compared together with others.
SMALL_BLOCK = 0.25


@dataclass(frozen=True)
class Rule:
    """Sets of ``words``-word shingles are similar when their overlap is ``percent`` % of their union or more."""

    words: int = 5
    percent: int = 80

    def differences(self, size):
        """The most shingles by which a similar set can differ from one of this size."""
        return size * (100 - self.percent) // self.percent

    def segments(self, layout: int) -> int:
        """Segments of a layout above the lowest: one more than sets can differ in, and a few that may be empty."""
        most = self.differences(int(self.layouts(2 ** (layout + 4))[layout]))
        return most + 1 + most // 8

    def layouts(self, largest: int) -> np.ndarray:
        """The smallest size of each band above the lowest; every band ends where its sizes grew by half."""
        sizes = [next(n for n in range(1, 1000) if self.differences(n) > 1)]
        while sizes[-1] <= 2 * largest + 2:
            sizes.append(sizes[-1] * 3 // 2 + 1)
        return np.array(sizes)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts in one array (sorted per text), and how many each text has.

    A-Z count as lower case.  A text with fewer words is one shingle.
    """
    data, bounds = string_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    starts, ends, first = word_spans(data, bounds)
    hashes = word_hashes(data, starts, ends)
    n_words = np.diff(first)
    count = np.where(n_words > 0, np.maximum(n_words - words + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), count)
    at = gather(np.arange(len(hashes)), first[:-1], count)
    shingle = np.zeros(len(at), np.uint64)
    for i in range(words):
        there = i < n_words[owner]
        word = np.where(there, hashes[np.minimum(at + i, max(len(hashes) - 1, 0))], np.uint64(i + 1)) if len(at) else shingle
        shingle = mix(shingle * np.uint64(0x9E3779B97F4A7C15) + word)
    order = np.lexsort((shingle, owner))
    shingle, owner = shingle[order], owner[order]
    new = np.concatenate([[True], (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])])[: len(owner)]
    return shingle[new], np.bincount(owner[new], minlength=len(texts))


def _signature(weight: np.ndarray, content: np.ndarray) -> np.ndarray:
    """A positive number that sorts full segments first and stands for their content."""
    rank = (63 - np.minimum(weight, 63)).astype(np.uint64) << np.uint64(57)
    return (rank | (mix(content) >> np.uint64(7))).astype(np.int64)


def signatures(shingles: np.ndarray, sizes: np.ndarray, rule: Rule) -> tuple[np.ndarray, np.ndarray]:
    """All segment signatures of all sets, as set numbers and signatures; those in a set's own band come first."""
    bands = rule.layouts(int(sizes.max(initial=1)))
    own = np.searchsorted(bands, sizes, "right")
    reach = np.searchsorted(bands, sizes * 100 // rule.percent, "right")
    first = np.cumsum(sizes) - sizes
    found = []
    for layout in np.unique(np.concatenate([own, reach])):
        sets = np.flatnonzero(((own == layout) | (reach == layout)) & (rule.differences(sizes) > 0))
        if not len(sets):
            continue
        count = sizes[sets]
        owner = np.repeat(np.arange(len(sets)), count)
        items = mix(gather(shingles, first[sets], count) + np.uint64(layout))
        starts = np.cumsum(count) - count
        if layout == 0:
            whole = np.add.reduceat(items, starts)
            sign = np.concatenate([_signature(count, whole), _signature(count[owner] - 1, whole[owner] - items)])
            where = np.concatenate([np.arange(len(sets)), owner])
        else:
            segments = rule.segments(layout)
            slot = owner * segments + (mix(items) % np.uint64(segments)).astype(np.int64)
            order = np.argsort(slot, kind="stable")
            used, begin, weight = np.unique(slot[order], return_index=True, return_counts=True)
            content, full = np.zeros(len(sets) * segments, np.uint64), np.zeros(len(sets) * segments, np.int64)
            content[used], full[used] = np.add.reduceat(items[order], begin), weight
            place = np.tile(np.arange(segments, dtype=np.uint64), len(sets))
            sign = _signature(full, content + mix(place + np.uint64(layout << 32)))
            where = np.repeat(np.arange(len(sets)), segments)
        found.append((sets[where], sign))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), values)


def _describe(rule: Rule):
    """Size, two set hashes and the signatures of each text."""

    def describe(texts: pa.Array) -> list:
        shingles, sizes = shingle_sets(texts, rule.words)
        ends = np.append(0, np.cumsum(sizes))
        keys = [np.diff(np.append(np.uint64(0), np.cumsum(mix(shingles ^ np.uint64(k))))[ends]).view(np.int64) for k in (1, 2)]
        owner, sign = signatures(shingles, sizes, rule)
        order = np.argsort(owner, kind="stable")
        counts = np.bincount(owner, minlength=len(texts))
        return [pa.array(sizes), *map(pa.array, keys), _lists(sign[order], counts)]

    return lambda: describe


def _indexed(one_each: DataFrame, rule: Rule) -> DataFrame:
    """The sets (``doc_id``, ``size``) under every segment (``sign``) that two similar sets could agree on first."""
    size = F.col("size")
    bands = [int(b) for b in rule.layouts(2**30)]
    layout = F.size(F.filter(F.array(*map(F.lit, bands)), lambda b: b <= F.abs("size")))
    segments = F.array(F.lit(0), *[F.lit(rule.segments(i)) for i in range(1, len(bands))])
    total = F.when(layout == 0, size + 1).otherwise(F.get(segments, layout))
    signs = one_each.withColumn("own", total).select("doc_id", "size", "own", F.posexplode("sign").alias("at", "sign"))
    # A set's place in the next band is marked by a negative size.
    signs = signs.select("sign", "doc_id", F.when(F.col("at") < F.col("own"), size).otherwise(-size).cast("int").alias("size"))
    shared = repeated_keys(signs, "sign", "doc_id").groupBy("doc_id", "size").agg(F.sort_array(F.collect_list("sign")).alias("signs"))
    lowest = (size > 0) & (layout == 0)
    spread = F.get(segments, layout + F.when(size < 0, 1).otherwise(0))
    unshared = F.when(lowest, size + 1).otherwise(spread) - F.size("signs")
    needed = F.when(lowest, size + 1).otherwise(F.expr(f"abs(size) * {100 - rule.percent} div {rule.percent} + 1"))
    first = F.slice("signs", F.lit(1), F.greatest(needed - unshared, F.lit(0)).cast("int"))
    return shared.withColumn("first", first).select("doc_id", F.explode("first").alias("sign"), F.abs("size").alias("size"))


def _linked(rule: Rule):
    """Within one comparison: the components that similar sets join, each with the smallest it joins."""

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, first = np.unique(table.column("doc_id").to_numpy(), return_index=True)
        sets = table.column("shingles").combine_chunks().take(pa.array(first))
        sizes = pa.compute.list_value_length(sets).to_numpy()
        owner = np.repeat(np.arange(len(ids)), sizes)
        _, item, often = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = often[item] > 1
        column = (np.cumsum(often > 1) - 1)[item[shared]]
        owner, overlap = owner[shared], np.zeros((len(ids), len(ids)), np.float32)
        for low in range(0, int(column.max(initial=-1)) + 1, 4096):
            here = (column >= low) & (column < low + 4096)
            incidence = np.zeros((len(ids), 4096), np.float32)
            incidence[owner[here], column[here] - low] = 1
            overlap += incidence @ incidence.T
        union = sizes[:, None] + sizes - overlap
        similar = 100 * overlap.astype(np.int64) >= rule.percent * union.astype(np.int64)
        label = np.arange(len(ids))
        while True:
            lower = np.where(similar, label, len(ids)).min(axis=1, initial=len(ids))
            lower = np.minimum(lower, label)
            if (lower == label).all():
                break
            label = lower
        component = table.column("component").to_numpy()[first]
        lowest = component.copy()
        np.minimum.at(lowest, label, component)
        joined = np.stack([component, lowest[label]], axis=1)
        joined = np.unique(joined[joined[:, 0] != joined[:, 1]], axis=0)
        return pa.table({"node": joined[:, 0], "other": joined[:, 1]})

    return link


def packed(pairs: DataFrame, loads: DataFrame) -> DataFrame:
    """The blocks (``of``) of each comparison (``block``, ``pack``), so that every pair ``block``, ``with`` meets in one.

    ``loads`` has each block's share of a full one.  The larger block of a pair
    takes in the smaller.  Small ones are dealt into packs of about half a full
    block; any other has a pack of its own.
    """
    for side in ("block", "with"):
        pairs = pairs.join(loads.select(F.col("of").alias(side), F.struct("load", "of").alias(f"{side}_load")), side)
    larger, smaller = (f("block_load", "with_load") for f in (F.greatest, F.least))
    load = F.when(F.col("block") == F.col("with"), 0.0).otherwise(smaller["load"]).alias("load")
    pairs = stored(pairs.select(larger["of"].alias("block"), smaller["of"].alias("with"), load), "loaded-pairs")
    small = F.when(F.col("load") < SMALL_BLOCK, F.col("load"))
    packs = F.greatest(F.ceil(2 * F.sum(small)), F.lit(1)).alias("packs")
    hubs = stored(pairs.groupBy("block").agg(packs, F.count(F.lit(1)).alias("partners")), "packs")
    pack = F.when(small.isNotNull(), F.pmod(F.xxhash64("with"), F.col("packs"))).otherwise(F.col("with")).alias("pack")
    dealt = attach_groups(pairs, hubs, "block", "partners").select("block", "with", pack)
    return dealt.select("block", "pack", F.explode(F.array("block", "with")).alias("of")).distinct()


def similar_groups(df: DataFrame, rule: Rule = Rule(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    The component is the smallest id reachable over links between similar
    texts.  A text without words has no shingles and no links.  ``key`` must
    be a long; rows that share an id are one document, and a row without an
    id is linked only with texts of the same shingles.
    """
    rows = df.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    fields = "size long, low long, high long, sign array<long>"
    described = stored(add_columns(rows, "text", _describe(rule), fields, keep=["doc_id"]), "shingle-sets")
    described = described.withColumn("same", F.struct("low", "high", "size"))
    sets = described.where("size > 0").groupBy("same").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    sets = stored(sets, "distinct-sets")

    firsts = sets.where("first is not null").select(F.col("first").alias("doc_id"), "same")
    one_each = described.join(firsts, ["doc_id", "same"], "left_semi").dropDuplicates(["doc_id", "same"])
    indexed = stored(_indexed(one_each, rule), "index")
    indexed = indexed.join(indexed.groupBy("sign").count().where("count > 1"), "sign", "left_semi")

    # Sets are put in blocks with those that share their first segment; a full block is split.
    home = indexed.groupBy("doc_id").agg(F.min("sign").alias("home"), F.max("size").alias("size"))
    home = stored(home, "homes")
    parts = F.ceil(F.greatest(F.sum("size") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_SETS))
    weight = home.groupBy("home").agg(F.count(F.lit(1)).alias("sets"), parts.alias("parts"))
    placed = attach_groups(home, stored(weight, "home-sizes"), "home", "sets")
    block = F.xxhash64("home", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    placed = stored(placed.select("doc_id", "size", block.alias("block")), "blocks")
    load = F.greatest(F.sum("size") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_SETS)
    loads = stored(placed.groupBy(F.col("block").alias("of")).agg(load.alias("load")), "loads")

    texts = rows.join(placed, "doc_id").dropDuplicates(["doc_id"])
    build = lambda: lambda column: [_lists(*shingle_sets(column, rule.words)).cast(pa.list_(pa.uint64())).view(pa.list_(pa.int64()))]
    contents = add_columns(texts, "text", build, "shingles array<long>", keep=["doc_id", "block"]).withColumnRenamed("block", "of")

    def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        together = packed(pairs, loads).join(sets, "of").groupBy("block", "pack")
        return together.applyInArrow(_linked(rule), "node long, other long")

    met = stored(indexed.join(placed, "doc_id").select("sign", "block", "doc_id"), "meetings")
    hubs = met.groupBy("sign").agg(F.min("block").alias("hub"))
    shared = met.select("sign", "block").distinct().join(hubs, "sign").groupBy("block", "hub").count()
    closest = F.max_by("hub", F.struct(F.col("hub") < F.col("block"), "count", "hub"))
    hub_pairs = stored(shared.groupBy(F.col("block").alias("with")).agg(closest.alias("block")), "block-pairs")
    joined = components(compared(hub_pairs, contents.withColumn("component", F.col("doc_id"))))

    names = joined.withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    spread = met.join(names, "doc_id", "left").groupBy("sign", "block").agg(F.min(component).alias("low"), F.max(component).alias("high"))
    apart = spread.groupBy("sign").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high")
    spread = stored(spread.join(apart, "sign", "left_semi"), "apart")
    others = spread.select("sign", F.col("block").alias("with"), F.col("low").alias("low2"), F.col("high").alias("high2"))
    pairs = spread.join(others, "sign").where("block <= with and least(low, low2) < greatest(high, high2)")
    pairs = stored(pairs.select("block", "with").distinct().join(hub_pairs, ["block", "with"], "left_anti"), "block-pairs")
    late = compared(pairs, contents.join(names, "doc_id", "left").withColumn("component", component))
    links = joined.select("node", F.col("component").alias("other")).unionByName(late)

    found = components(links).withColumnRenamed("node", "first")
    groups = sets.join(found, "first", "left").select("same", "copies", F.coalesce("component", "first").alias("component"))
    labelled = attach_groups(described.select("doc_id", "size", "same"), stored(groups, "components"), "same", "copies")
    return labelled.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))

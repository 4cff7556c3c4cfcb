"""A Merkle manifest of a dataset: one digest for all rows, and per row the proof that it belongs to it.

Rows are leaves, in a fixed order within their group.  Each node's children
are pivoted into one column per slot by conditional aggregates over the
family: all columns together hash to the parent, and all but a row's own are
its siblings.  Ten or so levels are climbed in one shuffle, because whole
blocks of neighbouring leaves stay together; a group of any size is spread
over many blocks.  The blocks' tops are then the leaves of the next climb.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from admarts.operators.skew import attach_groups
from admarts.llm.tables import stored

# Neighbouring nodes that one climb brings together, at most.
BLOCK = 1024

STEPS = "array<struct<before:string,after:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each as its UTF-8 length, a colon and its text; NULL is a dash."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings on the way up."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(path: Column) -> Column:
    """All siblings on the way up, from left to right and level by level, in one text."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def in_order(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``position``, each row's place from 0 in its ``group``, and ``size``, the rows of the group.

    Rows are sorted across all partitions, so a group may be of any size.
    Only the number of rows of each group in each partition is summed up.
    """
    spread = rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    dealt = stored(spread.withColumn("at", F.monotonically_increasing_id()), "in-order")
    part = F.shiftright("at", 33).alias("part")
    pieces = dealt.groupBy("group", part).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    whole = W.partitionBy("group")
    before = F.coalesce(F.sum("rows").over(whole.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    pieces = pieces.select("group", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("size"))
    placed = dealt.withColumn("part", part).join(pieces, ["group", "part"])
    return placed.withColumn("position", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _climb(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Replace each node by its ancestor ``levels`` above and add the ``path`` of siblings up to there.

    Groups that are down to one node before that stop there.
    """
    rows = nodes.withColumns({"block": F.expr(f"position div {fanout**levels}"), "path": F.array().cast(STEPS)})
    rows = rows.repartition("group", "block")
    for level in range(levels):
        slot = F.expr(f"position div {fanout**level}") % fanout
        family = W.partitionBy("group", "block", F.expr(f"position div {fanout ** (level + 1)}"))
        slots = [F.col(f"slot{i}") for i in range(fanout)]
        rows = rows.withColumns({f"slot{i}": F.max(F.when(slot == i, F.col("node"))).over(family) for i in range(fanout)})
        before = F.concat_ws("", *[F.when(slot > i, c) for i, c in enumerate(slots)])
        after = F.concat_ws("", *[F.when(slot < i, c) for i, c in enumerate(slots)])
        several = F.col("size") > fanout**level
        step = F.array(F.struct(before.alias("before"), after.alias("after")))
        up = {
            "path": F.when(several, F.concat("path", step)).otherwise(F.col("path")),
            "node": F.when(several, F.sha2(F.concat_ws("", *slots), 256)).otherwise(F.col("node")),
        }
        rows = rows.withColumns(up).drop(*[f"slot{i}" for i in range(fanout)])
    return rows


def _trees(nodes: DataFrame, fanout: int) -> DataFrame:
    """Give each node of every ``group`` its ``path`` to the group's ``root``."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    levels = 0
    while fanout**levels < min(largest, BLOCK):
        levels += 1
    climbed = stored(_climb(nodes, fanout, levels), "climbed")
    width = fanout**levels
    if largest <= width:
        return climbed.drop("block").withColumnRenamed("node", "root")
    tops = climbed.where(F.col("position") % width == 0)
    tops = tops.select("group", F.col("block").alias("position"), F.ceil(F.col("size") / width).alias("size"), "node")
    above = _trees(tops, fanout).select("group", F.col("position").alias("block"), F.col("path").alias("rest"), "root")
    joined = climbed.drop("node").join(above, ["group", "block"])
    return joined.withColumn("path", F.concat("path", "rest")).drop("block", "rest")


def manifest(df: DataFrame, leaf: str, group: str, order: str, fanout: int = 2) -> DataFrame:
    """Add to every row its group's ``subroot``, the ``root`` of all groups and the ``path`` between leaf and root.

    ``leaf`` holds each row's digest (see :func:`leaf_digest`).  Leaves
    ascend by ``order`` (NULL first), equal ones by digest; groups ascend
    bytewise, NULL first, and count as a group.  Every ``fanout`` nodes in a
    row have one parent, the last of a level may have fewer children; a
    group's only leaf is its subroot.  An empty table gives no rows.  Columns
    named like the added ones are replaced.
    """
    added = ["subroot", "root", "path"]
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in added])
    # Within a struct NULL equals NULL, so the rows without a group stay together.
    rows = df.select(row.alias("row"), F.struct(F.col(group).alias("name")).alias("group"), F.col(leaf).alias("node"))
    leaves = _trees(in_order(rows, [F.col("row")[order], F.col("node")]), fanout)
    leaves = stored(leaves.withColumnRenamed("root", "subroot"), "leaves")
    subroots = leaves.where("position = 0").select(F.struct(F.lit(0)).alias("group"), F.col("group").alias("of"), "size", F.col("subroot").alias("node"))
    tops = in_order(subroots.withColumnRenamed("size", "leaves"), [F.col("of")])
    tops = stored(_trees(tops, fanout).select(F.col("of").alias("group"), "leaves", F.col("path").alias("rest"), "root"), "subroots")
    joined = attach_groups(leaves.drop("size"), tops, "group", "leaves")
    return joined.select("row.*", "subroot", "root", F.concat("path", "rest").alias("path"))

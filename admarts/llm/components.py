"""Connected components of a large graph, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admarts.operators.skew import attach_groups
from admarts.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as (``node``, ``component``).

    ``links`` has the long columns ``node`` and ``other``.  Every round points
    each node to its smallest neighbour, links the neighbours it gives up to
    that one, and then follows the pointers one step further; it ends when no
    pointer changes.  Smallest nodes themselves are left out.
    """
    pair = F.struct(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    edges = links.select(pair.alias("p")).select("p.*").where("node <> other").distinct()
    while True:
        edges = stored(edges, "links")
        nearest = stored(edges.groupBy("node").agg(F.min("other").alias("to"), F.count(F.lit(1)).alias("degree")), "nearest")
        parents = nearest.select(F.col("node").alias("other"), F.col("to").alias("top"))
        if nearest.where("degree > 1").isEmpty() and nearest.join(parents, nearest["to"] == parents["other"], "left_semi").isEmpty():
            return nearest.select("node", F.col("to").alias("component"))
        given_up = edges.join(nearest, "node").where("other <> to").select(F.col("other").alias("node"), F.col("to").alias("other"))
        pointers = nearest.select("node", F.col("to").alias("other"))
        followers = stored(pointers.groupBy("other").agg(F.count(F.lit(1)).alias("followers")).join(parents, "other"), "followers")
        ahead = attach_groups(pointers, followers, "other", "followers")
        ahead = ahead.select("node", F.coalesce("top", "other").alias("other"))
        climbed = followers.select(F.col("other").alias("node"), F.col("top").alias("other"))
        edges = ahead.unionByName(given_up).unionByName(climbed).select(pair.alias("p")).select("p.*").where("node <> other").distinct()

"""Allow and block lists for web pages, carried on along the links between hosts.

Rules settle the pages they fit.  The rest are judged by their host: trust
flows from hosts with allowed pages along their links, since good hosts seldom
link to bad ones; distrust flows against the links from hosts with blocked
pages, since whoever links to bad hosts is suspect.  Both are personalised
PageRanks over one row per pair of linked hosts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admarts.operators.skew import attach_groups
from admarts.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# The host, then the path, of a URL.
URL_PATTERN = r"^(?s:.*?)://([^/?#]*)([^?#]*)"

# The host of a link with an address of its own; others stay on their page's host.
LINK_PATTERN = r"""(?i)<a\s[^>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


class UrlRule(NamedTuple):
    """Allows or blocks the pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def allow(host: str, path: str = "/") -> UrlRule:
    return UrlRule("allow", host, path)


def block(host: str, path: str = "/") -> UrlRule:
    return UrlRule("block", host, path)


def host_of(url: Column) -> Column:
    """The host in lower case (A to Z only); empty for NULL and for text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL_PATTERN, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PATTERN, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or NULL.  Of equally long ones the first given wins."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(reversed(rules), key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def linked_hosts(html: Column) -> Column:
    """The different hosts that a page links to by full address, in lower case."""
    hosts = F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(LINK_PATTERN), F.lit(1))
    return F.array_distinct(F.transform(hosts, lambda h: F.translate(h, UPPER, LOWER)))


def spread_rank(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Personalised PageRank: the ``score`` of every ``host`` reached from the seeds.

    ``links`` has one row per (``source``, ``target``) with a ``weight``, and
    ``seeds`` one per ``host`` with its ``score``.  A host passes on the share
    ``damping`` of what it receives, split by weight; hosts without links pass
    on nothing.  Each round moves on only what the last one brought, until no
    host receives ``tolerance`` or more, so every call ends.  A host may hold
    any share of the links.  Pass stored tables: both are read in each round.
    """
    out = stored(links.groupBy("source").agg(F.sum("weight").alias("total"), F.count(F.lit(1)).alias("targets")), "link-totals")
    arrived = stored(seeds.select("host", (F.col("score") * (1 - damping)).alias("score")), "rank")
    found = arrived
    while not arrived.where(F.col("score") >= tolerance).isEmpty():
        senders = arrived.join(out, arrived["host"] == out["source"])
        senders = stored(senders.select("source", (F.col("score") * damping / F.col("total")).alias("each"), "targets"), "senders")
        sent = attach_groups(links, senders, "source", "targets").where("each is not null")
        arrived = stored(sent.groupBy(F.col("target").alias("host")).agg(F.sum(F.col("weight") * F.col("each")).alias("score")), "rank")
        found = found.unionByName(arrived)
    return found.groupBy("host").agg(F.sum("score").alias("score"))


def judge_hosts(hosts: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``trust``, ``distrust`` and ``verdict`` to every host.

    ``hosts`` has the number of ``allowed`` and ``blocked`` pages; their shares
    of both are the seeds.  A host is blocked when its distrust exceeds its
    trust, so one that nothing is known about is allowed.
    """
    judged = F.col("allowed") + F.col("blocked")
    seeds = lambda pages: stored(hosts.where(F.col(pages) > 0).select("host", (F.col(pages) / judged).alias("score")), pages)
    backwards = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    trust = spread_rank(links, seeds("allowed")).withColumnRenamed("score", "trust")
    distrust = spread_rank(backwards, seeds("blocked")).withColumnRenamed("score", "distrust")
    scored = hosts.join(trust, "host", "left").join(distrust, "host", "left").fillna(0.0, ["trust", "distrust"])
    return scored.withColumn("verdict", F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow"))


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule], key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Each page's ``host``, ``path``, the ``rule`` that fits (NULL if none) and the ``verdict``, allow or block.

    A NULL URL, or one without ``://``, has an empty host and path; such pages
    count as one host, which has no links.  All rows are returned, repeated
    and NULL keys too, with ``key`` and these four columns.
    """
    parts = pages.select(F.col(key).alias("key"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), linked_hosts(F.col(html)).alias("linked"))
    parts = stored(parts.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules)), "page-urls")
    links = parts.where("host <> ''").select(F.col("host").alias("source"), F.explode("linked").alias("target")).where("source <> target")
    links = stored(links.groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight")), "host-links")
    count = lambda verdict: F.count_if(F.col("found.verdict") == verdict)
    hosts = parts.groupBy("host").agg(F.count(F.lit(1)).alias("pages"), count("allow").alias("allowed"), count("block").alias("blocked"))
    judged = judge_hosts(stored(hosts, "hosts"), links).select("host", "pages", "verdict")
    joined = attach_groups(parts.drop("linked"), stored(judged, "judged-hosts"), "host", "pages")
    return joined.select(
        F.col("key").alias(key), "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", "verdict").alias("verdict")
    )

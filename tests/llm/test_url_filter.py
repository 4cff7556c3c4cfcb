"""URL rules and link propagation, on pages and links made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from admarts.llm import url_filter
from admarts.llm.url_filter import allow, block

RULES = [allow("good.org"), block("good.org", "/ads/"), block("bad.com"), allow("com", "/help")]


def test_url_parts(spark):
    urls = {
        "https://WWW.Good.org/A/b?x=/c#d": ("www.good.org", "/A/b"),
        "http://É.org": ("É.org", ""),
        "ftp://a.b?q://c/d": ("a.b", ""),
        "//a.b/c": ("", ""),
        "line\nbreak://h/p\nq": ("h", "/p\nq"),
        "": ("", ""),
        None: ("", ""),
    }
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = df.select("url", url_filter.host_of(F.col("url")), url_filter.path_of(F.col("url"))).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == urls


def test_longest_rule_wins(spark):
    pages = {
        ("good.org", "/x"): ("good.org/", "allow"),
        ("a.b.good.org", "/ads/1"): ("good.org/ads/", "block"),
        ("notgood.org", "/x"): None,
        ("bad.com", "/help"): ("bad.com/", "block"),
        ("x.com", "/helpful"): ("com/help", "allow"),
        ("good.org", ""): None,
        ("", ""): None,
    }
    df = spark.createDataFrame(list(pages), "host string, path string")
    got = df.select("host", "path", url_filter.fitting_rule(F.col("host"), F.col("path"), RULES).alias("r")).collect()
    assert {(r.host, r.path): r.r and tuple(r.r) for r in got} == pages


def test_spread_rank_solves_the_linear_system(spark):
    rnd = random.Random(2)
    links = {(s, t): rnd.randint(1, 4) for s in range(30) for t in {0, *rnd.choices(range(30), k=3)} if s != t and s % 7}
    links |= {(1, t): 1 for t in range(2, 30)}
    seeds = {3: 1.0, 4: 0.5, 21: 0.25}
    edges = np.zeros((30, 30))
    for (s, t), weight in links.items():
        edges[t, s] = weight
    edges /= np.maximum(edges.sum(0), 1)
    start = np.array([seeds.get(i, 0.0) for i in range(30)])
    want = np.linalg.solve(np.eye(30) - 0.6 * edges, 0.4 * start)
    table = spark.createDataFrame([(f"h{s}", f"h{t}", w) for (s, t), w in links.items()], "source string, target string, weight long")
    given = spark.createDataFrame([(f"h{i}", s) for i, s in seeds.items()], "host string, score double")
    got = {r.host: r.score for r in url_filter.spread_rank(table, given, damping=0.6, tolerance=1e-4).collect()}
    assert all(abs(got.get(f"h{i}", 0.0) - want[i]) < 1e-3 for i in range(30))


def test_filter_urls_follows_links(spark):
    link = lambda *hosts: "".join(f'<p><A class=x HREF="https://{h}/page">x</a><a href="/own">y</a>' for h in hosts)
    pages = [
        (1, "http://good.org/", link("friend.net", "GOOD.org")),
        (2, "http://friend.net/1", link("farm.net")),
        (3, "http://farm.net/1", link("bad.com", "bad.com", "bad.com")),
        (4, "http://farm.net/2", link("bad.com")),
        (5, "http://bad.com/1", link("victim.net")),
        (6, "http://victim.net/1", None),
        (7, None, link("bad.com")),
        (None, "no address", ""),
        (6, "http://victim.net/1", None),
    ]
    df = spark.createDataFrame([(*p, "clash", 1) for p in pages], "page_id long, url string, html string, host string, pages int")
    found = url_filter.filter_urls(df, RULES)
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    got = sorted(((r.page_id, r.rule, r.verdict) for r in found.collect()), key=str)
    want = [(1, "good.org/", "allow"), (2, None, "allow"), (3, None, "block"), (4, None, "block"), (5, "bad.com/", "block")]
    want += [(6, None, "allow"), (6, None, "allow"), (7, None, "allow"), (None, None, "allow")]
    assert got == sorted(want, key=str)
    assert url_filter.filter_urls(df.where("false"), RULES).count() == 0

"""The Merkle manifest against a tree built row by row, on rows made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from admarts.llm import merkle

SCHEMA = "id long, grp string, text string, position string, root int, node double"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, place, fanout):
    """The siblings of one node on every level, and the root."""
    path = []
    while len(nodes) > 1:
        families = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        own = families[place // fanout]
        path += [n for i, n in enumerate(own) if i != place % fanout]
        nodes, place = [sha("".join(f)) for f in families], place // fanout
    return path, nodes[0]


@pytest.mark.parametrize("fanout, block", [(2, 1024), (2, 4), (3, 9)])
def test_manifest(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(merkle, "BLOCK", block)
    sizes = {None: 3, "": 1, "é": 7, "a": 30, "B": 2}
    texts = ["", None, "日本", "x" * 50_000, "1:a"]
    rows = [(i * 7 % 101 if i else None, g, texts[i % 5]) for g, n in sizes.items() for i in range(n)]
    rows += [(7, "a", "other text"), (7, "a", "")]
    df = spark.createDataFrame([(*r, "p", 1, 0.5) for r in rows], SCHEMA).repartition(5)
    leaves = df.withColumn("digest", merkle.leaf_digest(F.col("id"), F.col("text")))
    found = merkle.manifest(leaves, leaf="digest", group="grp", order="id", fanout=fanout)
    assert found.columns == ["id", "grp", "text", "position", "node", "digest", "subroot", "root", "path"]
    shown = found.select("id", "grp", "digest", "subroot", "root", merkle.siblings(F.col("path")), merkle.fold(F.col("digest"), F.col("path")))
    groups = {}
    for i, g, t in sorted(rows, key=lambda r: (r[0] is not None, r[0], leaf(r[0], r[2]))):
        groups.setdefault(g, []).append((i, leaf(i, t)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = [climb([d for _, d in groups[g]], 0, fanout)[1] for g in names]
    want = []
    for n, g in enumerate(names):
        upper, root = climb(tops, n, fanout)
        digests = [d for _, d in groups[g]]
        for place, (i, d) in enumerate(groups[g]):
            want.append((i, g, d, tops[n], root, "".join(climb(digests, place, fanout)[0] + upper), root))
    assert sorted(map(tuple, shown.collect()), key=str) == sorted(want, key=str)


def test_changed_rows_do_not_fold_to_the_root(spark):
    df = spark.range(40).select("id", F.lit("g").alias("grp"), merkle.leaf_digest(F.col("id")).alias("digest"))
    changed = F.when(F.col("id") == 5, merkle.leaf_digest(F.lit(6))).otherwise(F.col("digest"))
    found = merkle.manifest(df, leaf="digest", group="grp", order="id")
    failed = found.where(merkle.fold(changed, F.col("path")) != F.col("root"))
    assert [r.id for r in failed.collect()] == [5]


def test_empty_table(spark):
    df = spark.createDataFrame([], "id long, grp string, digest string")
    assert merkle.manifest(df, leaf="digest", group="grp", order="id").count() == 0

"""Distributed ranking against a brute-force ranking of small made-up groups."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from admarts import preset
from admarts.operators import dedup
from admarts.operators.dedup import ranked_rows, survivors
from admarts.operators.clean import with_score
from fixture_data import IMPRESSION_SCHEMA
from admarts.operators.clean import clean_impressions


def _feed(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        # A hot uid, a NULL uid, padded and cased spellings, and many exact copies.
        uid = rnd.choice(["hot"] * 8 + [None, " hot", "HOT", "u1", "u2", "u3"])
        rows.append((
            rnd.choice(["2021-07-21 10:00:00", "2021-07-22 09:00:00", None, "bad"]),
            uid,
            rnd.choice([None, -1, 0, 3]),
            rnd.choice([None, 1]),
            rnd.choice([None, 0, 7]),
            rnd.choice([None, 0, 501]),
            rnd.choice([None, "iOS", " ", "NaN"]),
            rnd.choice(["M1", "None", None]),
            rnd.choice(["Tablet", "Mobile+Phone", None]),
            rnd.choice(["www.a.example", "b.example", None, ""]),
        ))
    return rows


def _brute_force(pdf: pd.DataFrame, keys):
    """Rank each key group in pandas by the same order."""
    order = ["_quality_score"] + list(preset.TIE_BREAKERS)
    asc = [False] + [True] * len(preset.TIE_BREAKERS)
    out = []
    for _, g in pdf.groupby([k for k in keys], dropna=False, sort=False):
        g = g.sort_values(order, ascending=asc, na_position="last", kind="mergesort")
        g = g.assign(_dedup_rank=range(1, len(g) + 1))
        out.append(g)
    return pd.concat(out)


@pytest.mark.parametrize("seed,chunk", [(1, 1 << 20), (2, 3), (3, 1)])
def test_ranks_match_brute_force(spark, seed, chunk, monkeypatch):
    monkeypatch.setattr(dedup, "COPY_CHUNK_ROWS", chunk)
    raw = spark.createDataFrame(_feed(seed, 300), IMPRESSION_SCHEMA)
    cleaned = clean_impressions(raw)
    got = ranked_rows(cleaned, partitions=5).toPandas()
    ref = _brute_force(with_score(cleaned).toPandas(), ["uid"])
    cols = list(preset.CLEAN_IMPRESSION_COLUMNS) + ["_quality_score", "_dedup_rank"]

    def canon(df):
        return sorted(map(repr, df[cols].astype(object).where(df[cols].notna(), None).itertuples(index=False)))

    assert len(got) == len(ref) == 300
    assert canon(got) == canon(ref)


def test_survivors_do_not_depend_on_order_or_partitioning(spark):
    raw = spark.createDataFrame(_feed(7, 200), IMPRESSION_SCHEMA)
    a = survivors(clean_impressions(raw)).collect()
    b = survivors(clean_impressions(raw.repartition(7, F.rand(3)))).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))
    assert len(a) == raw.select("uid").distinct().count()


def test_losers_plus_survivors_equal_input(spark):
    raw = spark.createDataFrame(_feed(11, 250), IMPRESSION_SCHEMA)
    cleaned = clean_impressions(raw)
    assert survivors(cleaned).count() + ranked_rows(cleaned, min_rank=2).count() == 250


def test_utmtr_breaks_ties_in_any_order(spark):
    base = ("2021-07-21 10:00:00", "k", 0, 1, None, 501, "iOS", "M", "Tablet", "a.example")
    rows = [base[:4] + (5,) + base[5:], base[:4] + (2,) + base[5:]]
    for ordered in (rows, rows[::-1]):
        df = clean_impressions(spark.createDataFrame(ordered, IMPRESSION_SCHEMA))
        assert survivors(df).first()["utmtr"] == 2


def test_rows_of_a_frequent_key_stay_spread(spark, monkeypatch):
    ranked = []
    monkeypatch.setattr(dedup, "with_score", lambda df, columns: ranked.append(df) or with_score(df, columns))
    rows = spark.range(4000, numPartitions=4).selectExpr("if(id % 2 = 0, 'hot', concat('u', id)) AS uid", "cast(id AS string) AS model")
    raw = rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(IMPRESSION_SCHEMA[c].dataType).alias(c) for c in preset.IMPRESSION_COLUMNS])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert ranked_rows(clean_impressions(raw), min_rank=2).count() == 1999
        per_task = ranked[0].where("uid = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(r["count"] for r in per_task) == [500] * 4


@pytest.mark.parametrize("keys", [("uid",), ("reg_date", "uid")])
def test_survivors_of_known_frequent_keys(spark, monkeypatch, keys):
    cleaned = clean_impressions(spark.createDataFrame(_feed(5, 300), IMPRESSION_SCHEMA).repartition(4))
    want = sorted(survivors(cleaned, keys).collect(), key=str)
    scored = []
    monkeypatch.setattr(dedup, "with_score", lambda df, columns: scored.append(df) or with_score(df, columns))
    for frequent in ([("hot",), (None,)], [("hot",)], []):
        scored.clear()
        got = survivors(cleaned, keys, frequent=spark.createDataFrame(frequent, "uid string"))
        assert sorted(got.collect(), key=str) == want
        # Rows of all other keys meet before they are sorted.
        tasks = scored[0].withColumn("task", F.spark_partition_id()).groupBy(*keys).agg(F.countDistinct("task").alias("tasks"))
        assert tasks.agg(F.max("tasks")).first()[0] == 1

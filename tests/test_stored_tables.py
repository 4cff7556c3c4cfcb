"""Stored tables that change after a run: erased users and merged deliveries.  All rows are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from admarts.functions import user_key
from admarts.operators.clean import clean_impressions
from admarts.operators.dedup import survivors
from admarts.plans import erasure, upsert
from admarts.plans.runs import Layout, daily_run
from fixture_data import EVENT_ROWS, EVENT_SCHEMA, IMPRESSION_ROWS, IMPRESSION_SCHEMA

# Other spellings of user d and of user a, one of them without events or impressions.
MORE_IMPRESSIONS = [("2021-07-23 08:00:00", " D ", 0, 1, 2, 502, "Android", "M2", "Tablet", "only.example"), (None, "A", 1, 1, 1, 1, "x", "y", "z", "w")]
MORE_EVENTS = [("\tD", "vlead"), ("D ", "fclick"), ("D ", "fclick"), ("f", "vlead"), ("f", "vlead")]
TABLES = [*erasure.USER_TABLES, "gold/mart_by_hardware", "gold/mart_by_site_id", "gold/mart_by_mm_dma", "quality/run_metrics"]


def stored(spark, layout):
    """All rows of all tables, ingestion times aside."""
    tables = {}
    for name in TABLES:
        df = spark.read.option("basePath", layout.path(*name.split("/"))).parquet(layout.path(*name.split("/"))).drop("ingestion_ts")
        tables[name] = sorted((str(sorted(r.asDict().items())) for r in df.collect()))
    return tables


def run(spark, layout, erased=()):
    kept = lambda rows, at: [r for r in rows if (r[at] or "").strip().lower() not in erased]
    impressions = spark.createDataFrame(kept(IMPRESSION_ROWS + MORE_IMPRESSIONS, 1), IMPRESSION_SCHEMA)
    daily_run(spark, layout, impressions, spark.createDataFrame(kept(EVENT_ROWS + MORE_EVENTS, 0), EVENT_SCHEMA), None)


def test_erase_users_finishes_after_a_stop(spark, tmp_root, monkeypatch):
    layout, without = Layout(f"{tmp_root}/all"), Layout(f"{tmp_root}/without")
    run(spark, layout)
    run(spark, without, erased=("d", "f"))
    replace, calls = erasure.replace_partitions, []

    def stop_at_third(*args):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return replace(*args)

    monkeypatch.setattr(erasure, "replace_partitions", stop_at_third)
    with pytest.raises(RuntimeError):
        erasure.erase_users(spark, layout, ["D ", "f"])
    monkeypatch.setattr(erasure, "replace_partitions", replace)
    erasure.erase_users(spark, layout, ["D ", "f"])
    want = stored(spark, without)
    assert stored(spark, layout) == want
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(layout.root)
    for path in [r.path for r in files.select("path").collect()]:
        rows = spark.read.parquet(path)
        assert "uid" not in rows.columns or rows.where(user_key(F.col("uid")).isin("d", "f")).isEmpty()

    monkeypatch.setattr(erasure, "replace_partitions", lambda *args: pytest.fail("nothing is left to rewrite"))
    erasure.erase_users(spark, layout, ["d", "f", "nobody"])


def arriving(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(300):
        uid = rnd.choice(["hot", None, *(f"u{n}" for n in range(40))])
        seen = dt.datetime(2021, 7, 21, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=rnd.randrange(600))
        row = (f"2021-07-2{rnd.randrange(1, 4)} 08:00:0{rnd.randrange(9)}", uid, rnd.choice([None, 1]), 1, 2, i % 5, rnd.choice(["", "iOS"]), "m", "Tablet", f"s{i % 3}")
        rows += [(*row, "f", seen)] * rnd.choice([1, 1, 2])
    schema = IMPRESSION_SCHEMA.simpleString()[7:-1].replace(":", " ")
    return spark.createDataFrame(rows, f"{schema}, file_name string, arrived_at timestamp")


def test_merge_deliveries_resumes(spark, tmp_root, monkeypatch):
    rows = arriving(spark).cache()
    want = sorted(map(str, survivors(clean_impressions(rows)).collect()))
    early = rows.where("arrived_at < timestamp'2021-07-21 04:00:00+00:00'")
    upsert.merge_deliveries(spark, tmp_root, early, buckets=3, hours=2)
    assert sorted(map(str, upsert.stored_survivors(spark, tmp_root).collect())) == sorted(map(str, survivors(clean_impressions(early)).collect()))

    # The next delivery is merged, but the run stops before it is written down.
    merge, save, merged = upsert.merge_delivery, upsert.save_table, []

    def stop(df, path, *args, **kwargs):
        if path.endswith("/merged"):
            raise RuntimeError("stopped")
        return save(df, path, *args, **kwargs)

    def count(spark, target, cleaned, *args):
        merged.append(cleaned.count())
        merge(spark, target, cleaned, *args)

    monkeypatch.setattr(upsert, "merge_delivery", count)
    monkeypatch.setattr(upsert, "save_table", stop)
    with pytest.raises(RuntimeError):
        upsert.merge_deliveries(spark, tmp_root, rows, buckets=3, hours=3)
    monkeypatch.setattr(upsert, "save_table", save)
    got = upsert.merge_deliveries(spark, tmp_root, rows, buckets=3, hours=6)
    assert sorted(map(str, got.collect())) == want
    assert sum(merged) == rows.count() - early.count()
    upsert.merge_deliveries(spark, tmp_root, rows, buckets=3)
    assert len(merged) == 2


def test_merging_leaves_other_buckets_alone(spark, tmp_root):
    rows = arriving(spark)
    upsert.merge_deliveries(spark, tmp_root, rows, buckets=8, hours=24)
    files = lambda: set(spark.read.parquet(f"{tmp_root}/survivors").select("bucket", F.input_file_name()).distinct().collect())
    before = files()
    late = rows.where("uid = 'hot'").withColumn("arrived_at", F.expr("arrived_at + interval 3 days"))
    upsert.merge_deliveries(spark, tmp_root, late, buckets=8, hours=24)
    assert len({r.bucket for r in before ^ files()}) == 1

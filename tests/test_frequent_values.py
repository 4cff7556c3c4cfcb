"""The frequent-values sketch and its streaming state, on skewed hosts made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from admarts.operators.sketches import frequent_share, frequent_values
from admarts.plans.inputs import RAW_IMPRESSION_COLUMNS
from admarts.streaming import state
from admarts.streaming.jobs import stream_site_heavy_hitters
from admarts.streaming.state import StreamLayout


@pytest.fixture(scope="module")
def hosts():
    rnd = random.Random(8)
    return [rnd.choice(["", "a", "b"]) if rnd.random() < 0.3 else f"h{int(rnd.paretovariate(0.6)) % 4000}" for _ in range(20_000)]


def within_bounds(rows, hosts, share, error):
    exact, got = Counter(hosts), {r.site_id: r.rows for r in rows}
    assert {h for h, n in exact.items() if n >= share * len(hosts)} <= set(got)
    assert all(exact[h] >= 0.9 * share * len(hosts) and exact[h] - error * len(hosts) <= n <= exact[h] for h, n in got.items())


@pytest.mark.parametrize("parts", [1, 2, 7])
def test_any_split_and_merge_order_stays_within_bounds(spark, hosts, parts):
    states = []
    for i in range(parts):
        counts = [(h, n) for h, n in Counter(hosts[i::parts]).items()] + [(None, len(hosts[i::parts]))]
        states.append(frequent_values(spark.createDataFrame(counts, "site_id string, rows long"), "site_id", 200))
    while len(states) > 1:
        states.append(frequent_values(states.pop(0).unionByName(states.pop(0)), "site_id", 200))
    rows = spark.createDataFrame(states[0].collect(), states[0].schema)
    assert rows.count() <= 201
    within_bounds(frequent_share(rows, "site_id", 200, 0.05).collect(), hosts, 0.05, 1 / 201)


def test_stream_resumes_without_losing_or_repeating_rows(spark, hosts, tmp_root, monkeypatch):
    names = [*hosts, *[None] * 50]
    df = spark.createDataFrame([(h,) for h in names], "site_id string")
    for column in RAW_IMPRESSION_COLUMNS:
        if column != "site_id":
            df = df.withColumn(column, F.lit(None).cast("string"))
    for part in df.randomSplit([1.0, 2.0, 1.0], seed=1):
        part.write.mode("append").parquet(f"{tmp_root}/in")
    files = spark.read.parquet(f"{tmp_root}/in").select(F.input_file_name()).distinct().count()
    stream = lambda: spark.readStream.schema(df.schema).option("maxFilesPerTrigger", max(files // 3, 1)).parquet(f"{tmp_root}/in")
    save, saved = state.save_table, []

    def stop_in_second_batch(rows, path):
        save(rows, path)
        saved.append(path)
        if len(saved) == 3:
            raise RuntimeError("stopped")

    monkeypatch.setattr(state, "save_table", stop_in_second_batch)
    with pytest.raises(Exception, match="stopped"):
        stream_site_heavy_hitters(stream(), StreamLayout(f"{tmp_root}/out"))
    got = stream_site_heavy_hitters(stream(), StreamLayout(f"{tmp_root}/out"))
    within_bounds(got.collect(), hosts, 0.01, 0.001)
    assert len(saved) >= 7

"""Stored tables: partition ownership, landing reuse, export and validation."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admarts.plans.runs import Layout, Scope, daily_run, land_raw, run_job, stored_metrics, validate_process_date, RunStopped
from admarts.sources.storage import export_csv, read_csv_text, read_parquet, replace_partition, replace_partitions
from fixture_data import frames

SCHEMA = T.StructType([T.StructField("uid", T.StringType()), T.StructField("n", T.LongType()), T.StructField("process_date", T.StringType())])


def test_rerun_replaces_and_clears_owned_partition(spark, tmp_root):
    path = f"{tmp_root}/audit"
    replace_partitions(spark.createDataFrame([("a", 2, "d1"), ("b", 3, "d2")], SCHEMA), path, "process_date", ["d1", "d2"])
    replace_partitions(spark.createDataFrame([], SCHEMA), path, "process_date", ["d2"])
    got = sorted(tuple(r) for r in read_parquet(spark, path, SCHEMA).collect())
    assert got == [("a", 2, "d1")]
    replace_partitions(spark.createDataFrame([("c", 5, "d1")], SCHEMA), path, "process_date", ["d1"])
    assert sorted(tuple(r) for r in read_parquet(spark, path, SCHEMA).collect()) == [("c", 5, "d1")]


def test_one_partition_is_written_by_all_tasks(spark, tmp_root):
    path, count = f"{tmp_root}/audit", [F.count(F.lit(1)).alias("n")]
    replace_partitions(spark.createDataFrame([("a", 2, "d1"), ("b", 3, "d2")], SCHEMA), path, "process_date", ["d1", "d2"])
    rows = spark.range(4000, numPartitions=4).selectExpr("concat('u', id) AS uid", "id AS n")
    assert replace_partition(rows, path, "process_date", "d2", count) == {"n": 4000}
    stored = spark.read.schema(SCHEMA).parquet(path)
    per_file = stored.where("process_date = 'd2'").groupBy(F.input_file_name()).count().collect()
    assert [r["count"] for r in per_file] == [1000] * 4
    assert replace_partition(rows.limit(0), path, "process_date", "d2", count) == {"n": 0}
    assert [tuple(r) for r in read_parquet(spark, path, SCHEMA).collect()] == [("a", 2, "d1")]


def test_missing_table_reads_empty(spark, tmp_root):
    assert read_parquet(spark, f"{tmp_root}/nothing", SCHEMA).count() == 0


def test_invalid_dates_rejected_before_any_write(spark, tmp_root):
    imp, ev = frames(spark)
    for bad in ("2021-02-29", " 2021-07-21", "2021-7-5", "ALL", "", "2021-07-32"):
        with pytest.raises(ValueError):
            daily_run(spark, Layout(tmp_root), imp, ev, bad)
    assert not os.listdir(tmp_root)
    assert validate_process_date(None) == "ALL"


def test_missing_columns_fail_before_any_write(spark, tmp_root):
    imp, ev = frames(spark)
    with pytest.raises(ValueError, match="impressions: hardware, site_id"):
        run_job(spark, Layout(tmp_root), imp.drop("site_id", "hardware"), ev, Scope(None))
    assert not os.listdir(tmp_root)


def test_landing_reused_only_when_complete(spark, tmp_root):
    imp, ev = frames(spark)
    layout = Layout(tmp_root)
    _, _, first = land_raw(spark, layout, imp, ev)
    assert first == {"impressions_input_rows": 11, "events_input_rows": 11}
    _, _, again = land_raw(spark, layout, imp.limit(3), ev)
    assert again["impressions_input_rows"] == 11
    _, _, rebuilt = land_raw(spark, layout, imp.limit(3), ev, refresh=True)
    assert rebuilt["impressions_input_rows"] == 3


def test_refresh_stopped_between_its_tables_is_not_reused(spark, tmp_root):
    imp, ev = frames(spark)
    layout = Layout(tmp_root)
    land_raw(spark, layout, imp, ev)
    with pytest.raises(RunStopped):
        run_job(spark, layout, imp.limit(3), ev.limit(2), Scope(None), refresh=True, stop_after=1)
    _, _, counts = land_raw(spark, layout, imp.limit(3), ev.limit(2))
    assert counts == {"impressions_input_rows": 3, "events_input_rows": 2}


def test_restart_after_stop_equals_clean_run(spark, tmp_root):
    imp, ev = frames(spark)
    stopped, clean = Layout(f"{tmp_root}/a"), Layout(f"{tmp_root}/b")
    with pytest.raises(RunStopped):
        daily_run(spark, stopped, imp, ev, "2021-07-21", stop_after=5)
    assert stored_metrics(spark, stopped, ["2021-07-21"]).count() == 0
    daily_run(spark, stopped, imp, ev, "2021-07-21")
    a = sorted(map(tuple, stored_metrics(spark, stopped).collect()))
    b = sorted(map(tuple, daily_run(spark, clean, imp, ev, "2021-07-21").collect()))
    assert a == b and len(a) == 15


def test_export_skips_missing_and_honours_limit(spark, tmp_root):
    schema = T.StructType([T.StructField("reg_date", T.DateType()), T.StructField("v", T.StringType())])
    assert export_csv(spark, f"{tmp_root}/none", f"{tmp_root}/out0", schema) is False
    df = spark.createDataFrame([(None, ""), (None, None), (None, " a "), (None, 'q"x')], schema)
    df = df.withColumn("reg_date", F.to_date(F.lit("2021-07-21")))
    df.write.parquet(f"{tmp_root}/t")
    export_csv(spark, f"{tmp_root}/t", f"{tmp_root}/out", schema)
    got = sorted("<null>" if r["v"] is None else r["v"] for r in read_csv_text(spark, f"{tmp_root}/out", ["reg_date", "v"]).collect())
    assert got == ["", " a ", "<null>", 'q"x']
    export_csv(spark, f"{tmp_root}/t", f"{tmp_root}/out2", schema, limit=2)
    assert read_csv_text(spark, f"{tmp_root}/out2", ["reg_date", "v"]).count() == 2

"""Inputs that are valid but extreme: far dates, very long fields, line breaks, sessions with other defaults."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from admarts import preset
from admarts.functions import parse_time
from admarts.operators.clean import clean_impressions
from admarts.operators.dedup import losers
from admarts.operators.quality import MissingColumnsError, verify_columns
from admarts.sources import landing
from admarts.sources.storage import export_csv, read_csv_text, replace_partitions


def test_far_display_times_are_ranked(spark):
    times = ["9999-12-31 23:59:59", "1600-01-01 00:00:00", "0001-01-01 00:00:00", "2021-07-21 10:00:00"]
    names = preset.IMPRESSION_COLUMNS
    row = lambda t: tuple(t if c == "reg_time" else "u" if c == "uid" else 1 if c in preset.INTEGER_COLUMNS else "x" for c in names)
    schema = ", ".join(f"{c} {'int' if c in preset.INTEGER_COLUMNS else 'string'}" for c in names)
    raw = spark.createDataFrame([row(t) for t in times], schema)
    ranked = losers(clean_impressions(raw)).select(F.col("reg_time_ts").cast("string"), "_dedup_rank").collect()
    assert len(ranked) == 3 and sorted(r[1] for r in ranked) == [2, 3, 4]
    assert {r[0] for r in ranked} < set(times)


def test_long_and_odd_quoted_fields(spark):
    long = "y" * 1_000_000
    lines = spark.createDataFrame([(f'a,"{long}, ""q""",b',), ('a,"b"c,d',), ('"x,y',), ('a,"",',)], "line string")
    got = [r[0] for r in lines.select(landing.parse_fields(F.col("line"))).collect()]
    assert got[0] == ["a", f'{long}, "q"', "b"]
    assert got[1][0] == "a" and got[1][1].startswith("b") and got[1][1].endswith("c") and got[1][2] == "d"
    assert got[2:] == [["x,y"], ["a", "", None]]


def test_whole_table_is_replaced_in_a_dynamic_session(spark, tmp_root):
    path = f"{tmp_root}/table"
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, day string")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        replace_partitions(rows, path, "day", None)
        assert replace_partitions(rows.where("n = 1"), path, "day", None)["rows"] == 1
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert spark.read.parquet(path).count() == 1


def test_exported_line_breaks_come_back(spark, tmp_root):
    rows = spark.createDataFrame([("a\nb", dt.date(2021, 7, 21)), ("c", None)], "name string, reg_date date")
    rows.write.parquet(f"{tmp_root}/in")
    assert export_csv(spark, f"{tmp_root}/in", f"{tmp_root}/out", rows.schema)
    got = read_csv_text(spark, f"{tmp_root}/out", ["name", "reg_date"]).collect()
    assert sorted(map(tuple, got)) == [("a\nb", "2021-07-21"), ("c", None)]


def test_strict_times_and_missing_columns_raise(spark):
    times = spark.createDataFrame([("2021-07-21 10:00:00",), (None,)], "t string")
    assert times.select(parse_time("t", strict=True)[0]).count() == 2
    with pytest.raises(Exception, match="not a time: x"):
        spark.createDataFrame([("x",)], "t string").select(parse_time("t", strict=True)[0]).collect()
    with pytest.raises(MissingColumnsError, match="events: tag"):
        verify_columns(times=(times, ["t"]), events=(times, ["t", "tag"]))

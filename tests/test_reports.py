"""Reports, profiles and strict runs on hand-made rows.  All rows are made up for the tests."""

import datetime as dt

import pytest

from admarts.operators.clean import clean_events, clean_impressions
from admarts.operators.dedup import survivors
from admarts.plans import inspection, reports
from admarts.plans.runs import Layout, MalformedTimes, daily_run
from admarts.plans.scheduled import strict_run
from admarts.sources.storage import has_data_files
from fixture_data import EVENT_ROWS, EVENT_SCHEMA, IMPRESSION_ROWS, IMPRESSION_SCHEMA, frames

MAY = lambda day: dt.date(2021, 5, day)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_mart_cube_keeps_nulls_apart_from_subtotals(spark):
    kept = [("a", "x", 1, "t"), ("b", "x", None, "t"), ("c", None, None, "t"), (None, None, 1, "t")]
    events = spark.createDataFrame([("a", "fclick")] * 3 + [("c", "vlead"), (None, "vlead"), ("z", "vlead")], EVENT_SCHEMA)
    cube = reports.mart_cube(spark.createDataFrame(kept, "uid string, site_id string, mm_dma int, hardware string"), events)
    found = {tuple(r)[:4]: (r.impression_count, r.fclick, r.vlead) for r in cube.collect()}
    assert len(found) == cube.count() == 18
    assert found["", None, None, None] == found["hardware", None, None, "t"] == (3, 3, 1)
    assert found["site_id", None, None, None] == (1, 0, 1)
    assert found["mm_dma", None, None, None] == (2, 0, 1)
    assert found["site_id,mm_dma,hardware", None, 1, "t"] == (0, 0, 0)


def test_site_trend_fills_gaps(spark):
    zeros = (0,) * 5
    mart = [(MAY(1), "a", 6, 1, *zeros), (MAY(3), "a", 3, 0, *zeros), (MAY(4), None, 5, 2, *zeros)]
    names = "fclick long, registration long, vcontent long, vlead long, vregistration long, vsignup long"
    df = spark.createDataFrame(mart, f"reg_date date, site_id string, impression_count long, {names}")
    got = rows(reports.site_trend(df, "2021-05-01", "2021-05-04", days=2))
    want = [(MAY(1), "a", 6, 1, None), (MAY(2), "a", 0, 0, 6.0), (MAY(3), "a", 3, 0, 3.0), (MAY(4), "a", 0, 0, 1.5)]
    want += [(MAY(1), None, 0, 0, None), (MAY(2), None, 0, 0, 0.0), (MAY(3), None, 0, 0, 0.0), (MAY(4), None, 5, 2, 0.0)]
    assert got == sorted(want, key=str)


def test_orphan_causes(spark):
    impressions = spark.createDataFrame([("A\t",), ("b",), (" ",), (None,)], "uid string")
    events = [("a", "x"), ("a", "x"), ("\r\nA", "x"), ("b", "x"), (" ", "x"), ("\t", None), (None, None), ("c", "x"), ("C", "x"), ("é", ""), ("É", "")]
    got = rows(reports.orphan_causes(spark.createDataFrame(events, EVENT_SCHEMA), impressions))
    # The blank id " " is an impression's id as it stands, so its event is no orphan.
    assert got == sorted([("spelling", "x", 3, 1), ("no_uid", None, 2, 0), ("no_impression", "x", 2, 1), ("no_impression", "", 2, 1)], key=str)


def test_restated_figures_can_rise_and_fall(spark):
    early, late = (dt.datetime(2021, 5, day, tzinfo=dt.timezone.utc) for day in (2, 9))
    seen = lambda uid, site, arrived, model="m", day="2021-05-01": (f"{day} 08:00:00", uid, 1, 1, 1, 1, "os", model, "tablet", site, arrived)
    schema = IMPRESSION_SCHEMA.simpleString()[7:-1].replace(":", " ") + ", arrived_at timestamp"
    impressions = [
        seen("moves", "old", early, model=None),
        seen("moves", "new", late),
        seen("stays", "old", early),
        seen("stays", "worse", late, model=None),
        seen("unasked", "new", late, day="2021-05-03"),
        seen(None, "nobody", late),
    ]
    events = spark.createDataFrame(
        [("moves", "fclick", early), ("moves", "fclick", late), ("stays", "vlead", late), ("stays", "other", late)],
        f"{EVENT_SCHEMA}, arrived_at timestamp",
    )
    runs = spark.createDataFrame([(MAY(1), early), (MAY(2), early)], "reg_date date, run_at timestamp")
    cleaned = clean_impressions(spark.createDataFrame(impressions, schema), keep=("arrived_at",))
    got = rows(reports.mart_restatements(cleaned, clean_events(events, keep=("arrived_at",)), runs))
    assert got == [(MAY(1), "new", 0, 1, 0, 2), (MAY(1), "old", 2, 1, 1, 1)]


def test_profile_counts_every_column_without_reading_data(spark, tmp_root):
    impressions, events = frames(spark)
    layout = Layout(tmp_root)
    daily_run(spark, layout, impressions, events.where("uid <> 'z'"), None)
    got = {(r.table_name, r.column_name): (r.rows, r.nulls) for r in inspection.profile_run(spark, layout).collect()}
    kept = survivors(clean_impressions(impressions))
    for column in kept.columns:
        assert got["silver/impressions_clean", column] == (kept.count(), kept.where(f"{column} is null").count())
    assert got["bronze/events", "uid"] == (8, 0)
    assert got["quality/orphan_events", "uid"] == (0, 0)
    assert len({table for table, _ in got}) == 12
    plan = inspection.profile_table(spark, layout.silver_impressions, "reg_date")._jdf.queryExecution().toString()
    assert "PushedAggregation: [COUNT(*), COUNT(reg_time)" in plan


def test_preview_orders_by_all_columns(spark):
    df = spark.createDataFrame([(2, "b"), (1, "z"), (None, "y"), (2, "a"), (1, None)], "n int, `s.t` string").repartition(3)
    assert [tuple(r) for r in inspection.preview(df, 4).collect()] == [(None, "y"), (1, None), (1, "z"), (2, "a")]
    assert inspection.preview(df).count() == 5


def test_strict_run_sets_malformed_times_aside(spark, tmp_root):
    wrong = ("2021-07-21T09:00:00", "late", 0, 1, 2, 501, "iOS", "M", "Tablet", "x.example")
    events = spark.createDataFrame([*EVENT_ROWS, ("late", "fclick")], EVENT_SCHEMA)
    impressions = spark.createDataFrame([*IMPRESSION_ROWS, wrong, wrong, ("", *wrong[1:])], IMPRESSION_SCHEMA)
    layout = Layout(f"{tmp_root}/strict")
    with pytest.raises(MalformedTimes):
        daily_run(spark, layout, impressions, events, None, strict=True)
    assert not has_data_files(spark, layout.root)
    got = rows(strict_run(spark, layout, impressions, events))
    plain = Layout(f"{tmp_root}/plain")
    assert got == rows(daily_run(spark, plain, frames(spark)[0], events, None))
    assert rows(spark.read.parquet(layout.quality("invalid_reg_time"))) == sorted([wrong, wrong, ("", *wrong[1:])], key=str)

"""The hand-made feed through cleaning, deduplication, marts and a full run."""

import datetime as dt

from admarts.operators.clean import clean_events, clean_impressions
from admarts.operators.dedup import losers, survivors
from admarts.operators.events import count_events
from admarts.operators.marts import attribute_pairs, build_all_marts_long, build_mart, mart_of_attributed
from admarts.plans.runs import Layout, daily_run
from fixture_data import frames

TAGS = ("fclick", "registration", "vcontent", "vlead", "vregistration", "vsignup")


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is not None, str(x)) for x in r[:key]))


def test_mart_by_hardware_all(spark):
    imp, ev = frames(spark)
    mart = build_mart(survivors(clean_impressions(imp)), clean_events(ev), "hardware")
    d21, d22 = dt.date(2021, 7, 21), dt.date(2021, 7, 22)
    assert _rows(mart, 2) == [
        (None, "tablet", 1, 0, 0, 0, 0, 1, 0),
        (d21, "connected_device", 1, 0, 0, 1, 0, 0, 0),
        (d21, "desktop", 1, 0, 1, 0, 0, 0, 0),
        (d21, "mobile_phone", 2, 2, 0, 0, 1, 0, 1),
        (d22, "set top box", 1, 0, 0, 0, 0, 0, 0),
        (d22, "unknown", 0, 0, 0, 0, 0, 0, 0),
    ]


def test_mart_by_mm_dma_keeps_null_group(spark):
    imp, ev = frames(spark)
    ci = clean_impressions(imp).where("reg_date = DATE'2021-07-21'")
    mart = build_mart(survivors(ci), clean_events(ev), "mm_dma")
    d21 = dt.date(2021, 7, 21)
    assert _rows(mart, 2) == [
        (d21, None, 1, 0, 0, 1, 0, 0, 0),
        (d21, 0, 1, 0, 1, 0, 0, 0, 0),
        (d21, 501, 2, 2, 0, 0, 1, 0, 1),
    ]


def test_marts_of_attributed_events_equal_joined_ones(spark):
    imp, ev = frames(spark)
    surv, events = survivors(clean_impressions(imp), keys=("reg_date", "uid")), clean_events(ev)
    attributed = attribute_pairs(count_events(events), surv, ("mm_dma", "site_id"))
    for dimension in ("mm_dma", "site_id"):
        want = build_mart(surv, events, dimension)
        got = mart_of_attributed(surv, attributed, dimension)
        assert got.columns == want.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_survivor_choice(spark):
    imp, _ = frames(spark)
    surv = {r["uid"]: r for r in survivors(clean_impressions(imp)).collect()}
    assert surv["a"]["model"] == "m1"
    assert surv["b"]["hardware"] == "desktop"
    assert surv["e"]["site_id"] == "www.tv.example" and surv["e"]["hardware"] == "set top box"
    assert surv["f"]["reg_date"] is None
    assert len(surv) == 7


def test_losers_ranks(spark):
    imp, _ = frames(spark)
    got = sorted((r["uid"] or "", r["_quality_score"], r["_dedup_rank"]) for r in losers(clean_impressions(imp)).collect())
    assert got == [("", 8, 2), ("a", 8, 2), ("b", 9, 2), ("d", 9, 2)]


def test_all_marts_equal_single_marts(spark):
    imp, ev = frames(spark)
    surv, events = survivors(clean_impressions(imp)), clean_events(ev)
    long = build_all_marts_long(surv, events)
    for name, dim in (("mart_by_hardware", "hardware"), ("mart_by_site_id", "site_id"), ("mart_by_mm_dma", "mm_dma")):
        single = build_mart(surv, events, dim).selectExpr("reg_date", f"CAST({dim} AS STRING) AS v", "impression_count", *TAGS)
        part = long.where(f"mart_name = '{name}'").drop("mart_name")
        assert sorted(map(tuple, single.collect()), key=repr) == sorted(map(tuple, part.collect()), key=repr)


EXPECTED_METRICS = {
    "ALL": [11, 11, 4, 4, 3, 2, 7, 8, 4, 4, 1, 0, 6, 6, 6],
    "2021-07-21": [11, 11, 4, 4, 3, 2, 4, 6, 2, 2, 1, 0, 3, 3, 3],
    "2021-07-22": [11, 11, 4, 4, 3, 2, 3, 2, 1, 1, 0, 0, 2, 3, 3],
}


def test_run_metrics_for_each_scope(spark, tmp_root):
    from admarts.operators.quality import RUN_METRIC_NAMES

    imp, ev = frames(spark)
    layout = Layout(tmp_root)
    for label, expected in EXPECTED_METRICS.items():
        got = {r["metric_name"]: int(r["metric_value"]) for r in daily_run(spark, layout, imp, ev, None if label == "ALL" else label).collect()}
        assert [got[n] for n in RUN_METRIC_NAMES] == expected, label

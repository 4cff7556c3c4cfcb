"""Maturity, single users, click prediction, samples and quarantine counts on rows made up for the tests."""

import datetime as dt
import hashlib

import numpy as np
from pyspark.sql import Observation
from pyspark.sql import functions as F

from admarts.operators.marts import attribute_events
from admarts.plans import clicks, landing, reliability, samples
from admarts.plans.runs import Layout
from fixture_data import EVENT_SCHEMA

MAY = lambda day: dt.date(2021, 5, day)


def at(day, hour=0, minute=0):
    return dt.datetime(2021, 5, day, hour, minute, tzinfo=dt.timezone.utc)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_figures_mature_with_their_rows_and_events(spark):
    seen = [("a", MAY(1), at(1, 23, 59)), ("a", MAY(1), at(4)), ("b", MAY(1), at(2)), ("a", MAY(2), at(1)), (None, MAY(1), at(1)), ("a", None, at(1)), ("a", MAY(9), at(9))]
    fired = [("a", "fclick", at(1)), ("a", "vlead", at(4, 1)), ("a", "other", at(5)), ("b", "fclick", at(1)), ("c", "fclick", at(1)), (None, "fclick", at(1))]
    cleaned = spark.createDataFrame(seen, "uid string, reg_date date, arrived_at timestamp")
    events = spark.createDataFrame(fired, "uid string, tag string, arrived_at timestamp")
    want = [(MAY(1), 0, 1, 1), (MAY(1), 1, 2, 2), (MAY(1), 3, 2, 3), (MAY(2), 0, 1, 1), (MAY(2), 2, 1, 2), (MAY(3), 0, 0, 0)]
    assert rows(reliability.mart_maturity(cleaned, events, "2021-05-01", "2021-05-03")) == want
    assert rows(reliability.mart_maturity(cleaned.limit(0), events.limit(0), "2021-05-01", "2021-05-01")) == [(MAY(1), 0, 0, 0)]


def test_busiest_user_of_each_host(spark):
    kept = [(MAY(1), "x", "a"), (MAY(1), "x", "b"), (MAY(1), None, "c"), (MAY(2), "", "a"), (MAY(2), "y", "quiet"), (MAY(2), "y", None)]
    fired = [("b", "fclick"), ("b", "vlead"), ("a", "fclick"), ("a", "fclick"), ("c", "vlead"), ("c", "other"), ("quiet", None), (None, "fclick")]
    got = reliability.single_user_figures(spark.createDataFrame(kept, "reg_date date, site_id string, uid string"), spark.createDataFrame(fired, EVENT_SCHEMA))
    assert rows(got) == sorted([(MAY(1), "x", 4, 2, "a", 2), (MAY(1), None, 1, 1, "c", 1), (MAY(2), "", 2, 1, "a", 2)], key=str)


def test_click_probabilities_minimise_the_penalised_loss(spark):
    traits = ("site_id", "mm_dma")
    shown = [("x", 1, True), ("x", 2, False), ("x", None, True), ("null", 1, False), (None, 2, True), (None, 2, True), ("null", 1, False)] * 5 + [("y", 1, True)]
    schema = "site_id string, mm_dma int, clicked boolean"
    later = [("x", 1, False), ("null", 2, False), (None, None, False), ("unseen", 9, False), ("unseen", 1, False)]
    train, asked = spark.createDataFrame(shown, schema), spark.createDataFrame(later, schema)

    values = sorted({(i, r[i]) for r in shown for i in (0, 1)}, key=str)
    design = lambda table: np.array([[1.0] + [float(r[i] == v) for i, v in values] for r in table])
    x, y, penalty = design(shown), np.array([float(r[2]) for r in shown]), np.diag([0.0] + [10.0] * len(values))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (p - y) + penalty @ w)
    want = dict(zip([r[:2] for r in later], 1 / (1 + np.exp(-design(later) @ w))))

    got = {(r.site_id, r.mm_dma): r.click_probability for r in clicks.predict_clicks(train, asked, traits).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] / want[k] - 1) < 0.01 for k in want)
    for some, probability in (("clicked", 1.0), ("not clicked", 0.0), ("false", None)):
        assert {r.click_probability for r in clicks.predict_clicks(train.where(some), asked, traits).collect()} == {probability}


def test_clicks_are_predicted_after_a_write_was_observed(spark):
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("rows")).collect()
    train = spark.createDataFrame([("x", True), ("y", False), ("y", True)], "site_id string, clicked boolean")
    found = clicks.predict_clicks(train, train, ["site_id"]).collect()
    assert len(found) == 3 and all(0 < r.click_probability < 1 for r in found)


def test_tasks_that_score_clicks_are_sent_no_model(spark):
    train = spark.createDataFrame([("x", True), ("y", False), ("y", True)], "site_id string, clicked boolean")
    plan = clicks.predict_clicks(train, train, ["site_id"])._jdf.queryExecution().toString()
    assert "UDF" not in plan


def test_clicks_belong_to_users(spark):
    kept = spark.createDataFrame([("a", MAY(1)), ("b", MAY(1)), (None, MAY(1)), ("a2", None)], "uid string, reg_date date")
    events = spark.createDataFrame([("a", "fclick"), ("a", "fclick"), ("b", "vlead"), (None, "fclick")], EVENT_SCHEMA)
    assert rows(clicks.with_clicks(kept, events).select("uid", "clicked")) == [("a", True), ("b", False)]


def test_samples_keep_users_whole_and_joined(spark, tmp_path):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    uids = [f"user {i}" for i in range(60)] + ["Ünal", " user 1"]
    chosen = {u for u in uids if sha(u)[0] == "0"}
    assert chosen and len(chosen) < 20
    shown = [("t", u, 1, None, 3, 4, "", ' "a",\\b ', None, "s") for u in [*uids, *uids, None]]
    impressions = spark.createDataFrame(shown, "reg_time string, uid string, fc_imp_chk int, fc_time_chk int, utmtr int, mm_dma int, osName string, model string, hardware string, site_id string")
    events = spark.createDataFrame([(f" {u} ", " FClick") for u in uids] + [(None, "x")], EVENT_SCHEMA)
    sample = samples.shareable_sample(impressions, events, str(tmp_path), "made-up secret")
    assert rows(sample) == sorted([("t", sha("made-up secret" + u), *shown[0][2:]) for u in chosen for _ in range(2)], key=str)

    read = lambda name, schema: spark.read.options(header=True, escape='"', nullValue="\u0000", emptyValue="").schema(schema).csv(f"{tmp_path}/{name}")
    stored = read("impressions", impressions.schema)
    assert rows(stored) == rows(sample)
    fired = read("tag_events", EVENT_SCHEMA)
    assert {r.tag for r in fired.collect()} == {" FClick"}
    joined = attribute_events(fired, stored.select("uid").distinct().selectExpr("uid", "date'2021-05-01' AS reg_date"))
    assert {r.uid for r in joined.collect()} == {sha("made-up secret" + u) for u in chosen if u == u.strip()}


def test_quarantine_counts_replace_only_their_dates(spark, tmp_path):
    header = "reg_time,uid,fc_imp_chk,fc_time_chk,utmtr,mm_dma,osName,model,hardware,site_id"
    good = "2021-05-01 10:00:00,u,1,1,1,1,o,m,h,s"
    files = {
        "in/impressions_20210501_00.csv": [header, good, "yesterday,u,x,1.5,1,1,o,m,h,s", '"",u,"",,1,1,o,m,h,s', "yesterday,u,1", "2021-05-01 10:00:00,u,99999999999\r", ""],
        "in/impressions_20210501_01.csv": [header, good],
        "in/impressions_20210231.csv": [header, good],
        "in/impressions_20210502.csv": [header, good],
        "in/impressions_20210503.csv": ["uid", "x"],
        "in/tags_20210504.csv": ["uid,tag", "x,y"],
    }
    lines = lambda some: spark.createDataFrame([(f, i, t) for f in some for i, t in enumerate(files[f], 1)], "file_name string, line_no int, line string")
    layout = Layout(str(tmp_path))
    want = [("2021-05-01", 6, 2, 2, 3), ("2021-05-02", 1, 0, 0, 0), (None, 1, 0, 0, 0)]
    assert rows(landing.store_quarantine_counts(lines(files), layout)) == sorted(want, key=str)
    again = landing.store_quarantine_counts(lines(["in/impressions_20210501_01.csv"]), layout)
    assert rows(again) == sorted([("2021-05-01", 1, 0, 0, 0), *want[1:]], key=str)

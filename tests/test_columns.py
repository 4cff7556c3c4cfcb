import datetime as dt

from pyspark.sql import functions as F

from admarts import preset
from admarts.functions import canonical_hardware, is_filled, normalize_category, normalize_site, parse_time


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_category(spark):
    got = _one(spark, normalize_category, [None, "", "   ", " Android ", "Mobile+Phone", "None", "\tx"])
    assert got == ["unknown", "unknown", "unknown", "android", "mobile+phone", "none", "\tx"]


def test_canonical_hardware(spark):
    raw = ["Mobile+Phone", " mobile ", "PHONE", "Desktop", "Tablet+", "+", "Media+Player", "Refrigerator",
           "Digital+Home+Assistant", "Data+Collection+Terminal", "Set+Top+Box", None, "  ", "Tablet\t"]
    got = _one(spark, lambda c: canonical_hardware(c, preset.HARDWARE_CLASSES), raw)
    assert got == ["mobile_phone", "mobile_phone", "mobile_phone", "desktop", "tablet ", " ", "connected_device",
                   "iot_device", "iot_device", "other_device", "set top box", "unknown", "unknown", "tablet\t"]


def test_normalize_site(spark):
    got = _one(spark, normalize_site, [None, "  ", "www.www.a", " WWW.Site1.example", "ÉCOLE.fr", "wwwx.a"])
    assert got == [None, "", "www.a", "site1.example", "école.fr", "wwwx.a"]


def test_parse_time_strict(spark):
    # Made-up display times in many malformed shapes.
    values = ["2021-07-21 10:00:00", "2021-07-21T10:00:00", "2021/07/21 10:00:00", "2021-07-21 10:00:00.5",
              "2021-7-21 10:00:00", "2021-07-32 10:00:00", "2021-02-29 10:00:00", "2021-07-21", "1626861600",
              "0000-00-00 00:00:00", "N/A", "", None, "2021-07-21 24:00:00", "2021-07-21 10:00:00\n"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    ts, day = parse_time("v")
    rows = df.select(F.unix_timestamp(ts).alias("u"), day.alias("d")).collect()
    assert rows[0]["u"] == 1626861600 and rows[0]["d"] == dt.date(2021, 7, 21)
    assert all(r["u"] is None and r["d"] is None for r in rows[1:])


def test_parse_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2021-07-21 23:30:00",)], "v string")
        ts, day = parse_time("v")
        row = df.select(F.unix_timestamp(ts).alias("u"), day.alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["u"] == 1626910200 and row["d"] == dt.date(2021, 7, 21)


def test_is_filled(spark):
    got = _one(spark, is_filled, [None, "", " NaN ", "unknown", "null", "x", "0"])
    assert got == [False, False, False, False, False, True, True]
    assert _one(spark, is_filled, [0, -1, None], "int") == [True, True, False]

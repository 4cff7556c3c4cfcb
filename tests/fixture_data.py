"""A small hand-made impression and event feed with every edge case.

All values are made up for the tests.
"""

from pyspark.sql import types as T

IMPRESSION_ROWS = [
    ("2021-07-21 09:00:00", "a", 0, 1, 2, 501, "Android", "", "Mobile+Phone", "www.News.example"),
    ("2021-07-21 10:00:00", "a", 0, 1, 2, 501, "Android", "M1", "Mobile+Phone", "www.News.example"),
    ("2021-07-21 11:00:00", "b", -1, -1, 0, 0, "Windows+10", "PC", "Desktop", "shop.example"),
    ("2021-07-21 12:00:00", "b", -1, -1, 0, 0, "Windows+10", "PC", "Tablet", "shop.example"),
    ("2021-07-21 13:00:00", "c", 0, 1, 2, None, "iOS", "None", "Media+Player", None),
    ("2021-07-21 14:00:00", "d", 0, 1, 2, 501, "Android", "M2", "phone", "news.example"),
    ("2021-07-22 08:00:00", "d", 0, 1, 2, 502, "Android", "M2", "Refrigerator", "news.example"),
    ("2021-07-22 09:00:00", "e", 0, 1, None, 502, None, "M3", "Set+Top+Box", "www.www.tv.example"),
    ("2021-07-22 10:00:00", None, 0, 1, 2, 503, "iOS", "M4", None, "blog.example"),
    ("2021-07-22 11:00:00", None, 0, 1, 2, 503, "iOS", "M4", None, "blog.example"),
    (None, "f", 0, 1, 2, 501, "iOS", "M5", "Tablet", "news.example"),
]

EVENT_ROWS = [
    ("a", "fclick"),
    (" a ", " FClick"),
    ("a", "vlead"),
    ("b", "registration"),
    ("c", "vcontent"),
    ("d", "vsignup"),
    ("e", "other"),
    ("f", "vregistration"),
    ("z", "fclick"),
    ("z", "fclick"),
    (None, "vlead"),
]

IMPRESSION_SCHEMA = T.StructType(
    [
        T.StructField("reg_time", T.StringType()),
        T.StructField("uid", T.StringType()),
        T.StructField("fc_imp_chk", T.IntegerType()),
        T.StructField("fc_time_chk", T.IntegerType()),
        T.StructField("utmtr", T.IntegerType()),
        T.StructField("mm_dma", T.IntegerType()),
        T.StructField("osName", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("hardware", T.StringType()),
        T.StructField("site_id", T.StringType()),
    ]
)
EVENT_SCHEMA = "uid string, tag string"


def frames(spark):
    return (
        spark.createDataFrame(IMPRESSION_ROWS, IMPRESSION_SCHEMA),
        spark.createDataFrame(EVENT_ROWS, EVENT_SCHEMA),
    )

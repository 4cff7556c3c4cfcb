"""The advertising preset: input schemas, device classes, tags, marts.

Everything domain-specific lives here; the operators take these values as
arguments so other feeds can reuse them with their own settings.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Declared columns of an impression file, in file order.
IMPRESSION_COLUMNS = (
    "reg_time",
    "uid",
    "fc_imp_chk",
    "fc_time_chk",
    "utmtr",
    "mm_dma",
    "osName",
    "model",
    "hardware",
    "site_id",
)
INTEGER_COLUMNS = ("fc_imp_chk", "fc_time_chk", "utmtr", "mm_dma")

# Declared columns of a tag event file, in file order.
EVENT_COLUMNS = ("uid", "tag")

IMPRESSION_SCHEMA = T.StructType(
    [
        T.StructField(c, T.IntegerType() if c in INTEGER_COLUMNS else T.StringType(), True)
        for c in IMPRESSION_COLUMNS
    ]
)
EVENT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EVENT_COLUMNS])

# Delivery metadata carried by the stored raw tables.
DELIVERY_COLUMNS = ("file_name", "arrived_at")

# Device classes: hardware value (after trimming, lower-casing and turning
# '+' into a space) -> class.  'desktop' and 'tablet' keep their name, and any
# other value passes through unchanged.
HARDWARE_CLASSES = {
    "mobile phone": "mobile_phone",
    "mobile": "mobile_phone",
    "phone": "mobile_phone",
    "media player": "connected_device",
    "refrigerator": "iot_device",
    "digital home assistant": "iot_device",
    "data collection terminal": "other_device",
}

# Event tags counted by the marts, in output column order.
TAGS = ("fclick", "registration", "vcontent", "vlead", "vregistration", "vsignup")

# Cleaned columns scored for completeness when choosing a survivor.
QUALITY_COLUMNS = (
    "site_id",
    "hardware",
    "osName",
    "model",
    "mm_dma",
    "utmtr",
    "fc_imp_chk",
    "fc_time_chk",
    "reg_time_ts",
)

# Tie-breakers after the completeness score, each ascending with NULLs last.
# The last four make the order total over the cleaned columns.
TIE_BREAKERS = (
    "reg_time_ts",
    "site_id",
    "hardware",
    "osName",
    "model",
    "mm_dma",
    "utmtr",
    "fc_imp_chk",
    "fc_time_chk",
    "reg_time",
)

CLEAN_IMPRESSION_COLUMNS = IMPRESSION_COLUMNS + ("reg_time_ts", "reg_date")
CLEAN_IMPRESSION_SCHEMA = T.StructType(
    list(IMPRESSION_SCHEMA.fields)
    + [
        T.StructField("reg_time_ts", T.TimestampType(), True),
        T.StructField("reg_date", T.DateType(), True),
    ]
)

# Mart name -> dimension column of the cleaned impressions.
MART_DEFINITIONS = {
    "mart_by_mm_dma": "mm_dma",
    "mart_by_site_id": "site_id",
    "mart_by_hardware": "hardware",
}

# Label of a run over every date.
ALL_SCOPE = "ALL"

# Scheduled range of the daily job (inclusive).
SCHEDULE_START = "2021-07-21"
SCHEDULE_END = "2021-08-09"

# Names of the landed raw tables' source stamps.
IMPRESSIONS_SOURCE_NAME = "impressions.csv"
EVENTS_SOURCE_NAME = "tag_events.csv"

"""Cleaning of raw impressions and tag events, one ``select`` each."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admarts import preset
from admarts.functions import (
    canonical_hardware,
    completeness_score,
    normalize_category,
    normalize_site,
    parse_time,
    plain_trim,
)


def clean_impressions(
    raw: DataFrame,
    hardware_classes: Mapping[str, str] = preset.HARDWARE_CLASSES,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Clean every impression row; drops no rows and leaves ``uid`` untouched.

    ``osName``, ``model`` and ``hardware`` are normalized (blank -> unknown),
    ``hardware`` is mapped to its device class, ``site_id`` loses one leading
    ``www.``, and ``reg_time`` is parsed into ``reg_time_ts`` and ``reg_date``.
    Columns named in ``keep`` (such as ``arrived_at``) are carried at the end.
    """
    ts, day = parse_time("reg_time")
    return raw.select(
        "reg_time",
        "uid",
        "fc_imp_chk",
        "fc_time_chk",
        "utmtr",
        "mm_dma",
        normalize_category("osName").alias("osName"),
        normalize_category("model").alias("model"),
        canonical_hardware("hardware", hardware_classes).alias("hardware"),
        normalize_site("site_id").alias("site_id"),
        ts.alias("reg_time_ts"),
        day.alias("reg_date"),
        *keep,
    )


def invalid_times(raw: DataFrame) -> DataFrame:
    """Raw rows whose display time is present but does not parse."""
    ts, _ = parse_time("reg_time")
    return raw.where(F.col("reg_time").isNotNull() & ts.isNull())


def clean_events(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trim the event ``uid`` (case kept) and trim and lower-case ``tag``."""
    return raw.select(
        plain_trim("uid").alias("uid"),
        F.lower(plain_trim("tag")).alias("tag"),
        *keep,
    )


def with_score(cleaned: DataFrame, columns=preset.QUALITY_COLUMNS) -> DataFrame:
    """Append ``_quality_score``: how many of ``columns`` are filled."""
    return cleaned.withColumn("_quality_score", completeness_score(columns))


def filter_process_date(cleaned: DataFrame, process_date: str | None) -> DataFrame:
    """Rows of one display date; ``None`` (every date) keeps all rows, NULL dates too."""
    if process_date is None:
        return cleaned
    return cleaned.where(F.col("reg_date") == F.lit(process_date).cast("date"))

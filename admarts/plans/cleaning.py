"""Cleaning jobs and value audits over the raw impressions and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admarts import preset
from admarts.functions import canonical_hardware, is_filled, normalize_category, normalize_site, parse_time
from admarts.operators.clean import invalid_times, with_score
from admarts.plans.inputs import cleaned_events, cleaned_impressions, raw_events, raw_impressions
from admarts.plans.sql import CLEAN_EVENTS_CTE, CLEAN_IMPRESSIONS_CTE, CLEAN_COLS, SCORE_SQL, filled

CLEAN_IMPRESSIONS_SQL = f"WITH {CLEAN_IMPRESSIONS_CTE} SELECT {CLEAN_COLS} FROM ci"
CLEAN_EVENTS_SQL = f"WITH {CLEAN_EVENTS_CTE} SELECT uid, tag FROM ce"
NORMALIZE_CATEGORY_SQL = """
SELECT
  CASE WHEN osName IS NULL OR trim(osName, ' ') = '' THEN 'unknown' ELSE lower(trim(osName, ' ')) END AS osName,
  CASE WHEN model IS NULL OR trim(model, ' ') = '' THEN 'unknown' ELSE lower(trim(model, ' ')) END AS model,
  CASE WHEN hardware IS NULL OR trim(hardware, ' ') = '' THEN 'unknown' ELSE lower(trim(hardware, ' ')) END AS hardware
FROM impressions"""
CANONICAL_HARDWARE_SQL = f"WITH {CLEAN_IMPRESSIONS_CTE} SELECT hardware_raw AS hardware, hardware AS device_class FROM ci"
NORMALIZE_SITE_SQL = r"""
SELECT site_id, regexp_replace(lower(trim(site_id, ' ')), '^www\.', '') AS site FROM impressions"""
PARSE_TIME_SQL = f"WITH {CLEAN_IMPRESSIONS_CTE} SELECT reg_time, reg_time_ts, reg_date FROM ci"
IS_FILLED_SQL = f"""
WITH {CLEAN_IMPRESSIONS_CTE}
SELECT model, {filled("model")} AS model_filled, mm_dma, {filled("mm_dma")} AS mm_dma_filled,
       site_id, {filled("site_id")} AS site_id_filled
FROM ci"""
COMPLETENESS_SCORE_SQL = f"WITH {CLEAN_IMPRESSIONS_CTE} SELECT {CLEAN_COLS}, CAST({SCORE_SQL} AS INTEGER) AS _quality_score FROM ci"
INVALID_TIME_QUARANTINE_SQL = """
SELECT * FROM impressions
WHERE reg_time IS NOT NULL
  AND NOT (regexp_full_match(reg_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           AND try_strptime(reg_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"""
HARDWARE_VALUE_MAP_SQL = f"""
WITH {CLEAN_IMPRESSIONS_CTE}
SELECT hardware_raw AS hardware, any_value(hardware) AS device_class, CAST(count(*) AS BIGINT) AS rows
FROM ci GROUP BY hardware_raw"""
SITE_VALUE_MAP_SQL = r"""
SELECT regexp_replace(lower(trim(site_id, ' ')), '^www\.', '') AS site,
       CAST(count(DISTINCT site_id) + max(CASE WHEN site_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS spellings,
       CAST(count(*) AS BIGINT) AS rows
FROM impressions GROUP BY 1"""
NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS {c}"
    for c in preset.IMPRESSION_COLUMNS + preset.DELIVERY_COLUMNS
) + " FROM impressions"
ROW_COUNTS_SQL = """
SELECT 'impressions' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM impressions
UNION ALL SELECT 'tag_events', CAST(count(*) AS BIGINT) FROM tag_events"""
LATE_ARRIVALS_SQL = f"""
WITH {CLEAN_IMPRESSIONS_CTE},
d AS (SELECT reg_date, epoch_us(arrived_at) - epoch_us(reg_time_ts) AS us FROM ci WHERE reg_date IS NOT NULL)
SELECT reg_date, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE us > 86400000000) AS BIGINT) AS late_rows,
       CAST(floor(max(us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY reg_date"""
CROSS_DAY_UIDS_SQL = f"""
WITH {CLEAN_IMPRESSIONS_CTE}
SELECT uid, min(reg_date) AS first_date, max(reg_date) AS last_date, CAST(count(DISTINCT reg_date) AS BIGINT) AS days
FROM ci WHERE uid IS NOT NULL AND reg_date IS NOT NULL
GROUP BY uid HAVING count(DISTINCT reg_date) >= 2"""


def clean_impressions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every impression row cleaned: categories, device class, host and display time."""
    return cleaned_impressions(spark, data_dir)


def clean_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag event row with trimmed uid and trimmed, lower-cased tag."""
    return cleaned_events(spark, data_dir)


def normalize_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three device category columns under the blank-to-unknown rule."""
    return raw_impressions(spark, data_dir).select(
        *[normalize_category(c).alias(c) for c in ("osName", "model", "hardware")]
    )


def canonical_hardware_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw hardware value beside its device class."""
    return raw_impressions(spark, data_dir).select(
        "hardware", canonical_hardware("hardware", preset.HARDWARE_CLASSES).alias("device_class")
    )


def normalize_site_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw site host beside its normalized form."""
    return raw_impressions(spark, data_dir).select("site_id", normalize_site("site_id").alias("site"))


def parse_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw display time beside its parsed timestamp and date."""
    ts, day = parse_time("reg_time")
    return raw_impressions(spark, data_dir).select("reg_time", ts.alias("reg_time_ts"), day.alias("reg_date"))


def is_filled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled flags of the cleaned model, market code and host."""
    ci = cleaned_impressions(spark, data_dir)
    return ci.select(
        "model",
        is_filled("model").alias("model_filled"),
        "mm_dma",
        is_filled("mm_dma").alias("mm_dma_filled"),
        "site_id",
        is_filled("site_id").alias("site_id_filled"),
    )


def completeness_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned impressions with their completeness score (0 to 9)."""
    return with_score(cleaned_impressions(spark, data_dir))


def invalid_time_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impression rows with a present but unparsable display time, all raw columns."""
    return invalid_times(raw_impressions(spark, data_dir))


def hardware_value_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw hardware spelling with its device class and row count."""
    counted = raw_impressions(spark, data_dir).groupBy("hardware").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        "hardware", canonical_hardware("hardware", preset.HARDWARE_CLASSES).alias("device_class"), "rows"
    )


def site_value_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized host: distinct raw spellings (NULL counts as one) and rows.

    Counted in two aggregation steps, (host, spelling) then host, so a hot
    host is pre-aggregated on the map side.
    """
    raw = raw_impressions(spark, data_dir)
    spellings = raw.groupBy(normalize_site("site_id").alias("site"), "site_id").agg(F.count(F.lit(1)).alias("n"))
    return spellings.groupBy("site").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("long").alias("rows")
    )


def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every raw impression column, in one row."""
    from admarts.operators.quality import null_profile

    return null_profile(raw_impressions(spark, data_dir))


def row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the two inputs."""
    imp = raw_impressions(spark, data_dir).agg(F.count(F.lit(1)).alias("rows"))
    ev = raw_events(spark, data_dir).agg(F.count(F.lit(1)).alias("rows"))
    return imp.select(F.lit("impressions").alias("table_name"), "rows").unionByName(
        ev.select(F.lit("tag_events").alias("table_name"), "rows")
    )


def late_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per display date: rows, rows arriving more than a day late, and the largest delay."""
    ci = cleaned_impressions(spark, data_dir, keep=("arrived_at",)).where(F.col("reg_date").isNotNull())
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("reg_time_ts")
    return (
        ci.select("reg_date", delay_us.alias("_us"))
        .groupBy("reg_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_us") > 86_400_000_000).cast("long").alias("late_rows"),
            F.floor(F.max("_us") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
        )
    )


def cross_day_uids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """uids with impressions on two or more display dates, with first and last date."""
    ci = cleaned_impressions(spark, data_dir).where(F.col("uid").isNotNull() & F.col("reg_date").isNotNull())
    per_day = ci.select("uid", "reg_date").distinct()
    return (
        per_day.groupBy("uid")
        .agg(F.min("reg_date").alias("first_date"), F.max("reg_date").alias("last_date"), F.count(F.lit(1)).alias("days"))
        .where(F.col("days") >= 2)
    )

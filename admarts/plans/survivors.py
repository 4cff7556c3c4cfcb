"""Deduplication jobs: survivors and losers in every scope."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admarts import preset
from admarts.operators.clean import filter_process_date
from admarts.operators.dedup import distinct_keys, losers, survivors
from admarts.operators.quality import duplicate_uids, run_stamp
from admarts.plans.inputs import EXAMPLE_DATE, cleaned_impressions, raw_impressions
from admarts.plans.sql import CLEAN_COLS, CLEAN_IMPRESSIONS_CTE, DAILY_RANKED_CTE, RANKED_CTE, RANK_ORDER_SQL, SCORE_SQL

DEDUP_SURVIVORS_SQL = f"WITH {CLEAN_IMPRESSIONS_CTE}, {RANKED_CTE} SELECT * FROM surv"
DEDUP_LOSERS_SQL = f"WITH {CLEAN_IMPRESSIONS_CTE}, {RANKED_CTE} SELECT * FROM ranked WHERE _dedup_rank > 1"
DAILY_DEDUP_LOSERS_SQL = (
    f"WITH {CLEAN_IMPRESSIONS_CTE}, {DAILY_RANKED_CTE.format(day=EXAMPLE_DATE)} "
    f"SELECT *, '{EXAMPLE_DATE}' AS process_date FROM dranked WHERE _dedup_rank > 1"
)
DUPLICATE_UIDS_SQL = (
    "SELECT uid, CAST(count(*) AS BIGINT) AS impression_count FROM impressions GROUP BY uid HAVING count(*) > 1"
)
DISTINCT_KEYS_SQL = "SELECT DISTINCT uid FROM impressions"
PROCESS_DATE_FILTER_SQL = f"WITH {CLEAN_IMPRESSIONS_CTE} SELECT {CLEAN_COLS} FROM ci WHERE reg_date = DATE '{EXAMPLE_DATE}'"
RUN_STAMP_SQL = f"""
WITH {CLEAN_IMPRESSIONS_CTE}
SELECT uid, CAST(count(*) AS BIGINT) AS impression_count, '{EXAMPLE_DATE}' AS process_date
FROM ci WHERE reg_date = DATE '{EXAMPLE_DATE}' GROUP BY uid HAVING count(*) > 1"""
BACKFILL_SURVIVORS_SQL = f"""
WITH {CLEAN_IMPRESSIONS_CTE},
scored AS (SELECT {CLEAN_COLS}, CAST({SCORE_SQL} AS INTEGER) AS _quality_score FROM ci
           WHERE reg_date BETWEEN DATE '{preset.SCHEDULE_START}' AND DATE '{preset.SCHEDULE_END}'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY reg_date, uid ORDER BY {RANK_ORDER_SQL}) AS rk FROM scored)
SELECT {CLEAN_COLS} FROM ranked WHERE rk = 1"""
PREVIEW_SQL = f"WITH {CLEAN_IMPRESSIONS_CTE}, {RANKED_CTE} SELECT * FROM surv ORDER BY uid ASC NULLS FIRST LIMIT 100"
SURVIVOR_SCOPE_CHANGES_SQL = f"""
WITH {CLEAN_IMPRESSIONS_CTE}, {RANKED_CTE},
days AS (SELECT uid, count(DISTINCT reg_date) AS n, min(reg_date) AS d FROM ci
         WHERE uid IS NOT NULL GROUP BY uid)
SELECT s.uid, s.reg_date AS all_scope_date, CAST(days.n AS BIGINT) AS daily_survivors
FROM surv s JOIN days ON s.uid = days.uid
WHERE days.n <> 1 OR s.reg_date IS NULL OR s.reg_date <> days.d"""


def in_schedule(cleaned: DataFrame, start: str = preset.SCHEDULE_START, end: str = preset.SCHEDULE_END) -> DataFrame:
    """Rows whose display date lies in the inclusive range (NULL dates excluded)."""
    return cleaned.where(F.col("reg_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def dedup_survivors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single most complete cleaned impression per uid over all dates."""
    return survivors(cleaned_impressions(spark, data_dir))


def dedup_losers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned impression that loses deduplication, with score and rank."""
    return losers(cleaned_impressions(spark, data_dir))


def daily_dedup_losers_job(spark: SparkSession, data_dir: str, day: str = EXAMPLE_DATE) -> DataFrame:
    """Losers among one date's rows only, labelled with that date."""
    scoped = filter_process_date(cleaned_impressions(spark, data_dir), day)
    return run_stamp(losers(scoped), day)


def duplicate_uids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """uids on two or more impression rows, with their row count."""
    return duplicate_uids(raw_impressions(spark, data_dir))


def distinct_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct impression uids as stored."""
    return distinct_keys(raw_impressions(spark, data_dir))


def process_date_filter_job(spark: SparkSession, data_dir: str, day: str = EXAMPLE_DATE) -> DataFrame:
    """Cleaned impression rows of one display date, before deduplication."""
    return filter_process_date(cleaned_impressions(spark, data_dir), day)


def run_stamp_job(spark: SparkSession, data_dir: str, day: str = EXAMPLE_DATE) -> DataFrame:
    """One date's duplicate-uid audit labelled with that date."""
    scoped = filter_process_date(cleaned_impressions(spark, data_dir), day)
    return run_stamp(duplicate_uids(scoped), day)


def backfill_survivors(cleaned: DataFrame, start: str = preset.SCHEDULE_START, end: str = preset.SCHEDULE_END) -> DataFrame:
    """Survivors per (reg_date, uid): each date deduplicated on its own."""
    return survivors(in_schedule(cleaned, start, end), keys=("reg_date", "uid"))


def backfill_survivors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivors of every scheduled date, as each daily run keeps them."""
    return backfill_survivors(cleaned_impressions(spark, data_dir))


def preview_job(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` survivors by uid (NULL first), for inspection."""
    return dedup_survivors_job(spark, data_dir).orderBy(F.col("uid").asc_nulls_first()).limit(n)


def survivor_scope_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """uids whose all-dates survivor differs from what daily runs keep.

    ``daily_survivors`` counts the distinct non-NULL dates of the uid; a row
    is reported when it is not 1, or the all-dates survivor's date is NULL or
    differs from that single date.
    """
    cleaned = cleaned_impressions(spark, data_dir).where(F.col("uid").isNotNull())
    best = survivors(cleaned).select("uid", F.col("reg_date").alias("all_scope_date"))
    days = (
        cleaned.where(F.col("reg_date").isNotNull())
        .select("uid", "reg_date")
        .distinct()
        .groupBy("uid")
        .agg(F.count(F.lit(1)).alias("daily_survivors"), F.min("reg_date").alias("_only"))
    )
    joined = best.join(days, "uid", "left").withColumn(
        "daily_survivors", F.coalesce(F.col("daily_survivors"), F.lit(0)).cast("long")
    )
    return joined.where(
        (F.col("daily_survivors") != 1)
        | F.col("all_scope_date").isNull()
        | (F.col("all_scope_date") != F.col("_only"))
    ).select("uid", "all_scope_date", "daily_survivors")

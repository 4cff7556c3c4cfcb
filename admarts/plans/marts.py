"""Mart jobs: attribution, per-dimension daily marts and their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admarts import preset
from admarts.operators.clean import filter_process_date
from admarts.operators.dedup import survivors
from admarts.operators.events import COUNT, count_events
from admarts.operators.marts import (
    attribute_events,
    attribute_pairs,
    build_all_marts_long,
    build_mart,
    impression_counts,
    published_order,
    zero_filled,
)
from admarts.operators.quality import duplicate_event_pairs, orphan_events, run_stamp
from admarts.plans.inputs import EXAMPLE_DATE, cleaned_events, cleaned_impressions, raw_impressions
from admarts.plans.sql import (
    CLEAN_EVENTS_CTE,
    CLEAN_IMPRESSIONS_CTE,
    DAILY_RANKED_CTE,
    MART_TAGS,
    RANK_ORDER_SQL,
    RANKED_CTE,
    SCORE_SQL,
    TAG_COUNT_SQL,
    mart_sql,
)
from admarts.plans.survivors import backfill_survivors
from admarts.session import work_dir
from admarts.sources.storage import read_parquet, save_table

_BASE = f"WITH {CLEAN_IMPRESSIONS_CTE}, {CLEAN_EVENTS_CTE}, {RANKED_CTE}"
_DAILY_BASE = f"WITH {CLEAN_IMPRESSIONS_CTE}, {CLEAN_EVENTS_CTE}, {DAILY_RANKED_CTE.format(day=EXAMPLE_DATE)}"

MART_BY_HARDWARE_SQL = _BASE + mart_sql("surv", "hardware")
MART_BY_SITE_ID_SQL = _BASE + mart_sql("surv", "site_id")
MART_BY_MM_DMA_SQL = _BASE + mart_sql("surv", "mm_dma")
MART_BY_OS_NAME_SQL = _BASE + mart_sql("surv", "osName")
DAILY_MART_BY_HARDWARE_SQL = _DAILY_BASE + mart_sql("dsurv", "hardware")
SORTED_OUTPUT_SQL = MART_BY_HARDWARE_SQL + " ORDER BY 1 ASC NULLS FIRST, 2 ASC NULLS FIRST"
ALL_MARTS_SQL = _BASE + f"""
, pu AS (SELECT e.uid, {TAG_COUNT_SQL} FROM ce e WHERE e.uid IS NOT NULL GROUP BY e.uid),
  x AS (SELECT uid, reg_date, 'mart_by_mm_dma' AS mart_name, CAST(mm_dma AS VARCHAR) AS dimension_value FROM surv
        UNION ALL SELECT uid, reg_date, 'mart_by_site_id', site_id FROM surv
        UNION ALL SELECT uid, reg_date, 'mart_by_hardware', hardware FROM surv)
SELECT x.mart_name, x.reg_date, x.dimension_value, CAST(count(x.uid) AS BIGINT) AS impression_count,
  {", ".join(f"CAST(coalesce(sum(pu.{t}), 0) AS BIGINT) AS {t}" for t in MART_TAGS.split(", "))}
FROM x LEFT JOIN pu ON x.uid = pu.uid
GROUP BY x.mart_name, x.reg_date, x.dimension_value"""
ATTRIBUTE_EVENTS_SQL = _BASE + " SELECT e.uid, e.tag, s.reg_date FROM ce e JOIN surv s ON e.uid = s.uid"
ENRICH_EVENTS_SQL = _BASE + " SELECT e.uid, e.tag, s.reg_date, s.hardware FROM ce e JOIN surv s ON e.uid = s.uid"
ORPHAN_EVENTS_SQL = (
    f"WITH {CLEAN_EVENTS_CTE} SELECT uid, tag FROM ce "
    "WHERE uid IS NULL OR uid NOT IN (SELECT uid FROM impressions WHERE uid IS NOT NULL)"
)
DUPLICATE_EVENT_PAIRS_SQL = (
    f"WITH {CLEAN_EVENTS_CTE} SELECT uid, tag, CAST(count(*) AS BIGINT) AS event_count "
    "FROM ce GROUP BY uid, tag HAVING count(*) > 1"
)
DAILY_DUPLICATE_EVENT_PAIRS_SQL = (
    _DAILY_BASE + " SELECT e.uid, e.tag, CAST(count(*) AS BIGINT) AS event_count, "
    f"'{EXAMPLE_DATE}' AS process_date FROM ce e JOIN dsurv s ON e.uid = s.uid "
    "GROUP BY e.uid, e.tag HAVING count(*) > 1"
)
DAILY_ATTRIBUTED_EVENTS_SQL = _DAILY_BASE + " SELECT e.uid, e.tag, s.reg_date FROM ce e JOIN dsurv s ON e.uid = s.uid"
ATTRIBUTION_SUMMARY_SQL = _BASE + f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM tag_events) AS events,
       (SELECT CAST(count(*) AS BIGINT) FROM ce e JOIN surv s ON e.uid = s.uid) AS attributed,
       (SELECT CAST(count(*) AS BIGINT) FROM ce WHERE uid IS NULL
           OR uid NOT IN (SELECT uid FROM impressions WHERE uid IS NOT NULL)) AS orphans,
       (SELECT CAST(count(*) AS BIGINT) FROM ce e JOIN surv s ON e.uid = s.uid
           WHERE e.tag IN ('fclick','registration','vcontent','vlead','vregistration','vsignup')) AS counted_tags"""
IMPRESSION_COUNTS_SQL = (
    _BASE + " SELECT reg_date, hardware, CAST(count(uid) AS BIGINT) AS impression_count FROM surv GROUP BY 1, 2"
)
TAG_PIVOT_SQL = _BASE + f"""
SELECT s.reg_date, s.hardware, {TAG_COUNT_SQL}
FROM ce e JOIN surv s ON e.uid = s.uid GROUP BY 1, 2"""
ZERO_FILLED_JOIN_SQL = _BASE + f"""
, pu AS (SELECT e.uid, {TAG_COUNT_SQL} FROM ce e WHERE e.uid IS NOT NULL GROUP BY e.uid)
SELECT s.uid, s.reg_date, {", ".join(f"CAST(coalesce(pu.{t}, 0) AS BIGINT) AS {t}" for t in MART_TAGS.split(", "))}
FROM surv s LEFT JOIN pu ON s.uid = pu.uid"""
BACKFILL_MARTS_SQL = (
    f"""WITH {CLEAN_IMPRESSIONS_CTE}, {CLEAN_EVENTS_CTE},
    bscored AS (SELECT *, CAST({SCORE_SQL} AS INTEGER) AS _quality_score FROM ci
                WHERE reg_date BETWEEN DATE '{preset.SCHEDULE_START}' AND DATE '{preset.SCHEDULE_END}'),
    bsurv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reg_date, uid ORDER BY {RANK_ORDER_SQL}) AS rk
                             FROM bscored) WHERE rk = 1)"""
    + mart_sql("bsurv", "site_id")
)
MART_RECONCILIATION_SQL = _BASE + f"""
, pu AS (SELECT e.uid, {TAG_COUNT_SQL} FROM ce e WHERE e.uid IS NOT NULL GROUP BY e.uid),
  d AS (SELECT s.reg_date, count(s.uid) AS i,
               sum(coalesce(pu.fclick,0)+coalesce(pu.registration,0)+coalesce(pu.vcontent,0)
                   +coalesce(pu.vlead,0)+coalesce(pu.vregistration,0)+coalesce(pu.vsignup,0)) AS e
        FROM surv s LEFT JOIN pu ON s.uid = pu.uid GROUP BY s.reg_date)
SELECT reg_date, CAST(i AS BIGINT) AS impressions, CAST(e AS BIGINT) AS events, true AS agree FROM d"""


def _survivors(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    return survivors(filter_process_date(cleaned_impressions(spark, data_dir), day))


def mart_job(spark: SparkSession, data_dir: str, dimension: str, day: str | None = None) -> DataFrame:
    """A daily mart for one dimension over the survivors of a scope."""
    return build_mart(_survivors(spark, data_dir, day), cleaned_events(spark, data_dir), dimension)


def mart_by_hardware_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surviving impressions and the six tag counts per display date and device class."""
    return mart_job(spark, data_dir, "hardware")


def mart_by_site_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mart per normalized site host, all dates."""
    return mart_job(spark, data_dir, "site_id")


def mart_by_mm_dma_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mart per market area code, all dates (NULL stays NULL)."""
    return mart_job(spark, data_dir, "mm_dma")


def mart_by_os_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mart per cleaned operating system name, all dates."""
    return mart_job(spark, data_dir, "osName")


def daily_mart_by_hardware_job(spark: SparkSession, data_dir: str, day: str = EXAMPLE_DATE) -> DataFrame:
    """The hardware mart as the daily run for one date computes it."""
    return mart_job(spark, data_dir, "hardware", day)


def all_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three configured marts from one shared join, as one long table."""
    return build_all_marts_long(_survivors(spark, data_dir), cleaned_events(spark, data_dir))


def sorted_output_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hardware mart in its published order."""
    return published_order(mart_by_hardware_job(spark, data_dir), "hardware")


def attribute_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned event of a surviving impression's uid, with its display date."""
    return attribute_events(cleaned_events(spark, data_dir), _survivors(spark, data_dir))


def enrich_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed events with the survivor's display date and device class."""
    return attribute_events(cleaned_events(spark, data_dir), _survivors(spark, data_dir), extra=("hardware",))


def orphan_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned events whose uid equals no raw impression uid."""
    return orphan_events(cleaned_events(spark, data_dir), raw_impressions(spark, data_dir))


def duplicate_event_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(uid, tag) pairs fired two or more times over all cleaned events."""
    return duplicate_event_pairs(cleaned_events(spark, data_dir))


def daily_attributed_events_job(spark: SparkSession, data_dir: str, day: str = EXAMPLE_DATE) -> DataFrame:
    """Events attributed to one date's survivors, stored as silver events by date and read back."""
    path = work_dir(spark, "daily-events") + "/events_clean"
    attributed = attribute_events(cleaned_events(spark, data_dir), _survivors(spark, data_dir, day))
    save_table(attributed, path, ["reg_date"])
    return read_parquet(spark, path, attributed.schema)


def daily_duplicate_event_pairs_job(spark: SparkSession, data_dir: str, day: str = EXAMPLE_DATE) -> DataFrame:
    """Repeated (uid, tag) pairs among one date's attributed events, labelled."""
    attributed = attribute_pairs(count_events(cleaned_events(spark, data_dir)), _survivors(spark, data_dir, day))
    return run_stamp(attributed.where(F.col(COUNT) > 1).select("uid", "tag", COUNT), day)


def attribution_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: all events, attributed, orphans, attributed with a counted tag."""
    pairs = count_events(cleaned_events(spark, data_dir))
    kept = _survivors(spark, data_dir).where(F.col("uid").isNotNull()).select("uid", F.lit(True).alias("known"))
    # A user without a survivor has no impression at all.
    flagged = pairs.join(kept, "uid", "left")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col(COUNT))), F.lit(0)).cast("long")
    known = F.col("known").isNotNull()
    return flagged.agg(
        total(F.lit(True)).alias("events"),
        total(known).alias("attributed"),
        total(~known).alias("orphans"),
        total(known & F.col("tag").isin(*preset.TAGS)).alias("counted_tags"),
    )


def impression_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivors with a non-NULL uid per display date and device class."""
    return impression_counts(_survivors(spark, data_dir), "hardware")


def tag_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed events of each counted tag per display date and device class.

    Groups appear when they hold at least one attributed event of any tag.
    Events are counted per uid first (all tags and each counted tag), so the
    join to the survivors is one row per uid on each side.
    """
    events = cleaned_events(spark, data_dir).where(F.col("uid").isNotNull())
    per_uid = events.groupBy("uid").agg(
        F.count(F.lit(1)).alias("_any"), *[F.count_if(F.col("tag") == t).alias(t) for t in preset.TAGS]
    )
    surv = _survivors(spark, data_dir).select("uid", "reg_date", "hardware")
    joined = surv.join(per_uid, "uid", "inner")
    return (
        joined.groupBy("reg_date", "hardware")
        .agg(F.sum("_any").alias("_any"), *[F.sum(t).cast("long").alias(t) for t in preset.TAGS])
        .where(F.col("_any") > 0)
        .drop("_any")
    )


def zero_filled_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every survivor with its six tag counts, zeros when it has no events."""
    return zero_filled(_survivors(spark, data_dir), cleaned_events(spark, data_dir))


def backfill_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site mart of every scheduled date, each date deduplicated on its own."""
    return build_mart(backfill_survivors(cleaned_impressions(spark, data_dir)), cleaned_events(spark, data_dir), "site_id")


def mart_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per display date: impression and event totals of the hardware mart, and
    whether the market and site marts give the same totals."""
    long = build_all_marts_long(_survivors(spark, data_dir), cleaned_events(spark, data_dir))
    per = long.groupBy("reg_date", "mart_name").agg(
        F.sum("impression_count").cast("long").alias("impressions"),
        F.sum(sum(F.col(t) for t in preset.TAGS)).cast("long").alias("events"),
    )
    totals = per.groupBy("reg_date").agg(
        F.max(F.when(F.col("mart_name") == "mart_by_hardware", F.col("impressions"))).alias("impressions"),
        F.max(F.when(F.col("mart_name") == "mart_by_hardware", F.col("events"))).alias("events"),
        F.count_if(F.col("mart_name") == "mart_by_hardware").alias("_hw"),
        (F.count_distinct("impressions", "events") == 1).alias("_same"),
        (F.count(F.lit(1)) == len(preset.MART_DEFINITIONS)).alias("_all"),
    )
    return totals.where(F.col("_hw") > 0).select(
        "reg_date", "impressions", "events", (F.col("_same") & F.col("_all")).alias("agree")
    )

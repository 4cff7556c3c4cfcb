"""Monitoring jobs: approximate volumes, late deliveries and incremental refresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admarts import preset
from admarts.operators.dedup import rank_order, survivors
from admarts.operators.sketches import approx_distinct, heavy_hitters
from admarts.plans.inputs import RUN_REQUESTS, cleaned_impressions, raw_events, raw_impressions, read_table
from admarts.plans.runs import Layout, Scope, backfill, mart_schema, run_job
from admarts.plans.scheduled import request_scopes
from admarts.plans.sql import CLEAN_IMPRESSIONS_CTE
from admarts.plans.survivors import in_schedule
from admarts.operators.clean import clean_events, clean_impressions, with_score
from admarts.session import work_dir
from admarts.sources.storage import read_parquet

# Arrival cut-off of the first pass of the incremental refresh (UTC).
REFRESH_CUTOFF = "2021-08-05 00:00:00"

APPROX_DAILY_UNIQUE_UIDS_SQL = f"""
WITH {CLEAN_IMPRESSIONS_CTE}
SELECT reg_date, CAST(count(DISTINCT uid) AS DOUBLE) AS unique_uids
FROM ci WHERE uid IS NOT NULL AND reg_date IS NOT NULL GROUP BY reg_date"""


def approx_daily_unique_uids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per display date (HyperLogLog++, about 1% error)."""
    ci = cleaned_impressions(spark, data_dir).where(F.col("uid").isNotNull() & F.col("reg_date").isNotNull())
    return approx_distinct(ci, "reg_date", "uid").withColumnRenamed("estimate", "unique_uids")


def approx_site_heavy_hitters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts carrying at least 1% of impression rows, with count-min estimates."""
    return heavy_hitters(cleaned_impressions(spark, data_dir), "site_id", share=0.01)


def first_runs(requests: DataFrame) -> DataFrame:
    """When each date was first run: ``reg_date`` and ``run_at``, the time of its earliest valid request."""
    scoped = request_scopes(requests).join(requests.select("request_id", "requested_at"), "request_id")
    dated = scoped.where(F.col("valid") & (F.col("scope") != preset.ALL_SCOPE))
    return dated.groupBy(F.col("scope").cast("date").alias("reg_date")).agg(F.min("requested_at").alias("run_at"))


def first_run_since(arrived_at: str, runs: DataFrame) -> Column:
    """The first run that could see a row, in microseconds; NULL if none came after it.

    There are as many runs as scheduled dates, a few hundred at most.
    """
    times = runs.agg(F.sort_array(F.collect_set(F.unix_micros("run_at")))).first()[0]
    return F.get(F.filter(F.array(*[F.lit(t) for t in times]).cast("array<bigint>"), lambda t: t >= F.unix_micros(arrived_at)), F.lit(0))


def rerun_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates whose first scheduled run missed impressions or events that arrived later.

    The run time of a date is the earliest valid request for it.  Late
    impressions: rows of that date arriving after it.  Late events: cleaned
    events arriving after it whose uid survives on that date.
    """
    run_times = first_runs(read_table(spark, data_dir, RUN_REQUESTS))
    ci = cleaned_impressions(spark, data_dir, keep=("arrived_at",))
    late_imp = (
        ci.join(run_times, "reg_date")
        .where(F.col("arrived_at") > F.col("run_at"))
        .groupBy("reg_date")
        .agg(F.count(F.lit(1)).alias("late_impressions"))
    )
    daily = survivors(ci.join(run_times.select("reg_date"), "reg_date", "left_semi"), keys=("reg_date", "uid"))
    events = clean_events(raw_events(spark, data_dir), keep=("arrived_at",))
    counted = events.groupBy("uid", first_run_since("arrived_at", run_times).alias("seen")).agg(F.count(F.lit(1)).alias("events"))
    attributed = counted.join(daily.where(F.col("uid").isNotNull()).select("uid", "reg_date"), "uid").join(run_times, "reg_date")
    missed = F.col("seen").isNull() | (F.col("seen") > F.unix_micros("run_at"))
    late_ev = attributed.where(missed).groupBy("reg_date").agg(F.sum("events").alias("late_events"))
    both = late_imp.join(late_ev, "reg_date", "full")
    return both.select(
        F.col("reg_date").alias("process_date"),
        F.coalesce("late_impressions", F.lit(0)).cast("long").alias("late_impressions"),
        F.coalesce("late_events", F.lit(0)).cast("long").alias("late_events"),
    ).where((F.col("late_impressions") > 0) | (F.col("late_events") > 0))


def changed_dates(impressions: DataFrame, events: DataFrame, cutoff: Column, start: str, end: str) -> list[str]:
    """Scheduled dates whose survivors or attributed events change with the rows that arrived from ``cutoff`` on.

    One aggregation gives each user's best row of a date with and without
    them.  A late row that ranks behind, such as an exact copy, changes nothing.
    """
    early = F.col("arrived_at") < cutoff
    scored = with_score(in_schedule(clean_impressions(impressions, keep=("arrived_at",)), start, end))
    best = scored.groupBy("reg_date", "uid").agg(F.min(rank_order()).alias("now"), F.min(F.when(early, rank_order())).alias("then"))
    fired = clean_events(events, keep=("arrived_at",)).where(~early & F.col("uid").isNotNull()).select("uid", F.lit(True).alias("fired")).distinct()
    changed = best.join(fired, "uid", "left").where(F.col("fired") | ~F.col("now").eqNullSafe(F.col("then")))
    return sorted(r[0].isoformat() for r in changed.select("reg_date").distinct().collect())


def incremental_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from rows arrived before the cut-off, then rebuild only the dates later rows change."""
    layout = Layout(work_dir(spark, "incremental"))
    imp, ev = raw_impressions(spark, data_dir), raw_events(spark, data_dir)
    cutoff = F.to_timestamp(F.lit(REFRESH_CUTOFF + "+00:00"), "yyyy-MM-dd HH:mm:ssxxx")
    early_imp, early_ev = imp.where(F.col("arrived_at") < cutoff), ev.where(F.col("arrived_at") < cutoff)
    backfill(spark, layout, early_imp, early_ev, preset.SCHEDULE_START, preset.SCHEDULE_END)
    dates = changed_dates(imp, ev, cutoff, preset.SCHEDULE_START, preset.SCHEDULE_END)
    if dates:
        run_job(spark, layout, imp, ev, Scope(tuple(dates)), refresh=True)
    mart = read_parquet(spark, layout.gold("mart_by_site_id"), mart_schema("site_id"))
    return mart.select("reg_date", "site_id", "impression_count", *preset.TAGS)

"""Every job with its own SQL statement, compared with DuckDB over the same small tables."""

import datetime as dt
import math

import duckdb
import pytest

from admarts.plans import cleaning, inspection, landing, marts, monitoring, reliability, reports, samples, scheduled, survivors
from admarts.streaming import jobs as streams

CASES = {
    "clean_impressions": (cleaning.clean_impressions_job, cleaning.CLEAN_IMPRESSIONS_SQL),
    "clean_events": (cleaning.clean_events_job, cleaning.CLEAN_EVENTS_SQL),
    "canonical_hardware": (cleaning.canonical_hardware_job, cleaning.CANONICAL_HARDWARE_SQL),
    "normalize_site": (cleaning.normalize_site_job, cleaning.NORMALIZE_SITE_SQL),
    "parse_time": (cleaning.parse_time_job, cleaning.PARSE_TIME_SQL),
    "completeness_score": (cleaning.completeness_score_job, cleaning.COMPLETENESS_SCORE_SQL),
    "hardware_value_map": (cleaning.hardware_value_map_job, cleaning.HARDWARE_VALUE_MAP_SQL),
    "site_value_map": (cleaning.site_value_map_job, cleaning.SITE_VALUE_MAP_SQL),
    "null_profile": (cleaning.null_profile_job, cleaning.NULL_PROFILE_SQL),
    "late_arrivals": (cleaning.late_arrivals_job, cleaning.LATE_ARRIVALS_SQL),
    "cross_day_uids": (cleaning.cross_day_uids_job, cleaning.CROSS_DAY_UIDS_SQL),
    "dedup_survivors": (survivors.dedup_survivors_job, survivors.DEDUP_SURVIVORS_SQL),
    "dedup_losers": (survivors.dedup_losers_job, survivors.DEDUP_LOSERS_SQL),
    "daily_dedup_losers": (survivors.daily_dedup_losers_job, survivors.DAILY_DEDUP_LOSERS_SQL),
    "backfill_survivors": (survivors.backfill_survivors_job, survivors.BACKFILL_SURVIVORS_SQL),
    "survivor_scope_changes": (survivors.survivor_scope_changes_job, survivors.SURVIVOR_SCOPE_CHANGES_SQL),
    "mart_by_hardware": (marts.mart_by_hardware_job, marts.MART_BY_HARDWARE_SQL),
    "mart_by_site_id": (marts.mart_by_site_id_job, marts.MART_BY_SITE_ID_SQL),
    "mart_by_mm_dma": (marts.mart_by_mm_dma_job, marts.MART_BY_MM_DMA_SQL),
    "all_marts": (marts.all_marts_job, marts.ALL_MARTS_SQL),
    "attribute_events": (marts.attribute_events_job, marts.ATTRIBUTE_EVENTS_SQL),
    "orphan_events": (marts.orphan_events_job, marts.ORPHAN_EVENTS_SQL),
    "attribution_summary": (marts.attribution_summary_job, marts.ATTRIBUTION_SUMMARY_SQL),
    "tag_pivot": (marts.tag_pivot_job, marts.TAG_PIVOT_SQL),
    "zero_filled_join": (marts.zero_filled_join_job, marts.ZERO_FILLED_JOIN_SQL),
    "backfill_marts": (marts.backfill_marts_job, marts.BACKFILL_MARTS_SQL),
    "daily_duplicate_event_pairs": (marts.daily_duplicate_event_pairs_job, marts.DAILY_DUPLICATE_EVENT_PAIRS_SQL),
    "mart_cube": (reports.mart_cube_job, reports.MART_CUBE_SQL),
    "site_daily_trend": (reports.site_daily_trend_job, reports.SITE_DAILY_TREND_SQL),
    "orphan_causes": (reports.orphan_causes_job, reports.ORPHAN_CAUSES_SQL),
    "mart_restatements": (reports.mart_restatements_job, reports.MART_RESTATEMENTS_SQL),
    "mart_maturity": (reliability.mart_maturity_job, reliability.MART_MATURITY_SQL),
    "single_user_figures": (reliability.single_user_figures_job, reliability.SINGLE_USER_FIGURES_SQL),
    "shareable_sample": (samples.shareable_sample_job, samples.SHAREABLE_SAMPLE_SQL),
    "stored_tables_profile": (inspection.stored_tables_profile_job, inspection.STORED_TABLES_PROFILE_SQL),
    "enrich_events": (marts.enrich_events_job, marts.ENRICH_EVENTS_SQL),
    "daily_attributed_events": (marts.daily_attributed_events_job, marts.DAILY_ATTRIBUTED_EVENTS_SQL),
    "csv_scan": (landing.csv_scan_job, landing.CSV_SCAN_SQL),
    "header_validation": (landing.header_validation_job, landing.HEADER_VALIDATION_SQL),
    "required_columns": (landing.required_columns_job, landing.REQUIRED_COLUMNS_SQL),
    "landing_file_summary": (landing.landing_file_summary_job, landing.LANDING_FILE_SUMMARY_SQL),
    "request_validation": (scheduled.request_validation_job, scheduled.REQUEST_VALIDATION_SQL),
    "all_dates_run": (scheduled.all_dates_run_job, scheduled.ALL_DATES_RUN_SQL),
    "backfill": (scheduled.backfill_job, scheduled.BACKFILL_SQL),
    "stream_hardware_mart": (streams.stream_hardware_mart_job, marts.MART_BY_HARDWARE_SQL),
    "stream_orphan_events": (streams.stream_orphan_events_job, marts.ORPHAN_EVENTS_SQL),
    "stream_arrival_counts": (streams.stream_arrival_counts_job, streams.STREAM_ARRIVAL_COUNTS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _canon(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ("impressions", "tag_events", "landing_lines", "run_requests"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_root}/odd/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, duck, data_root, name):
    job, sql = CASES[name]
    df = job(spark, f"{data_root}/odd")
    ref = duck.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in ref.columns]
    assert _canon(df.collect()) == _canon(ref.fetchall())


def test_approximations_within_bounds(spark, duck, data_root):
    exact = dict(duck.sql(monitoring.APPROX_DAILY_UNIQUE_UIDS_SQL).fetchall())
    got = {r[0]: r[1] for r in monitoring.approx_daily_unique_uids_job(spark, f"{data_root}/odd").collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    counts = dict(duck.sql(
        cleaning.CLEAN_IMPRESSIONS_SQL.replace("SELECT reg_time, uid,", "SELECT reg_time, uid,", 1)
        .join(["SELECT site_id, count(*) FROM (", ") WHERE site_id IS NOT NULL GROUP BY site_id"])
    ).fetchall())
    n = sum(counts.values())
    listed = {r[0]: r[1] for r in monitoring.approx_site_heavy_hitters_job(spark, f"{data_root}/odd").collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(listed)
    assert all(counts[s] >= 0.009 * n and abs(listed[s] - counts[s]) <= 0.001 * n for s in listed)

"""Jobs that run the scheduled job and read back what it stores.

Each job writes under a new folder in the session's shared folder
(``spark.checkpoint.dir``) and returns what it reads back from there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admarts import preset
from admarts.operators.clean import clean_events, clean_impressions, invalid_times
from admarts.operators.dedup import survivors
from admarts.operators.marts import build_mart
from admarts.operators.quality import duplicate_uids, run_stamp
from admarts.plans.inputs import (
    EXAMPLE_DATE,
    RUN_REQUESTS,
    cleaned_events,
    cleaned_impressions,
    raw_events,
    raw_impressions,
    read_table,
)
from admarts.plans.runs import (
    Layout,
    MalformedTimes,
    RunStopped,
    Scope,
    add_ingest_metadata,
    backfill,
    completed_labels,
    daily_run,
    date_range,
    land_raw,
    mart_schema,
    run_job,
    stored_metrics,
    validate_process_date,
    SILVER_EVENTS_SCHEMA,
    SILVER_IMPRESSIONS_SCHEMA,
)
from admarts.functions import parse_date_text, parse_time
from admarts.session import work_dir
from admarts.sources import landing
from admarts.sources.storage import export_csv, read_csv_text, read_parquet, replace_partitions, save_table


from admarts.plans.cleaning import CLEAN_IMPRESSIONS_SQL
from admarts.plans.marts import MART_BY_HARDWARE_SQL
from admarts.plans.sql import CLEAN_IMPRESSIONS_CTE, run_metrics_sql
from admarts.plans.survivors import DEDUP_SURVIVORS_SQL

RUN_METRICS_SQL = run_metrics_sql(None)
ALL_DATES_RUN_SQL = RUN_METRICS_SQL
DAILY_RUN_SQL = run_metrics_sql([EXAMPLE_DATE])
RESTART_AFTER_STOP_SQL = DAILY_RUN_SQL
STRICT_ALL_DATES_RUN_SQL = f"""
WITH impressions AS (
  SELECT * FROM impressions
  WHERE reg_time IS NULL OR (regexp_full_match(reg_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                             AND try_strptime(reg_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL))
SELECT * FROM ({RUN_METRICS_SQL})"""
BACKFILL_SQL = run_metrics_sql(date_range(preset.SCHEDULE_START, preset.SCHEDULE_END))
REQUEST_VALIDATION_SQL = """
SELECT request_id, process_date,
       CASE WHEN process_date IS NULL THEN 'ALL'
            WHEN regexp_full_match(process_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND try_strptime(process_date, '%Y-%m-%d') IS NOT NULL THEN process_date END AS scope,
       (process_date IS NULL OR (regexp_full_match(process_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND try_strptime(process_date, '%Y-%m-%d') IS NOT NULL)) AS valid
FROM run_requests"""


_REQUESTED_DATES = f"""SELECT DISTINCT scope AS lab FROM ({REQUEST_VALIDATION_SQL}) WHERE valid AND scope <> 'ALL'"""
RUN_REQUEST_REPLAY_SQL = f"""
SELECT * FROM ({run_metrics_sql(None)})
WHERE EXISTS (SELECT 1 FROM run_requests WHERE process_date IS NULL)
UNION ALL
SELECT * FROM ({run_metrics_sql(None, _REQUESTED_DATES)})"""
_CLEAN_TEXT = (
    "reg_time, uid, CAST(fc_imp_chk AS VARCHAR) AS fc_imp_chk, CAST(fc_time_chk AS VARCHAR) AS fc_time_chk, "
    "CAST(utmtr AS VARCHAR) AS utmtr, CAST(mm_dma AS VARCHAR) AS mm_dma, osName, model, hardware, site_id, "
    "strftime(reg_time_ts, '%Y-%m-%d %H:%M:%S') AS reg_time_ts, strftime(reg_date, '%Y-%m-%d') AS reg_date"
)
PARQUET_SINK_SQL = CLEAN_IMPRESSIONS_SQL
PARQUET_SCAN_SQL = DEDUP_SURVIVORS_SQL
SILVER_CSV_EXPORT_SQL = f"SELECT {_CLEAN_TEXT} FROM ({DEDUP_SURVIVORS_SQL})"
MARTS_SINK_SQL = (
    "SELECT hardware, impression_count, fclick, registration, vcontent, vlead, vregistration, vsignup, reg_date "
    f"FROM ({MART_BY_HARDWARE_SQL})"
)
CSV_EXPORT_SQL = (
    "SELECT strftime(reg_date, '%Y-%m-%d') AS reg_date, hardware, "
    + ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in ("impression_count",) + preset.TAGS)
    + f" FROM ({MART_BY_HARDWARE_SQL})"
)
PARTITION_OVERWRITE_SQL = f"""
WITH {CLEAN_IMPRESSIONS_CTE}
SELECT uid, CAST(count(*) AS BIGINT) AS impression_count, '2021-07-27' AS process_date
FROM ci WHERE reg_date = DATE '2021-07-27' GROUP BY uid HAVING count(*) > 1"""


def _layout(spark: SparkSession, name: str) -> Layout:
    return Layout(work_dir(spark, name))


def daily_run_job(spark: SparkSession, data_dir: str, day: str = EXAMPLE_DATE) -> DataFrame:
    """The scheduled job for one process date; returns its run metrics."""
    return daily_run(spark, _layout(spark, "daily"), raw_impressions(spark, data_dir), raw_events(spark, data_dir), day)


def all_dates_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job over every date at once under the label ALL; returns its run metrics."""
    return daily_run(spark, _layout(spark, "all"), raw_impressions(spark, data_dir), raw_events(spark, data_dir), None)


def run_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen run metrics of the ALL scope, as the run stores them."""
    return all_dates_run_job(spark, data_dir)


def backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scheduled date as its own daily run, in one pass; 15 metrics per date."""
    return backfill(
        spark,
        _layout(spark, "backfill"),
        raw_impressions(spark, data_dir),
        raw_events(spark, data_dir),
        preset.SCHEDULE_START,
        preset.SCHEDULE_END,
    )


def restart_after_stop_job(spark: SparkSession, data_dir: str, day: str = EXAMPLE_DATE, stop_after: int = 4) -> DataFrame:
    """A daily run stopped part-way, detected by its missing metrics and rerun."""
    layout = _layout(spark, "restart")
    imp, ev = raw_impressions(spark, data_dir), raw_events(spark, data_dir)
    try:
        daily_run(spark, layout, imp, ev, day, stop_after=stop_after)
    except RunStopped:
        pass
    if day not in completed_labels(spark, layout):
        daily_run(spark, layout, imp, ev, day)
    return stored_metrics(spark, layout, [day])


def request_scopes(requests: DataFrame) -> DataFrame:
    """Each run request with its scope ('ALL', a real yyyy-MM-dd date, or NULL) and validity."""
    pd_col = F.col("process_date")
    scope = F.when(pd_col.isNull(), F.lit(preset.ALL_SCOPE)).when(parse_date_text(pd_col).isNotNull(), pd_col)
    return requests.select("request_id", "process_date", scope.alias("scope"), scope.isNotNull().alias("valid"))


def request_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every requested process date before any run starts."""
    return request_scopes(read_table(spark, data_dir, RUN_REQUESTS))


def replay_requests(spark: SparkSession, layout: Layout, impressions: DataFrame, events: DataFrame, requests: DataFrame) -> DataFrame:
    """Serve run requests in ``requested_at`` order (ties by id) and return the stored metrics.

    Invalid requests are rejected before any write.  Consecutive dated
    requests without a refresh are served together as one multi-date run,
    which stores exactly what the separate daily runs would.  Completed
    requests are recorded in ``quality/run_log`` after their metrics, so a
    replay after a stop resumes with the first request not recorded.
    """
    scoped = request_scopes(requests).join(requests.select("request_id", "requested_at", "refresh"), "request_id")
    # The request table is a small schedule (one row per requested run).
    plan = scoped.orderBy("requested_at", "request_id").collect()
    log_path = layout.quality("run_log")
    done = {r[0] for r in read_parquet(spark, log_path, T.StructType([T.StructField("request_id", T.LongType())])).collect()}
    batch: list = []

    def flush():
        if not batch:
            return
        dates = tuple(dict.fromkeys(r["scope"] for r in batch))
        run_job(spark, layout, impressions, events, Scope(dates))
        ids = [(r["request_id"],) for r in batch]
        save_table(spark.createDataFrame(ids, "request_id long"), log_path, replace="nothing")
        batch.clear()

    for r in plan:
        if not r["valid"] or r["request_id"] in done:
            continue
        if r["scope"] == preset.ALL_SCOPE or r["refresh"]:
            flush()
            scope = Scope(None) if r["scope"] == preset.ALL_SCOPE else Scope((r["scope"],))
            run_job(spark, layout, impressions, events, scope, refresh=bool(r["refresh"]))
            save_table(spark.createDataFrame([(r["request_id"],)], "request_id long"), log_path, replace="nothing")
        else:
            batch.append(r)
    flush()
    return stored_metrics(spark, layout)


def run_request_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the scheduler's run requests one after another; the final run metrics."""
    return replay_requests(
        spark,
        _layout(spark, "replay"),
        raw_impressions(spark, data_dir),
        raw_events(spark, data_dir),
        read_table(spark, data_dir, RUN_REQUESTS),
    )


def bronze_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both raw tables once, stamped; the landed impressions read back."""
    layout = _layout(spark, "bronze")
    imp, _, _ = land_raw(spark, layout, raw_impressions(spark, data_dir), raw_events(spark, data_dir))
    return imp


def ingest_metadata_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag event rows stamped with one ingestion time and the source name."""
    return add_ingest_metadata(raw_events(spark, data_dir), preset.EVENTS_SOURCE_NAME)


def parquet_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cleaned impressions written partitioned by reg_date, read back."""
    path = work_dir(spark, "sink") + "/impressions_clean"
    save_table(cleaned_impressions(spark, data_dir), path, ["reg_date"])
    return read_parquet(spark, path, SILVER_IMPRESSIONS_SCHEMA)


def parquet_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver impressions of the all-dates run read back with declared types."""
    layout = _layout(spark, "scan")
    daily_run(spark, layout, raw_impressions(spark, data_dir), raw_events(spark, data_dir), None)
    return read_parquet(spark, layout.silver_impressions, SILVER_IMPRESSIONS_SCHEMA)


def marts_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three marts written partitioned by reg_date; the hardware mart read back."""
    layout = _layout(spark, "marts")
    surv = survivors(cleaned_impressions(spark, data_dir))
    events = cleaned_events(spark, data_dir)
    for mart, dim in preset.MART_DEFINITIONS.items():
        save_table(build_mart(surv, events, dim), layout.gold(mart), ["reg_date"], replace="partitions")
    return read_parquet(spark, layout.gold("mart_by_hardware"), mart_schema("hardware"))


def partition_overwrite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A rerun owns its process_date partition: it replaces it and clears it when empty.

    Runs the duplicate-uid audit for 2021-07-27 and 2021-07-28, then reruns
    2021-07-28 on stand-in data with one row per uid (no duplicates left).
    """
    path = work_dir(spark, "overwrite") + "/duplicate_impression_uids"
    cleaned = cleaned_impressions(spark, data_dir)
    for day in ("2021-07-27", "2021-07-28"):
        audit = run_stamp(duplicate_uids(cleaned.where(F.col("reg_date") == F.lit(day).cast("date"))), day)
        replace_partitions(audit, path, "process_date", [day])
    deduped = cleaned.dropDuplicates(["uid"])
    rerun = run_stamp(duplicate_uids(deduped.where(F.col("reg_date") == F.lit("2021-07-28").cast("date"))), "2021-07-28")
    replace_partitions(rerun, path, "process_date", ["2021-07-28"])
    schema = T.StructType(
        [
            T.StructField("uid", T.StringType()),
            T.StructField("impression_count", T.LongType()),
            T.StructField("process_date", T.StringType()),
        ]
    )
    return read_parquet(spark, path, schema)


def csv_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-dates hardware mart exported as CSV and read back as text."""
    root = work_dir(spark, "export")
    mart_path = f"{root}/mart_by_hardware"
    surv = survivors(cleaned_impressions(spark, data_dir))
    save_table(build_mart(surv, cleaned_events(spark, data_dir), "hardware"), mart_path, ["reg_date"])
    schema = mart_schema("hardware")
    ordered = T.StructType([schema["reg_date"]] + [f for f in schema.fields if f.name != "reg_date"])
    export_csv(spark, mart_path, f"{root}/csv/mart_by_hardware", ordered)
    return read_csv_text(spark, f"{root}/csv/mart_by_hardware", ordered.fieldNames())


def silver_csv_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both silver tables of the all-dates run exported as CSV; impressions read back."""
    layout = _layout(spark, "silver-export")
    daily_run(spark, layout, raw_impressions(spark, data_dir), raw_events(spark, data_dir), None)
    out = layout.path("export", "impressions_clean")
    export_csv(spark, layout.silver_impressions, out, SILVER_IMPRESSIONS_SCHEMA)
    export_csv(spark, layout.silver_events, layout.path("export", "events_clean"), SILVER_EVENTS_SCHEMA)
    return read_csv_text(spark, out, SILVER_IMPRESSIONS_SCHEMA.fieldNames())


def csv_daily_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-dates job started from delivered CSV files; rejected files are stored."""
    layout = _layout(spark, "csv-run")
    lines = read_table(spark, data_dir, "landing_lines")
    verdicts = landing.header_validation(lines)
    save_table(verdicts.where(~F.col("valid")), layout.quality("rejected_files"))
    imp = landing.impressions_source(lines).drop("file_name", "line_no")
    ev = landing.events_source(lines).drop("file_name", "line_no")
    return daily_run(spark, layout, imp, ev, None)


def invalid_time_quarantine_stored_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows written to their own table and read back."""
    path = work_dir(spark, "quarantine") + "/invalid_reg_time"
    save_table(invalid_times(raw_impressions(spark, data_dir)), path)
    return spark.read.parquet(path)


def strict_run(spark: SparkSession, layout: Layout, impressions: DataFrame, events: DataFrame) -> DataFrame:
    """The job over all dates in strict mode; rows it refuses are stored in ``quality/invalid_reg_time`` and left out."""
    try:
        return daily_run(spark, layout, impressions, events, None, strict=True)
    except MalformedTimes:
        save_table(invalid_times(impressions), layout.quality("invalid_reg_time"))
    _, reg_date = parse_time("reg_time")
    return daily_run(spark, layout, impressions.where(F.col("reg_time").isNull() | reg_date.isNotNull()), events, None, strict=True)


def strict_all_dates_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run metrics of all dates, with impressions of malformed display times set aside first."""
    return strict_run(spark, _layout(spark, "strict"), raw_impressions(spark, data_dir), raw_events(spark, data_dir))

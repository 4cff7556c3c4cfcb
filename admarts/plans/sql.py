"""Reference SQL (DuckDB dialect) shared by the jobs' own checks.

Each job module builds its statement from these common table expressions
over the raw tables ``impressions`` and ``tag_events``.
"""

# Cleaned impressions: normalized categories and host, parsed display time.
CLEAN_IMPRESSIONS_CTE = r"""
ci AS (
  SELECT reg_time, uid, fc_imp_chk, fc_time_chk, utmtr, mm_dma,
    CASE WHEN osName IS NULL OR trim(osName, ' ') = '' THEN 'unknown' ELSE lower(trim(osName, ' ')) END AS osName,
    CASE WHEN model IS NULL OR trim(model, ' ') = '' THEN 'unknown' ELSE lower(trim(model, ' ')) END AS model,
    CASE hw
      WHEN 'mobile phone' THEN 'mobile_phone' WHEN 'mobile' THEN 'mobile_phone' WHEN 'phone' THEN 'mobile_phone'
      WHEN 'media player' THEN 'connected_device'
      WHEN 'refrigerator' THEN 'iot_device' WHEN 'digital home assistant' THEN 'iot_device'
      WHEN 'data collection terminal' THEN 'other_device'
      ELSE hw END AS hardware,
    regexp_replace(lower(trim(site_id, ' ')), '^www\.', '') AS site_id,
    ts AS reg_time_ts,
    CAST(ts AS DATE) AS reg_date,
    arrived_at,
    r.hardware AS hardware_raw
  FROM (
    SELECT *,
      replace(CASE WHEN hardware IS NULL OR trim(hardware, ' ') = '' THEN 'unknown'
                   ELSE lower(trim(hardware, ' ')) END, '+', ' ') AS hw,
      CASE WHEN regexp_full_match(reg_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(reg_time, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM impressions
  ) r
)"""

# Cleaned events: trimmed uid, trimmed and lower-cased tag.
CLEAN_EVENTS_CTE = r"""
ce AS (
  SELECT trim(uid, ' ') AS uid, lower(trim(tag, ' ')) AS tag FROM tag_events
)"""


def filled(c: str) -> str:
    """SQL text of the filled test for column ``c``."""
    return (
        f"({c} IS NOT NULL AND lower(trim(CAST({c} AS VARCHAR), ' ')) "
        f"NOT IN ('', 'null', 'none', 'nan', 'unknown'))"
    )


SCORE_SQL = " + ".join(
    f"CAST({filled(c)} AS INTEGER)"
    for c in ("site_id", "hardware", "osName", "model", "mm_dma", "utmtr", "fc_imp_chk", "fc_time_chk", "reg_time_ts")
)

RANK_ORDER_SQL = (
    "_quality_score DESC, reg_time_ts ASC NULLS LAST, site_id ASC NULLS LAST, hardware ASC NULLS LAST, "
    "osName ASC NULLS LAST, model ASC NULLS LAST, mm_dma ASC NULLS LAST, utmtr ASC NULLS LAST, "
    "fc_imp_chk ASC NULLS LAST, fc_time_chk ASC NULLS LAST, reg_time ASC NULLS LAST"
)

CLEAN_COLS = (
    "reg_time, uid, fc_imp_chk, fc_time_chk, utmtr, mm_dma, osName, model, hardware, site_id, reg_time_ts, reg_date"
)

# Scored rows ranked within uid over all dates.
RANKED_CTE = f"""
scored AS (SELECT {CLEAN_COLS}, CAST({SCORE_SQL} AS INTEGER) AS _quality_score FROM ci),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY uid ORDER BY {RANK_ORDER_SQL}) AS INTEGER) AS _dedup_rank
  FROM scored
),
surv AS (SELECT {CLEAN_COLS} FROM ranked WHERE _dedup_rank = 1)"""

# Same, for the rows of one date (placeholder {day}).
DAILY_RANKED_CTE = f"""
dscored AS (SELECT {CLEAN_COLS}, CAST({SCORE_SQL} AS INTEGER) AS _quality_score FROM ci
            WHERE reg_date = DATE '{{day}}'),
dranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY uid ORDER BY {RANK_ORDER_SQL}) AS INTEGER) AS _dedup_rank
  FROM dscored
),
dsurv AS (SELECT {CLEAN_COLS} FROM dranked WHERE _dedup_rank = 1)"""

TAG_COUNT_SQL = ", ".join(
    f"CAST(count(*) FILTER (WHERE e.tag = '{t}') AS BIGINT) AS {t}"
    for t in ("fclick", "registration", "vcontent", "vlead", "vregistration", "vsignup")
)

MART_TAGS = "fclick, registration, vcontent, vlead, vregistration, vsignup"


def mart_sql(survivors: str, dim: str, dim_select: str | None = None) -> str:
    """SQL of a mart over a survivors relation, grouped by (reg_date, dim)."""
    dim_select = dim_select or dim
    return f"""
    , pu AS (SELECT e.uid, {TAG_COUNT_SQL} FROM ce e
             WHERE e.uid IS NOT NULL AND e.tag IN ('fclick','registration','vcontent','vlead','vregistration','vsignup')
             GROUP BY e.uid)
    SELECT s.reg_date, {dim_select}, CAST(count(s.uid) AS BIGINT) AS impression_count,
      {", ".join(f"CAST(coalesce(sum(pu.{t}), 0) AS BIGINT) AS {t}" for t in MART_TAGS.split(", "))}
    FROM {survivors} s LEFT JOIN pu ON s.uid = pu.uid
    GROUP BY s.reg_date, {dim_select}
    """


def run_metrics_sql(dates: list[str] | None, dates_sql: str | None = None) -> str:
    """SQL of the fifteen run metrics for ALL (``dates`` None) or for each date.

    ``dates_sql`` may instead give a query returning the dates (column ``lab``).
    """
    if dates_sql is not None:
        label = "strftime(reg_date, '%Y-%m-%d')"
        where = f"strftime(reg_date, '%Y-%m-%d') IN (SELECT lab FROM ({dates_sql}))"
        labels = dates_sql
    elif dates is None:
        label, where, labels = "'ALL'", "TRUE", "SELECT 'ALL' AS lab"
    else:
        label = "strftime(reg_date, '%Y-%m-%d')"
        where = "reg_date IN (" + ", ".join(f"DATE '{d}'" for d in dates) + ")"
        labels = " UNION ALL ".join(f"SELECT '{d}' AS lab" for d in dates)
    names = (
        "impressions_input_rows, events_input_rows, total_duplicated_impression_uids, "
        "total_deduplicated_impression_rows, total_orphan_events, duplicated_event_pairs, "
        "impressions_silver_rows_for_process_date, events_for_proccesed_date, "
        "duplicated_impression_uids_for_process_date, duplicated_impression_rows_for_process_date, "
        "duplicated_event_pair_groups_for_process_date, orphan_event_rows_for_process_date, "
        "mart_by_mm_dma_rows, mart_by_site_id_rows, mart_by_hardware_rows"
    )
    return f"""
WITH {CLEAN_IMPRESSIONS_CTE}, {CLEAN_EVENTS_CTE},
sc AS (SELECT {CLEAN_COLS}, CAST({SCORE_SQL} AS INTEGER) AS _quality_score, {label} AS lab FROM ci WHERE {where}),
rk AS (SELECT *, row_number() OVER (PARTITION BY lab, uid ORDER BY {RANK_ORDER_SQL}) AS r FROM sc),
sv AS (SELECT * FROM rk WHERE r = 1),
att AS (SELECT sv.lab, e.uid, e.tag FROM ce e JOIN sv ON e.uid = sv.uid),
labs AS ({labels}),
m AS (
  SELECT labs.lab,
    (SELECT count(*) FROM impressions) AS impressions_input_rows,
    (SELECT count(*) FROM tag_events) AS events_input_rows,
    (SELECT count(*) FROM (SELECT uid FROM impressions GROUP BY uid HAVING count(*) > 1)) AS total_duplicated_impression_uids,
    (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM impressions GROUP BY uid)) AS total_deduplicated_impression_rows,
    (SELECT count(*) FROM ce WHERE uid IS NULL OR uid NOT IN (SELECT uid FROM impressions WHERE uid IS NOT NULL)) AS total_orphan_events,
    (SELECT count(*) FROM (SELECT 1 FROM ce GROUP BY uid, tag HAVING count(*) > 1)) AS duplicated_event_pairs,
    (SELECT count(*) FROM sv WHERE sv.lab = labs.lab) AS impressions_silver_rows_for_process_date,
    (SELECT count(*) FROM att WHERE att.lab = labs.lab) AS events_for_proccesed_date,
    (SELECT count(*) FROM (SELECT 1 FROM sc WHERE sc.lab = labs.lab GROUP BY uid HAVING count(*) > 1)) AS duplicated_impression_uids_for_process_date,
    (SELECT count(*) FROM rk WHERE rk.lab = labs.lab AND r > 1) AS duplicated_impression_rows_for_process_date,
    (SELECT count(*) FROM (SELECT 1 FROM att WHERE att.lab = labs.lab GROUP BY uid, tag HAVING count(*) > 1)) AS duplicated_event_pair_groups_for_process_date,
    0 AS orphan_event_rows_for_process_date,
    (SELECT count(*) FROM (SELECT DISTINCT reg_date, mm_dma FROM sv WHERE sv.lab = labs.lab)) AS mart_by_mm_dma_rows,
    (SELECT count(*) FROM (SELECT DISTINCT reg_date, site_id FROM sv WHERE sv.lab = labs.lab)) AS mart_by_site_id_rows,
    (SELECT count(*) FROM (SELECT DISTINCT reg_date, hardware FROM sv WHERE sv.lab = labs.lab)) AS mart_by_hardware_rows
  FROM labs)
SELECT lab AS process_date, metric_name, CAST(v AS VARCHAR) AS metric_value
FROM (SELECT lab, {", ".join(f"CAST({n} AS BIGINT) AS {n}" for n in names.split(", "))} FROM m)
UNPIVOT (v FOR metric_name IN ({names}))"""

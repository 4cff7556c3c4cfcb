"""Jobs over delivered CSV files (``landing_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admarts.plans.inputs import LANDING_LINES, read_table
from admarts.plans.runs import Layout
from admarts.session import work_dir
from admarts.sources import landing
from admarts.sources.storage import read_parquet, save_table

_LINES = "SELECT * FROM landing_lines"
_KIND = (
    "CASE WHEN regexp_extract(file_name, '([^/]*)$', 1) LIKE 'impressions\\_%' ESCAPE '\\' THEN 'impressions' "
    "WHEN regexp_extract(file_name, '([^/]*)$', 1) LIKE 'tags\\_%' ESCAPE '\\' THEN 'tags' END"
)
_HEADERS = f"""
h AS (SELECT file_name, {_KIND} AS kind,
             string_split(regexp_replace(regexp_replace(line, '\\r$', ''), '^﻿', ''), ',') AS names
      FROM landing_lines WHERE line_no = 1),
d AS (SELECT *, CASE kind
        WHEN 'impressions' THEN ['reg_time','uid','fc_imp_chk','fc_time_chk','utmtr','mm_dma','osName','model','hardware','site_id']
        WHEN 'tags' THEN ['uid','tag'] END AS declared FROM h)"""
REQUIRED_COLUMNS_SQL = f"""
WITH {_HEADERS}
SELECT file_name, kind, list_filter(declared, lambda c: NOT list_contains(names, c)) AS missing FROM d"""
HEADER_VALIDATION_SQL = f"""
WITH {_HEADERS},
v AS (SELECT *, coalesce(len(names) >= len(declared) AND names[1:len(declared)] = declared, false) AS valid,
             len(list_filter(declared, lambda c: NOT list_contains(names, c))) > 0 AS missing FROM d)
SELECT file_name, kind, valid,
       CASE WHEN valid THEN 'ok' WHEN declared IS NULL OR missing THEN 'missing_columns' ELSE 'wrong_order' END AS reason
FROM v"""
CSV_SCAN_SQL = r"""
SELECT file_name, line_no,
  list_transform(regexp_extract_all(',' || body, ',("(?:[^"]|"")*(?:"|\z)|[^,]*)', 1), lambda f:
    CASE WHEN f = '' THEN NULL
         WHEN starts_with(f, '"') THEN replace(
              CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"') THEN f[2:-2] ELSE f[2:] END, '""', '"')
         ELSE f END) AS fields
FROM (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS body FROM landing_lines WHERE line_no > 1)
WHERE body <> ''"""
LANDING_FILE_SUMMARY_SQL = f"""
SELECT file_name, {_KIND} AS kind, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> '') AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') = '') AS BIGINT) AS blank_lines,
       bool_and(suffix(line, '\r')) AS crlf
FROM landing_lines GROUP BY file_name"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING_LINES).select("line_id", "file_name", "line_no", "line")


def csv_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every delivered file as lists of raw text fields."""
    return landing.records(_lines(spark, data_dir))


def header_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each file's header starts with its declared columns in order."""
    return landing.header_validation(_lines(spark, data_dir))


def required_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared columns each file's header lacks."""
    return landing.required_columns(_lines(spark, data_dir))


def impressions_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impression records of valid files under the declared ten-column schema."""
    return landing.impressions_source(_lines(spark, data_dir))


def events_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag event records of valid files under the declared two-column schema."""
    return landing.events_source(_lines(spark, data_dir))


def bad_integer_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer fields of impression records that hold something else."""
    return landing.bad_integer_fields(_lines(spark, data_dir))


def landing_file_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of delivered files: lines, records, blank lines, line endings."""
    return landing.file_summary(_lines(spark, data_dir))


def store_quarantine_counts(lines: DataFrame, layout: Layout) -> DataFrame:
    """Store the quarantine counts of the given deliveries beside the run's audits and return all that are stored.

    Only the delivery dates among ``lines`` are replaced.
    """
    counts, path = landing.quarantine_counts(lines), layout.quality("quarantine_counts")
    save_table(counts, path, by=["process_date"], replace="partitions")
    return read_parquet(lines.sparkSession, path, counts.schema)


def daily_quarantine_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery date: impression records, and how many were malformed in which way."""
    return store_quarantine_counts(_lines(spark, data_dir), Layout(work_dir(spark, "quarantine")))

"""Loading the raw tables and the cleaned views every job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admarts import preset
from admarts.operators.clean import clean_events, clean_impressions

IMPRESSIONS = "impressions"
TAG_EVENTS = "tag_events"
LANDING_LINES = "landing_lines"
RUN_REQUESTS = "run_requests"

RAW_IMPRESSION_COLUMNS = preset.IMPRESSION_COLUMNS + preset.DELIVERY_COLUMNS
RAW_EVENT_COLUMNS = preset.EVENT_COLUMNS + preset.DELIVERY_COLUMNS

# Parameters of the example daily runs.
EXAMPLE_DATE = "2021-07-28"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table (a Parquet file or folder) by name."""
    return spark.read.parquet(table_path(data_dir, name))


def raw_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, IMPRESSIONS).select(*RAW_IMPRESSION_COLUMNS)


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TAG_EVENTS).select(*RAW_EVENT_COLUMNS)


def cleaned_impressions(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return clean_impressions(raw_impressions(spark, data_dir), keep=keep)


def cleaned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_events(raw_events(spark, data_dir))

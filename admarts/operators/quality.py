"""Audits: required columns, duplicate keys and pairs, orphans, NULL profile, metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admarts.operators.events import count_events, each_event

# The fifteen run metrics, in the order a run records them.  The names are
# output data and are kept exactly, including the misspelt one.
RUN_METRIC_NAMES = (
    "impressions_input_rows",
    "events_input_rows",
    "total_duplicated_impression_uids",
    "total_deduplicated_impression_rows",
    "total_orphan_events",
    "duplicated_event_pairs",
    "impressions_silver_rows_for_process_date",
    "events_for_proccesed_date",
    "duplicated_impression_uids_for_process_date",
    "duplicated_impression_rows_for_process_date",
    "duplicated_event_pair_groups_for_process_date",
    "orphan_event_rows_for_process_date",
    "mart_by_mm_dma_rows",
    "mart_by_site_id_rows",
    "mart_by_hardware_rows",
)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("process_date", T.StringType(), True),
        T.StructField("metric_name", T.StringType(), True),
        T.StructField("metric_value", T.StringType(), True),
    ]
)


class MissingColumnsError(ValueError):
    """A table lacks declared columns."""


def verify_columns(**tables: tuple[DataFrame, Sequence[str]]) -> None:
    """Check several named tables against their declared columns at once.

    Names are case-sensitive.  One error lists all that is missing.
    """
    gaps = {name: [c for c in declared if c not in df.columns] for name, (df, declared) in tables.items()}
    found = "; ".join(f"{name}: {', '.join(columns)}" for name, columns in gaps.items() if columns)
    if found:
        raise MissingColumnsError(f"declared columns are missing ({found})")


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str) -> DataFrame:
    """Key values seen on two or more rows, with their row count; NULL is a value."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def duplicate_uids(impressions: DataFrame) -> DataFrame:
    return duplicate_keys(impressions, ["uid"], "impression_count")


def duplicate_event_pairs(events: DataFrame) -> DataFrame:
    return duplicate_keys(events, ["uid", "tag"], "event_count")


def orphan_pairs(pairs: DataFrame, impressions: DataFrame) -> DataFrame:
    """Counted events whose uid equals no impression uid; a NULL uid is always an orphan."""
    return pairs.join(impressions.select("uid").where(F.col("uid").isNotNull()).distinct(), "uid", "left_anti")


def orphan_events(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """The same with one row per event."""
    return each_event(orphan_pairs(count_events(events), impressions)).select("uid", "tag")


def null_profile(df: DataFrame) -> DataFrame:
    """One row: the number of NULLs in every column, under the column's name."""
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in df.columns])


def run_stamp(df: DataFrame, label: str) -> DataFrame:
    """Label an audit table with the run's process date (or ALL)."""
    return df.withColumn("process_date", F.lit(label))

"""Streaming jobs: each consumes the available input of its streams, then
returns the table it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admarts import preset
from admarts.operators.events import each_event
from admarts.operators.marts import DATE, _mart_aggs, attribute_pairs, tag_counts
from admarts.operators.quality import orphan_pairs
from admarts.plans.survivors import in_schedule
from admarts.session import work_dir
from admarts.streaming.state import (
    StreamLayout,
    arrival_state,
    event_pair_state,
    event_stream,
    frequent_site_state,
    impression_key_state,
    impression_stream,
    land_stream,
    survivor_state,
)


STREAM_ARRIVAL_COUNTS_SQL = """
SELECT 'impressions' AS table_name, time_bucket(INTERVAL 1 HOUR, arrived_at) AS window_start, CAST(count(*) AS BIGINT) AS rows
FROM impressions GROUP BY 2
UNION ALL
SELECT 'tag_events', time_bucket(INTERVAL 1 HOUR, arrived_at), CAST(count(*) AS BIGINT) FROM tag_events GROUP BY 2"""


def _layout(spark: SparkSession, name: str) -> StreamLayout:
    return StreamLayout(work_dir(spark, name))


def stream_bronze_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions landed as they arrive, stamped; the landed table read back."""
    layout = _layout(spark, "stream-bronze")
    return spark.read.parquet(land_stream(impression_stream(spark, data_dir), layout))


def stream_survivors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survivor per uid kept current while impressions stream in."""
    layout = _layout(spark, "stream-survivors")
    return spark.read.parquet(survivor_state(impression_stream(spark, data_dir), layout))


def stream_duplicate_event_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (uid, tag) pairs over the event stream."""
    layout = _layout(spark, "stream-pairs")
    pairs = spark.read.parquet(event_pair_state(event_stream(spark, data_dir), layout))
    return pairs.where(F.col("event_count") > 1)


def stream_event_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events attributed to the final survivor of their uid, from both streams."""
    layout = _layout(spark, "stream-attribution")
    surv = spark.read.parquet(survivor_state(impression_stream(spark, data_dir), layout))
    pairs = spark.read.parquet(event_pair_state(event_stream(spark, data_dir), layout))
    return each_event(attribute_pairs(pairs, surv))


def stream_orphan_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose uid never shows an impression, from both streams."""
    layout = _layout(spark, "stream-orphans")
    keys = spark.read.parquet(impression_key_state(impression_stream(spark, data_dir), layout)).select("uid")
    pairs = spark.read.parquet(event_pair_state(event_stream(spark, data_dir), layout))
    return each_event(orphan_pairs(pairs, keys)).select("uid", "tag")


def stream_hardware_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-dates hardware mart from the survivor and event-count state."""
    layout = _layout(spark, "stream-hw-mart")
    surv = spark.read.parquet(survivor_state(impression_stream(spark, data_dir), layout))
    pairs = spark.read.parquet(event_pair_state(event_stream(spark, data_dir), layout))
    joined = surv.select("uid", DATE, "hardware").join(tag_counts(pairs), "uid", "left")
    return joined.groupBy(DATE, "hardware").agg(*_mart_aggs(preset.TAGS))


def stream_daily_site_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-date site mart of the schedule from both streams (daily semantics)."""
    layout = _layout(spark, "stream-site-mart")
    imps = impression_stream(spark, data_dir)
    surv = spark.read.parquet(survivor_state(imps, layout, keys=("reg_date", "uid"), name="daily_survivors"))
    pairs = spark.read.parquet(event_pair_state(event_stream(spark, data_dir), layout))
    joined = in_schedule(surv).select("uid", DATE, "site_id").join(tag_counts(pairs), "uid", "left")
    return joined.groupBy(DATE, "site_id").agg(*_mart_aggs(preset.TAGS))


def stream_arrival_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly arrival volume of both inputs."""
    layout = _layout(spark, "stream-arrivals")
    a = spark.read.parquet(arrival_state(impression_stream(spark, data_dir), "impressions", layout, "imp_arrivals"))
    b = spark.read.parquet(arrival_state(event_stream(spark, data_dir), "tag_events", layout, "event_arrivals"))
    return a.unionByName(b)


def stream_site_heavy_hitters(impressions: DataFrame, layout: StreamLayout, share: float = 0.01) -> DataFrame:
    """The hosts that carry ``share`` of a stream's impressions, as last published.

    A host above the share is never missing, one below nine tenths of it never
    listed, and ``rows`` is at most a thousandth of all rows too low.  Rows
    without a host do not count.
    """
    spark = impressions.sparkSession
    return spark.read.schema("site_id string, rows double").parquet(frequent_site_state(impressions, layout, share))

"""Streaming state kept by Spark's stateful aggregations.

Impressions and tag events are read as streams.  Each kind of state is a
streaming aggregation whose state store holds it across micro-batches; a
``foreachBatch`` sink stores the current result as a table, and the
checkpoint makes a restart neither lose nor repeat input rows:

* survivors per uid (``min`` of the ranking struct, as in batch);
* survivors per (reg_date, uid), the daily-run view;
* event counts per (uid, tag), from which attribution, orphans, duplicate
  pairs and the marts' tag counts follow;
* impression uid keys, for orphan detection;
* hourly arrival counts per input.

Derived outputs join these stored tables, each holding one row per key, so
no raw event ever waits in state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admarts import preset
from admarts.operators.clean import clean_events, clean_impressions
from admarts.operators.dedup import survivors
from admarts.operators.sketches import frequent_share, frequent_values
from admarts.plans.runs import add_ingest_metadata
from admarts.plans.inputs import RAW_EVENT_COLUMNS, RAW_IMPRESSION_COLUMNS, table_path
from admarts.sources.storage import read_parquet, save_table

# Counters for frequent hosts: counts are off by less than one in 2,000 rows.
SITE_COUNTERS = 2000
SITE_COUNTS = T.StructType([T.StructField("site_id", T.StringType()), T.StructField("rows", T.LongType())])


def _fs_is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def read_stream(spark: SparkSession, data_dir: str, name: str, columns, max_files: int | None = None) -> DataFrame:
    """A stored table read as a stream of its files (a single file is one micro-batch)."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).select(*columns).schema
    source = path
    if _fs_is_file(spark, path):
        # A glob naming exactly this file: the file source takes folders or globs.
        source = path[:-1] + f"[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source).select(*columns)


@dataclass(frozen=True)
class StreamLayout:
    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"


def _store(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def run_state_query(agg: DataFrame, layout: StreamLayout, name: str, mode: str = "complete") -> None:
    """Run a streaming aggregation until the available input is consumed; store its result."""
    q = (
        agg.writeStream.outputMode(mode)
        .foreachBatch(_store(layout.table(name)))
        .option("checkpointLocation", layout.checkpoint(name))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def land_stream(impressions: DataFrame, layout: StreamLayout, name: str = "bronze_impressions") -> str:
    """Append every arriving impression, stamped, to a Parquet table (exactly once)."""
    stamped = add_ingest_metadata(impressions, preset.IMPRESSIONS_SOURCE_NAME)
    path = layout.table(name)
    q = (
        stamped.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", layout.checkpoint(name))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return path


def survivor_state(impressions: DataFrame, layout: StreamLayout, keys=("uid",), name: str = "survivors") -> str:
    """Keep the survivor per key current as impressions stream in."""
    run_state_query(survivors(clean_impressions(impressions), keys=keys), layout, name)
    return layout.table(name)


def event_pair_state(events: DataFrame, layout: StreamLayout, name: str = "event_pairs") -> str:
    """Keep the number of events per cleaned (uid, tag) current."""
    agg = clean_events(events).groupBy("uid", "tag").agg(F.count(F.lit(1)).alias("event_count"))
    run_state_query(agg, layout, name)
    return layout.table(name)


def impression_key_state(impressions: DataFrame, layout: StreamLayout, name: str = "impression_keys") -> str:
    """Keep the set of impression uids seen so far."""
    agg = impressions.where(F.col("uid").isNotNull()).groupBy("uid").agg(F.count(F.lit(1)).alias("rows"))
    run_state_query(agg, layout, name)
    return layout.table(name)


def arrival_state(stream: DataFrame, table_name: str, layout: StreamLayout, name: str) -> str:
    """Rows per one-hour tumbling window of ``arrived_at`` (whole UTC hours)."""
    agg = stream.groupBy(F.window("arrived_at", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("rows"))
    run_state_query(agg.select(F.lit(table_name).alias("table_name"), F.col("w.start").alias("window_start"), "rows"), layout, name)
    return layout.table(name)


def frequent_site_state(impressions: DataFrame, layout: StreamLayout, share: float, name: str = "frequent_sites") -> str:
    """Keep the list of frequent hosts current, from counters of a fixed number.

    Each batch merges into the counters of the batch before and stores its
    own beside them, in turns.  A batch that is repeated after a stop starts
    from the same counters again, so no row is lost or counted twice.
    """
    spark = impressions.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        before, after = (layout.table(f"{name}_counters_{(batch_id + i) % 2}") for i in (1, 0))
        known = read_parquet(spark, before, SITE_COUNTS) if batch_id else spark.createDataFrame([], SITE_COUNTS)
        hosts = batch.where(F.col("site_id").isNotNull())
        counts = hosts.groupBy("site_id").agg(F.count(F.lit(1)).alias("rows"))
        total = hosts.agg(F.lit(None).cast("string").alias("site_id"), F.count(F.lit(1)).alias("rows"))
        save_table(frequent_values(known.unionByName(counts).unionByName(total), "site_id", SITE_COUNTERS), after)
        save_table(frequent_share(read_parquet(spark, after, SITE_COUNTS), "site_id", SITE_COUNTERS, share), layout.table(name))

    cleaned = clean_impressions(impressions).select("site_id")
    query = cleaned.writeStream.foreachBatch(merge).option("checkpointLocation", layout.checkpoint(name)).trigger(availableNow=True)
    query.start().awaitTermination()
    return layout.table(name)


def impression_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, data_dir, "impressions", RAW_IMPRESSION_COLUMNS)


def event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, data_dir, "tag_events", RAW_EVENT_COLUMNS)

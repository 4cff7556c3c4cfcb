"""A stored survivor table that grows with each delivery.

The table is split into buckets by user id.  A delivery is merged only into
the buckets that its users fall into; the others' files stay as they are.
Every bucket's rows carry the hour up to which it is merged, so after a stop
each bucket goes on from where it is and no delivery is merged twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admarts import preset
from admarts.operators.clean import clean_impressions
from admarts.operators.dedup import survivors
from admarts.plans.inputs import raw_impressions
from admarts.session import work_dir
from admarts.sources.storage import read_parquet, save_table

SECONDS = 3600

BUCKET_SCHEMA = T.StructType([*preset.CLEAN_IMPRESSION_SCHEMA, T.StructField("merged", T.LongType()), T.StructField("bucket", T.IntegerType())])
MERGED_SCHEMA = T.StructType([T.StructField("hour", T.LongType())])


def stored_survivors(spark: SparkSession, target: str) -> DataFrame:
    """The best row of every user so far, over all merged deliveries."""
    return read_parquet(spark, f"{target}/survivors", BUCKET_SCHEMA).select(*preset.CLEAN_IMPRESSION_COLUMNS)


def merge_delivery(spark: SparkSession, target: str, cleaned: DataFrame, hour: int, buckets: int) -> None:
    """Merge cleaned rows delivered up to ``hour``: a stored row makes way for one that ranks ahead of it."""
    bucket = F.pmod(F.xxhash64("uid"), F.lit(buckets)).cast("int").alias("bucket")
    new = survivors(cleaned).select("*", bucket)
    stored = read_parquet(spark, f"{target}/survivors", BUCKET_SCHEMA).drop("merged")
    touched = F.broadcast(cleaned.select(bucket).distinct())
    merged = survivors(stored.join(touched, "bucket", "left_semi").unionByName(new))
    save_table(merged.select("*", F.lit(hour).cast("long").alias("merged"), bucket), f"{target}/survivors", ["bucket"], replace="partitions")


def merge_deliveries(spark: SparkSession, target: str, impressions: DataFrame, buckets: int = 16, hours: int = 1) -> DataFrame:
    """Merge all deliveries since the last one merged, in order of arrival, and return the stored table.

    A delivery is what arrived within one clock hour (UTC); the next starts
    when that is over.  ``hours`` deliveries share one rewrite of the buckets,
    which speeds up working off a backlog and gives the same table.  NULL
    counts as one user.  ``buckets`` belongs to the table: keep it the same.
    """
    arrival = F.floor(F.unix_seconds("arrived_at") / SECONDS).alias("hour")
    last = read_parquet(spark, f"{target}/merged", MERGED_SCHEMA).agg(F.max("hour")).first()[0]
    waiting = impressions if last is None else impressions.where(F.col("arrived_at") >= F.timestamp_seconds(F.lit((last + 1) * SECONDS)))
    arrivals = sorted(r.hour for r in waiting.select(arrival).distinct().collect())
    # Buckets that a stopped run had already merged further.
    stored = read_parquet(spark, f"{target}/survivors", BUCKET_SCHEMA).groupBy("bucket").agg(F.max("merged").alias("merged"))
    ahead = stored.where(F.col("merged") > F.lit(-1 if last is None else last)).collect()
    for i in range(0, len(arrivals), hours):
        first, until = arrivals[i], arrivals[min(i + hours, len(arrivals)) - 1]
        rows = waiting.where(F.col("arrived_at").between(F.timestamp_seconds(F.lit(first * SECONDS)), F.expr(f"timestamp_micros({(until + 1) * SECONDS * 10**6 - 1})")))
        for done in ahead:
            rows = rows.where((F.pmod(F.xxhash64("uid"), F.lit(buckets)) != done.bucket) | (arrival > done.merged))
        merge_delivery(spark, target, clean_impressions(rows), until, buckets)
        save_table(spark.createDataFrame([(until,)], MERGED_SCHEMA), f"{target}/merged")
    return stored_survivors(spark, target)


def survivor_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work off all deliveries of impressions, three days' worth at a time, and return the stored survivors."""
    return merge_deliveries(spark, work_dir(spark, "upsert"), raw_impressions(spark, data_dir), hours=72)

"""Erasing users from everything a run has stored.

Only partitions that hold an erased user are rewritten, and the marts of just
their dates.  First the remaining rows of all of these are set aside, then a
list of them is written, then they replace what is stored.  An erasure that
stopped after the list was written is finished from there; one that stopped
earlier has changed nothing and starts anew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admarts import preset
from admarts.functions import user_key
from admarts.operators.clean import clean_events
from admarts.operators.marts import build_mart
from admarts.operators.quality import METRICS_SCHEMA, RUN_METRIC_NAMES, duplicate_keys
from admarts.plans.inputs import raw_events, raw_impressions
from admarts.plans.marts import MART_BY_HARDWARE_SQL
from admarts.plans.runs import SILVER_EVENTS_SCHEMA, SILVER_IMPRESSIONS_SCHEMA, Layout, daily_run, mart_schema
from admarts.session import work_dir
from admarts.sources.storage import has_data_files, read_parquet, replace_partitions, save_table

# The id that devices with limited tracking share.
NO_TRACKING = "00000000-0000-0000-0000-000000000000"

# Every stored table with rows of single users, and what it is partitioned by.
USER_TABLES = {
    "bronze/impressions": None,
    "bronze/events": None,
    "silver/impressions_clean": "reg_date",
    "silver/events_clean": "reg_date",
    "quality/duplicate_impression_uids": "process_date",
    "quality/deduplicated_impression_rows": "process_date",
    "quality/duplicate_event_pairs": "process_date",
    "quality/orphan_events": "process_date",
}
PENDING = "table_name string, partition string"


def _table(spark: SparkSession, path: str, partition: str | None) -> DataFrame:
    """A stored table whose partition values stay text."""
    schema = spark.read.parquet(path).schema
    fields = [T.StructField(f.name, T.StringType() if f.name == partition else f.dataType) for f in schema]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def _set_aside(spark: SparkSession, layout: Layout, erased: Column) -> None:
    """Store what remains of every partition with an erased user, then the list of these partitions."""
    pending = []
    for name, partition in USER_TABLES.items():
        path = layout.path(*name.split("/"))
        if not has_data_files(spark, path):
            continue
        rows = _table(spark, path, partition)
        value = F.col(partition) if partition else F.lit(None).cast("string")
        touched = [r[0] for r in rows.where(erased).select(value).distinct().collect()]
        if touched:
            inside = F.lit(False)
            for v in touched:
                inside = inside | value.eqNullSafe(F.lit(v))
            save_table(rows.where(inside & ~F.coalesce(erased, F.lit(False))), layout.path("erasure", name))
            pending += [(name, v) for v in touched]
    save_table(spark.createDataFrame(pending, PENDING), layout.path("erasure", "pending"))


def _recount(spark: SparkSession, layout: Layout) -> None:
    """Store the metrics of the all-dates run anew, counted from its tables."""

    def count(*name: str) -> int:
        path = layout.path(*name)
        return spark.read.parquet(path).count() if has_data_files(spark, path) else 0

    events = clean_events(read_parquet(spark, layout.bronze_events, preset.EVENT_SCHEMA))
    losers = count("quality", "deduplicated_impression_rows")
    uids, orphans = count("quality", "duplicate_impression_uids"), count("quality", "orphan_events")
    values = {
        "impressions_input_rows": count("bronze", "impressions"),
        "events_input_rows": events.count(),
        "total_duplicated_impression_uids": uids,
        "total_deduplicated_impression_rows": losers,
        "total_orphan_events": orphans,
        "duplicated_event_pairs": duplicate_keys(events, ["uid", "tag"], "event_count").count(),
        "impressions_silver_rows_for_process_date": count("silver", "impressions_clean"),
        "events_for_proccesed_date": count("silver", "events_clean"),
        "duplicated_impression_uids_for_process_date": uids,
        "duplicated_impression_rows_for_process_date": losers,
        "duplicated_event_pair_groups_for_process_date": count("quality", "duplicate_event_pairs"),
        "orphan_event_rows_for_process_date": 0,
        **{f"{mart}_rows": count("gold", mart) for mart in preset.MART_DEFINITIONS},
    }
    rows = [(preset.ALL_SCOPE, name, str(values[name])) for name in RUN_METRIC_NAMES]
    replace_partitions(spark.createDataFrame(rows, METRICS_SCHEMA), layout.quality("run_metrics"), "process_date", [preset.ALL_SCOPE])


def _finish(spark: SparkSession, layout: Layout) -> None:
    """Put the rows set aside in place, and correct the marts and metrics that follow from them."""
    path = layout.path("erasure", "pending")
    touched: dict[str, list] = {}
    for row in read_parquet(spark, path, T.StructType.fromDDL(PENDING)).collect():
        touched.setdefault(row.table_name, []).append(row.partition)
    if not touched:
        return
    aside = {name: spark.read.parquet(layout.path("erasure", name)) for name in touched}
    for name, rows in aside.items():
        if USER_TABLES[name]:
            replace_partitions(rows, layout.path(*name.split("/")), USER_TABLES[name], touched[name])
        else:
            save_table(rows, layout.path(*name.split("/")))
    dates = sorted({d for name in touched if name.startswith("silver/") for d in touched[name]}, key=str)
    if dates:
        on_dates = F.lit(False)
        for d in dates:
            on_dates = on_dates | F.col("reg_date").eqNullSafe(F.lit(d).cast("date"))
        kept = read_parquet(spark, layout.silver_impressions, SILVER_IMPRESSIONS_SCHEMA).where(on_dates)
        events = read_parquet(spark, layout.silver_events, SILVER_EVENTS_SCHEMA).where(on_dates)
        for mart, dimension in preset.MART_DEFINITIONS.items():
            replace_partitions(build_mart(kept, events, dimension), layout.gold(mart), "reg_date", dates)
    _recount(spark, layout)
    save_table(spark.createDataFrame([], PENDING), path)
    for name, rows in aside.items():
        save_table(spark.createDataFrame([], rows.schema), layout.path("erasure", name))


def erase_users(spark: SparkSession, layout: Layout, uids: Sequence[str]) -> None:
    """Remove all rows of the given users, however spelled, from the tables of an all-dates run.

    A row belongs to a user when their ids are equal apart from surrounding
    white space and case; NULL belongs to nobody.  Afterwards every table is
    as if the run had never seen these rows.  Erasing again changes nothing.
    """
    _finish(spark, layout)
    _set_aside(spark, layout, user_key(F.col("uid")).isin([user_key(F.lit(u)) for u in uids]))
    _finish(spark, layout)


def erase_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job over all dates, erase the id without tracking, and return the corrected hardware mart."""
    layout = Layout(work_dir(spark, "erasure"))
    daily_run(spark, layout, raw_impressions(spark, data_dir), raw_events(spark, data_dir), None)
    erase_users(spark, layout, [NO_TRACKING])
    mart = read_parquet(spark, layout.gold("mart_by_hardware"), mart_schema("hardware"))
    return mart.select("reg_date", "hardware", "impression_count", *preset.TAGS)


_OTHERS = f"WHERE uid IS NULL OR lower(trim(uid, ' ' || chr(9) || chr(10) || chr(13) || chr(160))) <> '{NO_TRACKING}'"
ERASE_USERS_SQL = f"""
WITH impressions AS (SELECT * FROM impressions {_OTHERS}), tag_events AS (SELECT * FROM tag_events {_OTHERS})
SELECT * FROM ({MART_BY_HARDWARE_SQL})"""

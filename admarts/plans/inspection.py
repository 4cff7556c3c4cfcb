"""Looking into stored tables: what a run has stored, and the first rows of any table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admarts import preset
from admarts.operators.dedup import RANK, SCORE
from admarts.plans.inputs import RAW_EVENT_COLUMNS, RAW_IMPRESSION_COLUMNS, raw_events, raw_impressions
from admarts.plans.marts import ATTRIBUTE_EVENTS_SQL, MART_BY_HARDWARE_SQL, MART_BY_MM_DMA_SQL, MART_BY_SITE_ID_SQL, ORPHAN_EVENTS_SQL
from admarts.plans.runs import METRICS_READ_SCHEMA, SILVER_EVENTS_SCHEMA, SILVER_IMPRESSIONS_SCHEMA, Layout, daily_run, mart_schema
from admarts.plans.scheduled import RUN_METRICS_SQL
from admarts.plans.survivors import DEDUP_LOSERS_SQL, DEDUP_SURVIVORS_SQL, DUPLICATE_UIDS_SQL
from admarts.session import work_dir
from admarts.sources.storage import has_data_files

INGESTED = ("ingestion_ts", "source_file")

# Every table of a run: its columns and what it is partitioned by.
STORED_TABLES = {
    "bronze/impressions": ((*RAW_IMPRESSION_COLUMNS, *INGESTED), None),
    "bronze/events": ((*RAW_EVENT_COLUMNS, *INGESTED), None),
    "silver/impressions_clean": (tuple(SILVER_IMPRESSIONS_SCHEMA.names), "reg_date"),
    "silver/events_clean": (tuple(SILVER_EVENTS_SCHEMA.names), "reg_date"),
    **{f"gold/{mart}": (tuple(mart_schema(dim).names), "reg_date") for mart, dim in preset.MART_DEFINITIONS.items()},
    "quality/duplicate_impression_uids": (("uid", "impression_count", "process_date"), "process_date"),
    "quality/deduplicated_impression_rows": ((*preset.CLEAN_IMPRESSION_COLUMNS, SCORE, RANK, "process_date"), "process_date"),
    "quality/duplicate_event_pairs": (("uid", "tag", "event_count", "process_date"), "process_date"),
    "quality/orphan_events": (("uid", "tag", "process_date"), "process_date"),
    "quality/run_metrics": (tuple(METRICS_READ_SCHEMA.names), "process_date"),
}
PROFILE = "table_name string, column_name string, rows long, nulls long"


def _profile_sql(table: str, query: str) -> str:
    columns = STORED_TABLES[table][0]
    nulls = ", ".join(f'CAST(count(*) - count("{c}") AS BIGINT) AS "{c}"' for c in columns)
    names = ", ".join(f'"{c}"' for c in columns)
    return (
        f"SELECT '{table}' AS table_name, column_name, _rows AS rows, nulls "
        f"FROM (SELECT count(*) AS _rows, {nulls} FROM ({query})) UNPIVOT (nulls FOR column_name IN ({names}))"
    )


_STORED = {
    "bronze/impressions": "SELECT *, now() AS ingestion_ts, 'impressions.csv' AS source_file FROM impressions",
    "bronze/events": "SELECT *, now() AS ingestion_ts, 'tag_events.csv' AS source_file FROM tag_events",
    "silver/impressions_clean": DEDUP_SURVIVORS_SQL,
    "silver/events_clean": ATTRIBUTE_EVENTS_SQL,
    "gold/mart_by_mm_dma": MART_BY_MM_DMA_SQL,
    "gold/mart_by_site_id": MART_BY_SITE_ID_SQL,
    "gold/mart_by_hardware": MART_BY_HARDWARE_SQL,
    "quality/duplicate_impression_uids": f"SELECT *, 'ALL' AS process_date FROM ({DUPLICATE_UIDS_SQL})",
    "quality/deduplicated_impression_rows": f"SELECT *, 'ALL' AS process_date FROM ({DEDUP_LOSERS_SQL})",
    "quality/duplicate_event_pairs": "SELECT uid, tag, count(*) AS event_count, 'ALL' AS process_date "
    f"FROM ({ATTRIBUTE_EVENTS_SQL}) GROUP BY uid, tag HAVING count(*) > 1",
    "quality/orphan_events": f"SELECT *, 'ALL' AS process_date FROM ({ORPHAN_EVENTS_SQL})",
    "quality/run_metrics": RUN_METRICS_SQL,
}
STORED_TABLES_PROFILE_SQL = " UNION ALL ".join(_profile_sql(table, query) for table, query in _STORED.items())


def profile_table(spark: SparkSession, path: str, partition: str | None = None) -> DataFrame:
    """One row per column of a stored Parquet table: ``rows`` of the table and ``nulls`` of the column.

    Both come from the files' footers and folder names; no data is read.
    """
    # Only the newer Parquet source counts in footers.  Its settings stay in a session of their own.
    footers = spark.newSession()
    footers.conf.set("spark.sql.sources.useV1SourceList", "")
    footers.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    table = footers.read.parquet(path)
    inside = [c for c in table.columns if c != partition]
    counts = [F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"known {c}") for c in inside]]
    if partition is None:
        return _per_column(table.agg(*counts), inside)
    found = table.groupBy(F.col(partition).alias("part")).agg(*counts)
    known = F.when(F.col("part").isNotNull(), F.col("rows")).otherwise(0).alias(f"known {partition}")
    return _per_column(found.select("*", known), [*inside, partition])


def _per_column(counts: DataFrame, columns: list[str]) -> DataFrame:
    rows = F.sum("rows")
    cells = [F.struct(F.lit(c).alias("column_name"), rows.alias("rows"), (rows - F.sum(f"known {c}")).alias("nulls")) for c in columns]
    return counts.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def profile_run(spark: SparkSession, layout: Layout) -> DataFrame:
    """Rows and NULLs per column of every table that a run stores; 0 for empty tables."""
    found = []
    for name, (columns, partition) in STORED_TABLES.items():
        path = layout.path(*name.split("/"))
        profile = profile_table(spark, path, partition).collect() if has_data_files(spark, path) else []
        known = {r.column_name: (r.rows or 0, r.nulls or 0) for r in profile}
        found += [(name, c, *known.get(c, (0, 0))) for c in columns]
    return spark.createDataFrame(found, PROFILE)


def preview(df: DataFrame, rows: int = 100) -> DataFrame:
    """The first rows of any table, ordered by its columns from left to right, NULL first."""
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in df.columns]).limit(rows)


def stored_tables_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job over all dates and profile its twelve tables."""
    layout = Layout(work_dir(spark, "profile"))
    daily_run(spark, layout, raw_impressions(spark, data_dir), raw_events(spark, data_dir), None)
    return profile_run(spark, layout)
